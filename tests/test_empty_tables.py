"""Every job must handle empty input tables, since a new advertiser has no data yet."""

import pytest

from adwinnow.plans.catalog import jobs
from tests.support import run_cases_concurrently
from tests.tables import write_tables

# Reports that emit a grand total or a fixed grid even on empty input.
FIXED_ROW_COUNTS = {
    "winner_threshold_sweep": 16,
    "approx_active_ads": 1,
    "hierarchy_rollup": 1,
}


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, tmp_path_factory):
        empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
        return run_cases_concurrently(
            request, lambda name: jobs()[name](spark, empty_dir).collect()
        )

    @pytest.mark.parametrize("name", jobs())
    def test_job_handles_empty_input(self, results, name):
        assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
