"""Compare the output of every deterministic job with its reference SQL."""

import pytest

from adwinnow.plans.catalog import expected_sql
from tests.support import (
    assert_matches_sql,
    large_scale_plans,
    run_cases_concurrently,
    session_options,
)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, sample_dir):
        return run_cases_concurrently(
            request, lambda name: assert_matches_sql(spark, name, sample_dir)
        )

    @pytest.mark.parametrize("name", expected_sql())
    def test_job_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnEdgeCaseTables:
    """Run with large-scale query plans and a session time zone far from UTC."""

    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, odd_dir):
        timezone_options = {"spark.sql.session.timeZone": "Pacific/Auckland"}
        with large_scale_plans(spark), session_options(spark, timezone_options):
            return run_cases_concurrently(
                request, lambda name: assert_matches_sql(spark, name, odd_dir)
            )

    @pytest.mark.parametrize("name", expected_sql())
    def test_job_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()
