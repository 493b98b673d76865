from datetime import date
from decimal import Decimal

import pytest

from adwinnow import DEFAULTS, cli
from adwinnow.plans.catalog import jobs
from tests.support import values
from tests.tables import ad_day


def test_help_lists_every_job():
    help_text = cli.build_parser(jobs()).format_help()
    assert all(name in help_text for name in jobs())


def test_job_parameters_become_options():
    arguments = (
        "fallback_extract_load tables --accounts 007 8 --first-day 2025-03-01".split()
    )
    options = cli.build_parser(jobs()).parse_args(arguments)
    assert (options.accounts, options.first_day) == (["007", "8"], date(2025, 3, 1))


def test_settings_file_overrides_only_specified_keys(tmp_path):
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text("today = 2026-02-01\n[winners]\nmin_roas = 1.1\n")
    settings = cli.load_settings(settings_file, None)
    assert (settings.today, settings.winners.min_roas) == (
        date(2026, 2, 1),
        Decimal("1.1"),
    )
    assert settings.winners.bonuses == DEFAULTS.winners.bonuses
    settings_file.write_text("[winners]\nmin_return = 2\n")
    with pytest.raises(TypeError, match="min_return"):
        cli.load_settings(settings_file, None)


def test_today_option_sets_run_date(spark, tables, output_dir):
    created_dates = ("2026-03-01", "2026-03-02")
    data_dir = tables(
        ad_daily=[
            ad_day(day, day, 1000, 1600, ad_created_time=day) for day in created_dates
        ]
    )
    options = ["--today", created_dates[0], "--result", output_dir, "--format", "csv"]
    cli.main(["highest_winner_level", data_dir, *options])
    assert values(spark.read.csv(output_dir, header=True), "ad_name") == [
        created_dates[0]
    ]
