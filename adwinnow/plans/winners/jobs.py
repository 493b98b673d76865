"""Jobs that identify and analyze winning creatives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adwinnow.operators import (
    kpis,
    monthly,
    profiles,
    scorecard,
    winner_studies,
    winners,
)
from adwinnow.operators.standings import WinnerStandings
from adwinnow.plans.inputs import (
    read_current_fact,
    read_current_thumbnails,
    read_fact,
    read_thumbnails,
)
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.increments import Batch, apply_new_rows
from adwinnow.sources.tables import DataDir
from adwinnow.sources.warehouse import Warehouse


def winner_scorecard(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Publish each creative's profile, lifetime totals, level, bonus and top-performer months.

    Writes the ``winner_scorecard`` table and registers a temp view of the same name, sorted by ad
    name with nulls first. Uses the fact table in ``output_dir`` if one exists; pass a path as
    ``fact_table`` to use a different one.
    """
    warehouse = Warehouse(spark, output_dir)
    fact_df = read_current_fact(warehouse, data_dir, settings, fact_table)
    scorecard_df = scorecard.build_scorecard(
        fact_df, read_current_thumbnails(warehouse, data_dir), settings
    )
    sorted_df = warehouse.publish("winner_scorecard", scorecard_df).orderBy("ad_name")
    sorted_df.createOrReplaceTempView("winner_scorecard")
    return sorted_df


def running_totals(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily and cumulative spend, revenue and conversions for each creative."""
    return winners.compute_running_totals(read_fact(spark, data_dir, settings))


def lifetime_totals(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each creative's net totals and lifetime totals (peaks that refunds don't reduce)."""
    outcomes_df = winners.compute_creative_outcomes(
        read_fact(spark, data_dir, settings), settings.winners
    )
    return outcomes_df.select(
        "ad_name",
        *winners.LIFETIME_TOTALS,
        col("spend").alias("net_spend"),
        col("revenue").alias("net_revenue"),
    )


def qualifying_days(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every day a creative met the winner rule, showing how long it held each level."""
    return winners.get_qualifying_days(
        read_fact(spark, data_dir, settings), settings.winners
    )


def winner_milestones(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each creative's first qualifying date per level, with its metrics as of that date."""
    return winners.milestones(read_fact(spark, data_dir, settings), settings.winners)


def highest_winner_level(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each winning creative's highest level, the date it was achieved and its bonus."""
    return winners.get_highest_levels(
        read_fact(spark, data_dir, settings), settings.winners
    )


def winner_progressions(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each level progression with the previous level, months elapsed and path to date."""
    return winners.compute_progressions(winner_milestones(spark, data_dir, settings))


def refresh_winners_incrementally(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Update ``winner_levels`` from newly synced rows and return the changes per ad name.

    The first run bootstraps the table from rows synced before ``cutoff``, which defaults to the
    start of the month. Only ad names with new rows are re-evaluated, starting from their earliest
    new date. Late-arriving rows can raise, lower or revoke a level, or change its achieved date.
    """
    warehouse = Warehouse(spark, output_dir)
    standings = WinnerStandings(warehouse, "creative", settings.winners)
    change_log = warehouse.table("winner_level_changes")
    levels_state = warehouse.state("winner_levels", "ad_name")

    def process_batch(batch: Batch) -> None:
        new_levels_df = standings.add(batch.rows, batch.label)
        affected_names_df = batch.rows.select("ad_name").distinct()
        old_levels_df = levels_state.stored(
            levels_state.cells_of(batch.rows), new_levels_df
        )
        write_number = change_log.append(
            winners.detect_level_changes(
                affected_names_df, old_levels_df, new_levels_df
            ),
            batch.label,
        )
        changes_df = change_log.read_write(write_number).filter(
            "level_num > 0 OR old_level > 0"
        )
        levels_state.upsert(
            changes_df.select(*new_levels_df.columns),
            ["ad_name"],
            batch.label,
            "level_num > 0",
        )

    named_ads_df = read_fact(spark, data_dir, settings).filter(
        col("ad_name").isNotNull()
    )
    batch = apply_new_rows(
        named_ads_df.select(
            "ad_name", "date", "spend", "revenue", "purchases", "synced_at"
        ),
        warehouse.table("winner_levels_input"),
        levels_state.table,
        process_batch,
        cutoff=cutoff or settings.month_start,
        today=settings.today,
    )
    return change_log.read_write(change_log.number_of(batch.label)).select(
        "ad_name",
        "old_level",
        col("level_num").alias("new_level"),
        "old_date",
        col("achieved_date").alias("new_date"),
        col("spend_at_level").alias("new_spend"),
        "change",
    )


def ad_profile(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one profile row per creative: identifiers, name attributes, latest date and links."""
    fact_df = read_fact(spark, data_dir, settings)
    profiles_df = profiles.build_creative_profiles(
        fact_df, read_thumbnails(spark, data_dir), settings
    )
    return profiles_df.select(*profiles.PROFILE_COLUMNS)


def monthly_revenue_ranking(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank creatives that meet the monthly spend threshold by revenue within each month."""
    fact_df = read_fact(spark, data_dir, settings)
    return monthly.rank_by_monthly_revenue(
        monthly.compute_monthly_performance(fact_df, settings.winners)
    )


def top_performer_months(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each ranked creative ever had the top monthly revenue, and in which months."""
    return monthly.summarize_top_performer_months(
        monthly_revenue_ranking(spark, data_dir, settings)
    )


def criteria_winners(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find creatives that meet the CTR, ROAS, CPA, spend and purchase thresholds."""
    return kpis.find_criteria_winners(
        read_fact(spark, data_dir, settings), settings.criteria
    )


def winner_threshold_sweep(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    min_spends: Sequence[int] = (500, 1000, 2500, 5000),
    min_roas_percents: Sequence[int] = (120, 160, 200, 250),
) -> DataFrame:
    """Count winners under alternative thresholds and measure their performance after qualifying."""
    fact_df = read_fact(spark, data_dir, settings)
    return winner_studies.sweep_thresholds(fact_df, min_spends, min_roas_percents)


def bonus_payouts(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly bonus payouts per strategist and editor from each winner's highest level."""
    return winner_studies.compute_bonus_payouts(
        read_fact(spark, data_dir, settings), settings
    )


def winner_watchlist(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag active creatives that are declining winners or are close to their next level."""
    return winner_studies.build_watchlist(
        read_fact(spark, data_dir, settings), settings
    )


def taxonomy_hit_rates(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the winner hit rate for each angle, hook, awareness stage, product and author."""
    return winner_studies.compute_hit_rates(
        read_fact(spark, data_dir, settings), settings
    )


def launch_cohort_outcomes(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize winner count, time to win and non-winner spend for each monthly launch cohort."""
    return winner_studies.summarize_launch_cohorts(
        read_fact(spark, data_dir, settings), settings.winners
    )


def name_variant_winners(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find creatives split across variants of one ad name and the level they reach when merged."""
    return winner_studies.find_name_variant_winners(
        read_fact(spark, data_dir, settings), settings.winners
    )
