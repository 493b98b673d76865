"""Apply the winner rule incrementally to batches that may arrive out of date order.

A creative's standing holds its lifetime totals and its first qualifying date for each level. A
batch cannot change milestones before its earliest date. From that date on, each running total
equals the lifetime total minus the sum of later days. Re-evaluating a creative therefore needs
daily totals only from that date on, and in-order data needs no daily history at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    when,
)

from adwinnow.functions.levels import level_bonus
from adwinnow.functions.measures import MONEY_SUM_TYPE
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.operators.joins import split_by_bloom_filter
from adwinnow.operators.winners import MILESTONE_EXPR, milestone_columns, with_level
from adwinnow.settings import WinnerRules
from adwinnow.sources.stored import SOURCE_FILE_COLUMN, with_source_file
from adwinnow.sources.warehouse import Warehouse

# Measure name -> (SQL type, running total column).
_MEASURES = {
    "spend": (MONEY_SUM_TYPE, "lifetime_spend"),
    "revenue": (MONEY_SUM_TYPE, "lifetime_revenue"),
    "purchases": ("bigint", "lifetime_conversions"),
}
_MILESTONES_TYPE = f"""array<struct<level_num: bigint, achieved_date: date, spend_at_level: {MONEY_SUM_TYPE},
    revenue_at_level: {MONEY_SUM_TYPE}, conversions_at_level: bigint>>"""


class WinnerStandings:
    """Maintain two state tables: daily totals partitioned by name and month, and one standing per name."""

    def __init__(self, warehouse: Warehouse, prefix: str, rules: WinnerRules) -> None:
        self.days = warehouse.state(f"{prefix}_daily_totals", "ad_name", by_month=True)
        self.names = warehouse.state(f"{prefix}_standings", "ad_name")
        self.rules = rules

    def add(self, fact_df: DataFrame, label: str) -> DataFrame:
        """Merge persisted fact rows with non-null names, once per label, and return those names' winners."""
        non_null_flags = {
            f"{name}_values": isnotnull(name).cast("long") for name in _MEASURES
        }
        batch_df = fact_df.select("ad_name", "date", *_MEASURES).withColumns(
            non_null_flags
        )
        partitions = self.days.cells_of(batch_df)
        self.days.rewrite(partitions, self._days_with(batch_df, partitions), label)
        recent_df, _ = split_by_bloom_filter(
            self.days.read(self.days.cells_since(partitions)), batch_df, "ad_name"
        )
        return self._judge_again(batch_df, recent_df, label)

    def winners(self) -> DataFrame:
        """Return the same rows as ``get_highest_levels`` over all batches added so far."""
        return self._winners(self.names.read())

    def _days_with(self, batch_df: DataFrame, partitions: list[str]) -> DataFrame:
        """Merge the batch into the partitions' daily totals. Other ad names pass through unchanged."""
        if not self.days.table.partitions().intersection(partitions):
            return _sum_measures(batch_df, "date")
        matched_df, unmatched_df = split_by_bloom_filter(
            with_source_file(self.days.read(partitions)), batch_df, "ad_name"
        )
        merged_df = _sum_measures(
            batch_df.unionByName(matched_df.drop(SOURCE_FILE_COLUMN)), "date"
        )
        return merged_df.unionByName(unmatched_df, allowMissingColumns=True)

    def _judge_again(
        self, batch_df: DataFrame, recent_df: DataFrame, label: str
    ) -> DataFrame:
        partitions = self.names.cells_of(batch_df)
        updates_df = batch_df.selectExpr(
            "* EXCEPT (date)",
            f"{_day_number_sql('date')} AS since",
            f"cast(NULL AS {_MILESTONES_TYPE}) AS milestones",
        )
        combined_df = updates_df.unionByName(
            self.names.stored(partitions, updates_df), allowMissingColumns=True
        )
        self.names.rewrite(partitions, self._judged(combined_df, recent_df), label)
        return self._winners(self.names.read(partitions).filter("was_touched"))

    def _judged(self, combined_df: DataFrame, recent_df: DataFrame) -> DataFrame:
        state_aggs = aggregate_exprs(since="min(since)", milestones="max(milestones)")
        totals_df = _sum_measures(combined_df, extra=state_aggs).selectExpr(
            "ad_name", "struct(*) AS final"
        )
        join_condition = (
            f"ad_name = day_name AND {_day_number_sql('date')} >= final.since"
        )
        daily_df = totals_df.join(
            recent_df.withColumnRenamed("ad_name", "day_name"),
            expr(join_condition),
            "left",
        )

        later_days_window = Window.partitionBy("ad_name").orderBy(
            desc_nulls_last("date")
        )
        later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)

        def sum_to_date(name: str, data_type: str = "bigint") -> Column:
            later_sum = coalesce(F.sum(name).over(later_days_window), lit(0)).cast(
                data_type
            )
            return (col(f"final.{name}") - later_sum).cast(data_type)

        def running_total(name: str, data_type: str) -> Column:
            has_values = isnotnull("day_name") & (sum_to_date(f"{name}_values") > 0)
            return when(has_values, sum_to_date(name, data_type))

        running_cols = {
            alias: running_total(name, data_type)
            for name, (data_type, alias) in _MEASURES.items()
        }
        levels = self.rules.levels
        milestone_aggs = {
            f"level_{n}": f"min({MILESTONE_EXPR}) FILTER (WHERE level_num = {n})"
            for n in levels
        }
        predates_batch = (
            f"{_day_number_sql('old.achieved_date')} < coalesce(final.since, {2**31})"
        )
        milestones_sql = ", ".join(
            f"""coalesce(get(filter(final.milestones, old -> old.level_num = {n} AND {predates_batch}), 0),
                         level_{n})"""
            for n in levels
        )
        return (
            with_level(daily_df.withColumns(running_cols), self.rules)
            .groupBy("ad_name")
            .agg(*aggregate_exprs(final="first(final)", **milestone_aggs))
            .selectExpr(
                "ad_name",
                *(
                    f"final.{name}{suffix}"
                    for name in _MEASURES
                    for suffix in ("", "_values")
                ),
                f"array_compact(array({milestones_sql})) AS milestones",
                "final.since IS NOT NULL AS was_touched",
            )
        )

    def _winners(self, standings_df: DataFrame) -> DataFrame:
        highest_df = standings_df.selectExpr(
            "ad_name", "try_element_at(milestones, -1) AS highest"
        )
        bonus = level_bonus(col("highest.level_num"), self.rules).alias("bonus")
        winners_df = highest_df.filter("highest IS NOT NULL")
        return winners_df.select("ad_name", *milestone_columns("highest"), bonus)


def _sum_measures(
    df: DataFrame, *keys: str, extra: list[Column] | tuple = ()
) -> DataFrame:
    """Sum the measures and their non-null counts, which distinguish a null running total from 0."""
    sums = {
        name: f"cast(sum({name}) AS {data_type})"
        for name, (data_type, _) in _MEASURES.items()
    }
    counts = {f"{name}_values": f"sum({name}_values)" for name in _MEASURES}
    return df.groupBy("ad_name", *keys).agg(*aggregate_exprs(**sums, **counts), *extra)


def _day_number_sql(date_expr: str) -> str:
    """Return SQL converting a date to epoch days, with a sentinel that sorts null dates first."""
    return f"coalesce(unix_date({date_expr}), {-(2**32)})"
