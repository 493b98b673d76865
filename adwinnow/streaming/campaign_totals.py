"""Streaming daily campaign totals, where a restated ad-day replaces its previous values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, struct, when

from adwinnow.functions.measures import KPI_MEASURES, standard_ratios, sums
from adwinnow.operators.ad_days import (
    AD_DAY_KEY,
    PRECEDENCE_COLUMNS,
    current_ad_days,
    has_ad_day_key,
)
from adwinnow.operators.fact import IMPORT_COLUMN_MAPPING, rename_to_fact_columns
from adwinnow.operators.kpis import kpi_sum_exprs
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import cached
from adwinnow.streaming.batches import TableStream

CAMPAIGN_DAY = ["campaign_id", "date"]
_PRECEDENCE = (*PRECEDENCE_COLUMNS, "campaign_id")

# Track non-null counts so that a total reverts to null when its last value is retracted.
_VALUE_COUNTS = {name: f"{name}_values" for name in KPI_MEASURES}


class CampaignTotalsStream(TableStream):
    """Adds each batch's ad-days to the totals and retracts superseded versions."""

    name = "campaign_totals"
    table = "ad_daily"
    columns = tuple(
        IMPORT_COLUMN_MAPPING.get(name, name) for name in (*AD_DAY_KEY, *_PRECEDENCE)
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.ad_days = warehouse.state("live_ad_days", "ad_id", by_month=True)
        self.totals = warehouse.state(
            "live_campaign_totals", "campaign_id", by_month=True
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            rename_to_fact_columns(df)
            .filter(has_ad_day_key())
            .select(*AD_DAY_KEY, *_PRECEDENCE)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Update the totals first, since the deltas depend on the pre-batch ad-day state."""
        with cached(_current(batch_df)) as incoming_df:
            partitions = self.ad_days.cells_of(incoming_df)
            existing_df = self.ad_days.stored(partitions, incoming_df)
            deltas_df = _to_signed_deltas(incoming_df, 1).unionByName(
                _to_signed_deltas(_find_superseded_rows(incoming_df, existing_df), -1)
            )
            with cached(_aggregate_campaign_totals(deltas_df)) as changes_df:
                self.totals.merge(
                    changes_df,
                    lambda df: _aggregate_campaign_totals(df).filter("ad_count > 0"),
                    label,
                )
            self.ad_days.rewrite(
                partitions, _current(incoming_df.unionByName(existing_df)), label
            )

    def read(self) -> DataFrame:
        """Return totals and standard ratios for every campaign-day that has a current row."""
        measures = [
            when(col(count_col) > 0, col(name)).alias(name)
            for name, count_col in _VALUE_COUNTS.items()
        ]
        totals_df = self.totals.read().select(*CAMPAIGN_DAY, "ad_count", *measures)
        return totals_df.withColumns(standard_ratios())


def _current(df: DataFrame) -> DataFrame:
    return current_ad_days(df, precedence=_PRECEDENCE)


def _find_superseded_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the lower-precedence row for each ad-day present in both inputs."""
    new_versions_df = incoming_df.select(*AD_DAY_KEY, struct(*_PRECEDENCE).alias("new"))
    superseded = least("new", struct(*_PRECEDENCE))
    return (
        existing_df.join(new_versions_df, AD_DAY_KEY)
        .withColumn("loser", superseded)
        .select("date", "loser.*")
    )


def _to_signed_deltas(ad_days_df: DataFrame, sign: int) -> DataFrame:
    return ad_days_df.selectExpr(
        *CAMPAIGN_DAY,
        f"{sign} AS ad_count",
        *(f"{name} * {sign} AS {name}" for name in KPI_MEASURES),
        *(
            f"if({name} IS NULL, 0, {sign}) AS {count_col}"
            for name, count_col in _VALUE_COUNTS.items()
        ),
    )


def _aggregate_campaign_totals(df: DataFrame) -> DataFrame:
    count_exprs = sums("ad_count", *_VALUE_COUNTS.values())
    return df.groupBy(*CAMPAIGN_DAY).agg(*count_exprs, *kpi_sum_exprs())
