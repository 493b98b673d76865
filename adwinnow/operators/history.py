"""Build the SCD Type 2 history of the ad hierarchy from entity snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from adwinnow.operators.joins import join_lookup
from adwinnow.sources.workspace import materialize

_CAMPAIGN_COLUMNS = ("campaign_name", "account_id")
_ADSET_COLUMNS = ("adset_name", "daily_budget", "campaign_id")
_AD_COLUMNS = ("ad_name", "adset_id")


def hierarchy_history(
    ads: DataFrame, adsets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return one row per ad and interval with unchanged name, parents, budget and active status.

    Each entity is first reduced to its changes, so unchanged snapshots do not fan out the joins.
    """

    def build_history(
        snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
    ) -> DataFrame:
        states = snapshots.selectExpr(
            key,
            "synced_at AS valid_from",
            *tracked_cols,
            "status <=> 'ACTIVE' AS is_active",
        )
        return _build_validity_intervals(states.distinct(), key)

    renamed_campaigns = campaigns.withColumnRenamed("campaign", "campaign_name")
    parents = _join_parent_history(
        build_history(adsets, "adset_id", _ADSET_COLUMNS),
        build_history(renamed_campaigns, "campaign_id", _CAMPAIGN_COLUMNS),
        "campaign_id",
    )
    ad_states = _join_parent_history(
        build_history(ads, "ad_id", _AD_COLUMNS),
        _build_validity_intervals(parents, "adset_id"),
        "adset_id",
    )
    version = row_number().over(Window.partitionBy("ad_id").orderBy("valid_from"))
    return _build_validity_intervals(ad_states, "ad_id").select(
        "ad_id",
        version.cast("long").alias("version"),
        *(
            "valid_from",
            "valid_to",
            *_AD_COLUMNS,
            *_ADSET_COLUMNS,
            *_CAMPAIGN_COLUMNS,
            "is_active",
        ),
    )


def _build_validity_intervals(states: DataFrame, key: str) -> DataFrame:
    """Drop consecutive duplicate states and set ``valid_to`` to the next ``valid_from``."""
    state = struct(*(name for name in states.columns if name != "valid_from"))
    window = Window.partitionBy(key).orderBy("valid_from")
    flagged = states.withColumn("is_change", ~state.eqNullSafe(lag(state).over(window)))
    changes = flagged.filter("is_change").drop("is_change")
    return changes.withColumn("valid_to", lead("valid_from").over(window))


def _join_parent_history(
    children: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    """Join child states to overlapping parent states, emitting a row whenever either changes."""
    inherited_cols = [name for name in parents.columns if name not in children.columns]
    interval = struct("valid_from", "valid_to", "is_active", *inherited_cols)
    timelines = materialize(
        parents.groupBy(join_key).agg(collect_list(interval).alias("timeline"))
    )
    valid_at_start = (
        "p.valid_from <= valid_from AND coalesce(p.valid_to > valid_from, true)"
    )
    starts_within = (
        "p.valid_from > valid_from AND coalesce(p.valid_from < valid_to, true)"
    )
    overlapping = f"""array_prepend(coalesce(filter(timeline, p -> {starts_within}), array()),
                                    get(filter(timeline, p -> {valid_at_start}), 0))"""
    return (
        join_lookup(children, timelines, [join_key], spread_by=children.columns)
        .withColumn("parent", explode(expr(overlapping)))
        .selectExpr(
            "* EXCEPT (valid_from, valid_to, is_active, timeline, parent)",
            "greatest(valid_from, parent.valid_from) AS valid_from",
            "is_active AND parent.is_active IS TRUE AS is_active",
            *(f"parent.{name}" for name in inherited_cols),
        )
    )
