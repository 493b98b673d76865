"""Creative lineage through parent briefs, and identity resolution through shared assets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    when,
)

from adwinnow.functions.measures import MONEY_SUM_TYPE, money_sums, sums, zero_if_null
from adwinnow.functions.naming import split_literal
from adwinnow.functions.text import is_non_empty, strip
from adwinnow.operators.fact import is_launched, rename_to_fact_columns
from adwinnow.operators.graphs import connected_components, resolve_roots
from adwinnow.operators.joins import join_lookup
from adwinnow.operators.winners import compute_creative_outcomes
from adwinnow.settings import NamingRules, Settings
from adwinnow.sources.workspace import materialize

BRIEF_CODE_PATTERN = r"\AB[0-9]{3,}\z"


def build_brief_lineage(ad_daily: DataFrame, rules: NamingRules) -> DataFrame:
    """Return each brief's parent, root and depth, and whether its ancestry contains a cycle."""
    briefs = _build_brief_nodes(ad_daily.select("ad_name").distinct(), rules)
    return resolve_roots(briefs).select(
        col("node").alias("brief"),
        col("parent").alias("parent_brief"),
        col("root").alias("root_brief"),
        "depth",
        "in_loop",
    )


def aggregate_brief_families(ad_daily: DataFrame, settings: Settings) -> DataFrame:
    """Roll up metrics over each brief and its descendants, excluding cyclic lineages."""
    # Unlaunched ads contribute no spend or revenue, but their names still link briefs.
    launched = is_launched(settings.today)
    fact = rename_to_fact_columns(ad_daily).withColumns(
        {name: when(launched, col(name)) for name in ("spend", "revenue")}
    )
    brief_measures = {
        "members": lit(1).cast("long"),
        "family_spend": zero_if_null(F.sum("spend")).cast(MONEY_SUM_TYPE),
        "family_revenue": zero_if_null(F.sum("revenue")).cast(MONEY_SUM_TYPE),
        "family_winners": count_if(col("level_num") > 0),
    }
    briefs = _build_brief_nodes(
        compute_creative_outcomes(fact, settings.winners),
        settings.naming,
        brief_measures["family_spend"].alias("own_spend"),
        *(expr.alias(name) for name, expr in brief_measures.items()),
    )
    return (
        resolve_roots(briefs, list(brief_measures))
        .filter(~col("in_loop"))
        .select(
            col("node").alias("brief"),
            (col("members") - 1).alias("descendants"),
            col("height").alias("generations"),
            "own_spend",
            "family_spend",
            "family_revenue",
            "family_winners",
        )
    )


def _build_brief_nodes(
    creatives: DataFrame, rules: NamingRules, *agg_exprs: Column
) -> DataFrame:
    """Return one ``node`` per leading brief code in the ad names, with its minimum ``parent``."""

    def extract_code(field: str) -> Column:
        token = get("tokens", rules.new.positions[field])
        return when(token.rlike(BRIEF_CODE_PATTERN), token)

    # Explode drops names without a code; a filter would be pushed down and run on every daily row.
    brief_code = explode(array_compact(array(extract_code("brief_number"))))
    return (
        creatives.withColumn(
            "tokens", F.expr(split_literal("ad_name", rules.new.delimiter))
        )
        .withColumn("node", brief_code)
        .groupBy("node")
        .agg(
            F.min(nullif(extract_code("parent_brief_id"), "node")).alias("parent"),
            *agg_exprs,
        )
    )


def build_identity_groups(ad_daily: DataFrame) -> DataFrame:
    """Assign each ad name to a group linked by shared ad ids or thumbnails, with group totals."""
    ad_totals = materialize(
        rename_to_fact_columns(ad_daily)
        .filter(is_non_empty("ad_name"))
        .groupBy("ad_name", "ad_id", "creative_thumbnail_url")
        .agg(*sums("spend", "revenue"))
    )
    asset_keys = ["asset_kind", "asset"]
    assets = posexplode(array("ad_id", strip("creative_thumbnail_url"))).alias(
        *asset_keys
    )
    name_assets = ad_totals.select("ad_name", assets).filter(is_non_empty("asset"))
    # Linking the names that share an asset to the minimum one connects them with one edge each.
    min_names = name_assets.groupBy(*asset_keys).agg(F.min("ad_name").alias("low"))
    edges = (
        join_lookup(name_assets, min_names, asset_keys, ["ad_name"])
        .select(col("ad_name").alias("high"), "low")
        .filter(col("high") != col("low"))
    )
    components = connected_components(edges).withColumnRenamed("node", "ad_name")
    creatives = (
        ad_totals.groupBy("ad_name")
        .agg(*money_sums("spend", "revenue"))
        .join(components, "ad_name", "left")
        .withColumn("group_name", coalesce("component", "ad_name"))
    )
    groups = (
        creatives.groupBy("group_name")
        .agg(count("*").alias("group_size"), *money_sums("spend", "revenue"))
        .withColumnsRenamed({"spend": "group_spend", "revenue": "group_revenue"})
    )
    members = join_lookup(creatives, groups, ["group_name"], spread_by=["ad_name"])
    return members.select("ad_name", *groups.columns)
