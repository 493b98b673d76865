"""Parse taxonomy attributes from campaign and ad names.

Names repeat on every day an ad runs, so jobs call these functions after aggregating by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adwinnow.functions import naming
from adwinnow.functions.naming import CAMPAIGN_FIELDS, NAME_FIELDS, NAME_TAGS
from adwinnow.functions.sql_text import columns, quoted
from adwinnow.settings import Settings


def with_campaign_taxonomy(
    df: DataFrame, campaign_col: str = "campaign_name"
) -> DataFrame:
    """Add ``campaign_type`` and ``campaign_format`` from the name's second and third tokens."""
    fields = {
        name: f"get(_tokens, {position})" for name, position in CAMPAIGN_FIELDS.items()
    }
    tokenized_df = df.withColumn("_tokens", expr(naming.campaign_tokens(campaign_col)))
    return tokenized_df.withColumns(columns(fields)).drop("_tokens")


def with_name_attributes(
    df: DataFrame,
    settings: Settings,
    attributes: Sequence[str] = NAME_FIELDS + NAME_TAGS,
) -> DataFrame:
    """Add the requested ``NAME_FIELDS`` and ``NAME_TAGS``, parsed from ``ad_name``."""
    rules = settings.naming
    attribute_exprs = _build_attribute_exprs(settings)
    return (
        df.withColumn("_is_new", expr(naming.uses_new_convention("ad_name", rules)))
        .withColumn("_tokens", expr(naming.name_tokens("ad_name", "_is_new", rules)))
        .withColumns(columns({name: attribute_exprs[name] for name in attributes}))
        .drop("_is_new", "_tokens")
    )


def _build_attribute_exprs(settings: Settings) -> dict[str, str]:
    rules = settings.naming

    def extract_field(name: str) -> str:
        return naming.extract_name_field(name, "_tokens", "_is_new", rules)

    def extract_tag(pattern: str) -> str:
        return naming.extract_tag("ad_name", pattern)

    new_type = extract_tag(rules.new.creative_type)
    old_type = extract_tag(rules.old.creative_type)
    default_iteration = quoted(rules.default_iteration)
    launch_date = naming.launch_date("ad_name", settings.today.year, rules)
    return {
        **{name: extract_field(name) for name in NAME_FIELDS},
        "na_col": "if(_is_new, 'NA', NULL)",
        "iteration_x_netnew": f"coalesce({extract_tag(rules.iteration)}, {default_iteration})",
        "creativetype": f"if(_is_new, {new_type}, {old_type})",
        "editor": extract_tag(rules.editor),
        "product": extract_tag(rules.product),
        "creativestrategist": naming.extract_strategist(
            "ad_name", extract_field("creativestrategist"), rules
        ),
        "ad_launch_date": f"if(_is_new, {launch_date}, NULL)",
    }
