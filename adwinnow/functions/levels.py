"""Expressions for winner levels, labels and bonuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, format_string, get, lit, when

from adwinnow.functions.measures import exact
from adwinnow.settings import WinnerRules

# The queue writes the long label; older history rows use the short one.
LONG_LABEL = "Level %d Winner"
SHORT_LABEL = "Level %d"


def meets_min_roas(spend: Column, revenue: Column, rules: WinnerRules) -> Column:
    return revenue >= spend * exact(rules.min_roas)


def qualifying_level(spend: Column, revenue: Column, rules: WinnerRules) -> Column:
    """Return the highest level that cumulative spend and revenue qualify for, or null."""
    level_cases = [
        when(spend >= exact(threshold), level)
        for level, threshold in zip(rules.levels, rules.spend_floors)
    ]
    return when(
        meets_min_roas(spend, revenue, rules), coalesce(*reversed(level_cases))
    ).cast("long")


def level_label(level: Column) -> Column:
    return when(level.isNotNull(), format_string(LONG_LABEL, level))


def level_bonus(level: Column, rules: WinnerRules) -> Column:
    return get(lit(list(rules.bonuses)), (level - 1).cast("int")).cast("long")


def next_spend_threshold(level: Column, rules: WinnerRules) -> Column:
    """Return the next level's spend threshold, or null at the top level. 0 means no level yet."""
    return get(array(*map(exact, rules.spend_floors)), level.cast("int"))


def parse_level_label(
    label: Column,
    rules: WinnerRules,
    formats: tuple[str, ...] = (SHORT_LABEL, LONG_LABEL),
) -> Column:
    """Parse the level from a label, returning 0 unless it exactly matches one of the formats."""
    levels = [
        when(label.isin([fmt % level for fmt in formats]), level)
        for level in rules.levels
    ]
    return coalesce(*levels, lit(0)).cast("long")
