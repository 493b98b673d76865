"""Extract creative attributes encoded in ad names and campaign names."""

from __future__ import annotations

import re
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from adwinnow.functions.sql_text import quoted
from adwinnow.functions.text import WHITESPACE
from adwinnow.settings import NamingRules

CAMPAIGN_FIELDS = {"campaign_type": 1, "campaign_format": 2}
NAME_FIELDS = (
    "brief_number",
    "hook",
    "parent_brief_id",
    "angle",
    "copywriter",
    "na_col",
    "week_tag",
    "awareness",
    "subangle",
    "actor",
    "script",
    "mechanism",
    "scrollstopper_3sec_vid_id",
    "hook_text_3secs_id",
    "rootcause",
)
NAME_TAGS = (
    "iteration_x_netnew",
    "creativetype",
    "editor",
    "product",
    "creativestrategist",
    "ad_launch_date",
)


def split_literal(text: str, delimiter: str) -> str:
    """Split on a literal delimiter, keeping empty tokens."""
    return f"split({text}, {quoted(re.escape(delimiter))})"


def campaign_tokens(campaign: str) -> str:
    """Split a campaign name on '>' if present, otherwise on '-', without trimming each token."""
    name = f"btrim({campaign}, {quoted(WHITESPACE)})"
    return f"if(contains({campaign}, '>'), {split_literal(name, '>')}, {split_literal(name, '-')})"


def uses_new_convention(name: str, rules: NamingRules) -> str:
    return f"({name} RLIKE {quoted(rules.new_name)})"


def name_tokens(name: str, is_new: str, rules: NamingRules) -> str:
    new, old = (
        split_literal(name, convention.delimiter)
        for convention in (rules.new, rules.old)
    )
    return f"if({is_new}, {new}, {old})"


def extract_name_field(field: str, tokens: str, is_new: str, rules: NamingRules) -> str:
    """Return a field's token, or null if the convention or the name lacks that field."""
    new, old = (
        convention.positions.get(field, -1) for convention in (rules.new, rules.old)
    )
    return f"get({tokens}, if({is_new}, {new}, {old}))"


def extract_tag(name: str, pattern: str) -> str:
    """Return the first ASCII case-insensitive match in uppercase, or null if there is none."""
    match = f"nullif(regexp_extract({name}, {quoted('(?i)' + pattern)}, 1), '')"
    return f"translate({match}, '{ascii_lowercase}', '{ascii_uppercase}')"


def extract_strategist(name: str, default: str, rules: NamingRules) -> str:
    """Return the label of the first configured strategist code in the name, or ``default``."""
    labels = [
        f"CASE WHEN {name} RLIKE {quoted('(?i)' + re.escape(code))} THEN {quoted(label)} END"
        for code, label in rules.strategists.items()
    ]
    return f"coalesce({', '.join([*labels, default])})"


def launch_date(name: str, year: int, rules: NamingRules) -> str:
    """Return the start date of the week encoded in the name, or null if it exceeds ``date.max``.

    Week 1 starts on 1 January.
    """
    year_start = date(year, 1, 1)
    max_week = (date.max - year_start).days // 7 + 1
    week = f"try_cast(nullif(regexp_extract({name}, {quoted(rules.launch_week)}, 1), '') AS int)"
    return f"CASE WHEN {week} <= {max_week} THEN date_add(DATE '{year_start}', ({week} - 1) * 7) END"


def canonical_name(name: str) -> str:
    """Normalize ASCII case and whitespace, and strip trailing ' - Copy N' suffixes."""
    lowercased = f"translate({name}, '{ascii_uppercase}', '{ascii_lowercase}')"
    normalized = rf"trim(regexp_replace({lowercased}, r'[ \t\r\n]+', ' '))"
    return rf"regexp_replace({normalized}, r'(?: - copy(?: [0-9]+)?)++\z', '')"
