"""Strict JSON parsing that detects truncated or malformed responses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER_TO_PRESERVE = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)


def preserve_number_literals(text: Column) -> Column:
    """Wrap numbers that the parser would normalize, such as 12.50 and 1e2, in marked strings.

    Malformed JSON remains malformed. Call ``restored`` on parsed values to recover the literals.
    """
    return regexp_replace(
        text, _NEXT_NUMBER_TO_PRESERVE, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def restored(value: Column) -> Column:
    """Restore the original number literals in a value parsed after ``preserve_number_literals``."""
    original = regexp_replace(
        value, f'"?{_NUMBER_MARKER}({_NUMBER}){_NUMBER_MARKER}"?', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), original).otherwise(value)


def strip_number_markers(text: Column) -> Column:
    """Remove the markers added by ``preserve_number_literals``, leaving the numbers as strings."""
    return replace(text, lit(_NUMBER_MARKER))


def prefix_string_values(text: Column, fields: Iterable[str]) -> Column:
    """Prefix the fields' string values with a space to distinguish them from serialized arrays."""
    return regexp_replace(text, rf'"(?:{"|".join(fields)})"\s*+:\s*+"', "$0 ")


def parse_json(text: Column, schema: str) -> Column:
    """Parse standard JSON with an explicit schema. Fields with mismatched types become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_strict_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object matching ``fields_ddl`` into a struct, or return null.

    ``from_json`` returns partial results for malformed input and ignores anything after the first
    value. To detect both cases, the input is wrapped in an envelope whose last field is the input
    length. The parser only reaches that field without error if the input is one complete value.
    """
    length = octet_length(text)
    envelope = from_json(
        concat(lit('{"values":['), text, format_string('],"length":%d}', length)),
        f"values array<struct<{fields_ddl}>>, length long, fault string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )
    valid_envelopes = F.filter(
        array(envelope),
        lambda parsed: parsed["fault"].isNull()
        & (parsed["length"] == length)
        & (size(parsed["values"]) == 1),
    )
    return get(get(valid_envelopes, 0)["values"], 0)
