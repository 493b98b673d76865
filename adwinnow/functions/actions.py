"""Expressions over the ad platform's action lists, ``array<struct<action_type, value>>``.

The lists are not maps: a type can repeat, and the order of entries matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from adwinnow.functions.measures import MONEY_TYPE
from adwinnow.functions.parsing import parse_integer, parse_money, parse_number
from adwinnow.functions.sql_text import quoted, quoted_list


def extract_action_values(actions: str, types: Sequence[str]) -> str:
    """Return the string values of actions with the given types, preserving list order."""
    return (
        f"filter({actions}, entry -> entry.action_type IN {quoted_list(types)}).value"
    )


def first_nonzero_count(actions: str, types_by_priority: Sequence[str]) -> str:
    """Return the first non-zero count by priority, or 0. Only each type's first entry is read."""

    def count_expr(action_type: str) -> str:
        position = f"array_position({actions}.action_type, {quoted(action_type)})"
        return parse_integer(f"get({actions}.value, int({position}) - 1)")

    *preferred, fallback = map(count_expr, types_by_priority)
    return f"coalesce({''.join(f'nullif({expr}, 0), ' for expr in preferred)}{fallback}, 0)"


def first_positive_amount(actions: str, types: Sequence[str]) -> str:
    """Return the first valid positive amount among actions with the given types, or null."""
    amounts = f"transform({extract_action_values(actions, types)}, text -> {parse_money('text')})"
    return f"get(filter({amounts}, amount -> amount > 0), 0)"


def amount_from_unit_cost(count: str, costs: str, types: Sequence[str]) -> str:
    """Multiply a positive count by the first valid unit cost and round to cents.

    A cost entry with a null value is treated as 0.
    """
    parse_cost = f"text -> if(text IS NULL, 0, {parse_money('text')})"
    cost = f"get(array_compact(transform({extract_action_values(costs, types)}, {parse_cost})), 0)"
    product = f"bround(cast({count} AS decimal(11, 0)) * {cost}, 2)"
    return f"CASE WHEN {count} > 0 THEN try_cast({product} AS {MONEY_TYPE}) END"


def sum_integers(values: str) -> str:
    """Sum the valid integers in a string array, returning 0 for a null or empty array."""
    return _sum_array(values, parse_integer("text"), "0L")


def sum_numbers(values: str) -> str:
    """Sum the valid numbers in a string array, returning 0 for a null or empty array."""
    return _sum_array(values, parse_number("text"), "0D")


def _sum_array(values: str, term: str, zero: str) -> str:
    return f"coalesce(aggregate({values}, {zero}, (total, text) -> total + coalesce({term}, 0)), 0)"
