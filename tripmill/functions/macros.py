"""Macros that generate SQL expression strings.

Catalog views must be defined in SQL. These macros return strings so that the staging views and
DataFrame code (via ``selectExpr``) can share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping

from tripmill.functions.money import NUMERIC


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def select_list(columns: Mapping[str, str]) -> list[str]:
    """Build ``expression AS name`` items from a mapping of column names to expressions."""
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def numeric(expression: str) -> str:
    """Cast an expression to a decimal amount; the SQL equivalent of ``money.to_numeric``."""
    return f"CAST({expression} AS {NUMERIC})"


def decode(expression: str, labels: Mapping[int, str]) -> str:
    """Build a CASE expression that maps codes to labels; unmapped codes become null."""
    branches = " ".join(
        f"WHEN {code:d} THEN {quote_literal(label)}" for code, label in labels.items()
    )
    return f"CASE {expression} {branches} END"


def surrogate_key(*fields: str) -> str:
    """Build the hex MD5 hash of the dash-separated fields, treating nulls as empty strings."""
    concat_args = ", ".join(
        f"coalesce(CAST({field} AS STRING), '')" for field in fields
    )
    return f"md5(concat_ws('-', {concat_args}))"


def trip_key(vendor: str, pickup: str) -> str:
    """A trip's id: the key of its vendor and its pickup, as in ``2019-01-15 08:30:00.5+00``."""
    return surrogate_key(vendor, f"concat(CAST({pickup} AS STRING), '+00')")
