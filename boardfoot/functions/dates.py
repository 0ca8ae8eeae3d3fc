"""Helpers for date keys (YYYYMMDD integers) and time-zone-independent dates.

Each function takes a column name and returns a Spark SQL string, usable in both DataFrames and catalog
views. Keys are split with integer arithmetic, which is cheaper than string parsing and never raises on
malformed keys in the feeds, such as 0, 250704 or 20240631.
"""

from __future__ import annotations


def _split_date_key(key_col: str) -> tuple[str, str, str]:
    return (
        f"(`{key_col}` div 10000)",
        f"(`{key_col}` div 100 % 100)",
        f"(`{key_col}` % 100)",
    )


def is_date_key(key_col: str) -> str:
    """Return a SQL predicate that checks for a valid eight-digit date. A null key evaluates to null."""
    year, month, day = _split_date_key(key_col)
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    max_day = f"CASE WHEN {month} = 2 THEN if({is_leap}, 29, 28) WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return (
        f"(`{key_col}` >= 10000101 AND `{key_col}` <= 99991231"
        f" AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {max_day})"
    )


def date_from_key(key_col: str) -> str:
    """Return SQL that converts a date key to a date, or to null if the key is invalid."""
    year, month, day = _split_date_key(key_col)
    return f"if({is_date_key(key_col)}, make_date(int({year}), int({month}), int({day})), NULL)"


def month_from_key(key_col: str) -> str:
    """Return SQL that converts a date key to the first day of its month, or to null if the key is invalid."""
    year, month, _ = _split_date_key(key_col)
    return f"if({is_date_key(key_col)}, make_date(int({year}), int({month}), 1), NULL)"


def key_from_date(date_col: str) -> str:
    """Return SQL that converts a date column to a date key."""
    return f"bigint(year(`{date_col}`) * 10000 + month(`{date_col}`) * 100 + day(`{date_col}`))"


def utc_date(timestamp_col: str) -> str:
    """Return SQL for the UTC date of a timestamp column, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds(`{timestamp_col}`) / 86400)))"
