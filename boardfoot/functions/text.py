"""String expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    from_json,
    get,
    lit,
    md5,
    size,
    when,
)

SKU_DIGITS = 4

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_sku(family_col: str, product_id_col: str) -> Column:
    """Build a SKU such as OSB-0042. Longer IDs are never truncated, as that could match another product's price."""
    id_expr = f"string(`{product_id_col}`)"
    return expr(
        f"concat(`{family_col}`, '-', lpad({id_expr}, greatest({SKU_DIGITS}, length({id_expr})), '0'))"
    )


def format_month(date_col: str) -> Column:
    """Format a date column as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def parse_json_fields(json_col: str, *fields: str) -> Column:
    """Parse top-level fields into a struct of strings, or null unless the input is exactly one complete JSON object.

    Spark stops parsing after the first value, so the input is wrapped in an array and followed by a sentinel element.
    The sentinel is reached only if the input is not truncated and has no trailing content. It holds the input's
    MD5 digest, so the input cannot forge it.
    """
    fields_ddl = ", ".join(f"`{field}`: string" for field in (*fields, "_digest"))
    digest = md5(json_col)
    wrapped = concat(lit("["), json_col, lit(',{"_digest": "'), digest, lit('"}]'))
    parsed = from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)
    return when(
        (size(parsed) == 2) & (get(parsed, 1)["_digest"] == digest), get(parsed, 0)
    )


def extract_identifiers(*expressions: str) -> set[str]:
    """Return the lowercased words and backtick-quoted names in SQL expressions, a superset of referenced columns."""
    sql = " ".join(expressions).lower()
    return {*re.findall(r"\w+", sql), *re.findall(r"`([^`]+)`", sql)}
