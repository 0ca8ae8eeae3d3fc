"""Numeric column expressions for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero and null if it is null."""
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents using half-up rounding.

    The last digits of a floating-point sum depend on the order of addition. Rounding to six decimals first
    removes that noise, so a total ending in exactly half a cent rounds the same way on every run.
    """
    return F.round(F.round(amount, 6), 2)
