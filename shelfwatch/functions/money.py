"""Conversions between extracted amounts and the stored money type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(8,2)"


def to_money(amount: Column) -> Column:
    """Round a double amount to decimal(8,2), halves away from zero.

    The double is first written as its shortest decimal text, so 2.675 becomes
    2.68 and 1.005 becomes 1.01 (rounding the binary value would give 2.67 and
    1.00). An amount that does not fit raises an error, failing the batch.
    """
    rounded = amount.cast("string").try_cast(MONEY_TYPE)
    return F.when(
        amount.isNotNull() & rounded.isNull(),
        F.raise_error(
            F.concat(F.lit("price out of range for decimal(8,2): "), amount.cast("string"))
        ).cast(MONEY_TYPE),
    ).otherwise(rounded)


def money_text(amount: Column) -> Column:
    """Two-decimal text of a double, halves away from zero ('2.68', '-1.00')."""
    return amount.cast("string").try_cast("decimal(20,2)").cast("string")
