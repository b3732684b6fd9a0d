"""Decimal types for monetary values, and sum and sign helpers that handle nulls according to the billing rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

AMOUNT = "decimal(16,2)"
QUANTITY = "decimal(16,4)"
PRICE = "decimal(16,6)"
TOTAL = "decimal(26,2)"


def or_zero(number: Column | str) -> Column:
    """Return ``number``, replacing null with 0."""
    return coalesce(number, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def negate_if(condition: Column, number: Column) -> Column:
    """Negate ``number`` where ``condition`` is true, preserving nulls."""
    return when(condition, -number).otherwise(number)
