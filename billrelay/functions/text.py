"""String helpers for hospital data, where trailing spaces are insignificant and '' represents a missing value."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, rtrim, when

from billrelay.codes import NO, YES


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(rtrim(text) == "", lit(True))


def rtrim_to_null(text: Column | str) -> Column:
    """Strip trailing spaces, returning null if the result is empty."""
    return nullif(rtrim(text), lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def default_if_blank(text: str, fallback: Column | None = None) -> Column:
    """Replace blank strings with ``fallback`` (null by default), leaving other values unchanged."""
    return when(~is_blank(text), col(text)).otherwise(fallback)


def to_flag(condition: Column) -> Column:
    """Return '1' if the condition is true, or '0' if it is false or null."""
    return when(condition, YES).otherwise(NO)


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse a string of one to ``max_digits`` ASCII digits, returning null for anything else."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_count(text: str) -> Column:
    """Parse a free-text count, returning 0 if blank and null if it is not an unsigned integer (e.g. '38+2')."""
    return (
        when(is_blank(text), 0)
        .otherwise(parse_unsigned_int(col(text), max_digits=9))
        .cast("int")
    )
