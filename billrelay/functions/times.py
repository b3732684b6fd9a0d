"""Date and time helpers. All systems involved store timestamps as strings without a time zone.

*Source time* is ``yyyyMMddHH:mm:ss``, or ``yyyyMMdd`` for midnight, optionally padded with trailing spaces.
*Standard time* is ``yyyy-MM-dd HH:mm:ss``. Nothing in this module depends on the session time zone.
Each function takes a column name or any SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

_YEAR = r"(?!0000)[0-9]{4}"
_MINUTES_AND_SECONDS = r":[0-5][0-9]:[0-5][0-9]"
_CLOCK = rf"(?:[01][0-9]|2[0-3]){_MINUTES_AND_SECONDS}"
_SOURCE_DAY = rf"\A{_YEAR}[0-9]{{4}}"
_SOURCE_TIME = rf"{_SOURCE_DAY}(?:{_CLOCK})? *\z"
_STANDARD_TIME = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}} {_CLOCK}\z"
_SLASHED_TIME = rf"\A{_YEAR}/[0-9]{{1,2}}/[0-9]{{1,2}} (?:[01]?[0-9]|2[0-3]){_MINUTES_AND_SECONDS}\z"


def _when_matches(time: str, pattern: str, value: str) -> Column:
    """Return ``value`` only if ``time`` matches ``pattern``, because Spark's own parsers accept many formats."""
    return expr(f"CASE WHEN {time} RLIKE r'{pattern}' THEN {value} END")


def _iso_date_expr(time: str) -> str:
    return f"concat_ws('-', substr({time}, 1, 4), substr({time}, 5, 2), substr({time}, 7, 2))"


def parse_leading_date(source_time: str) -> Column:
    """Parse the first eight characters as a date, ignoring the rest. Return null if the date is invalid."""
    return _when_matches(
        source_time, _SOURCE_DAY, f"try_cast({_iso_date_expr(source_time)} AS date)"
    )


def standard_time(source_time: str) -> Column:
    """Convert source time to standard time. Return null if it is blank, malformed or not a valid date and time."""
    date_expr = _iso_date_expr(source_time)
    time_expr = f"substr(rtrim({source_time}) || '00:00:00', 9, 8)"
    validated_expr = f"CASE WHEN try_cast({date_expr} AS date) IS NOT NULL THEN {date_expr} || ' ' || {time_expr} END"
    return _when_matches(source_time, _SOURCE_TIME, validated_expr)


def parse_standard_timestamp(time: str) -> Column:
    """Strictly parse a standard time as ``timestamp_ntz``, returning null for anything else."""
    return _when_matches(time, _STANDARD_TIME, f"try_cast({time} AS timestamp_ntz)")


def parse_audit_timestamp(time: str) -> Column:
    """Like :func:`parse_standard_timestamp`, but also accepts the ``yyyy/M/d H:mm:ss`` format of older ledger rows."""
    legacy_timestamp = _when_matches(
        time, _SLASHED_TIME, f"try_cast(translate({time}, '/', '-') AS timestamp_ntz)"
    )
    return coalesce(parse_standard_timestamp(time), legacy_timestamp)


def day_of(time: str) -> Column:
    """Extract ``yyyy-MM-dd`` from a standard time."""
    return expr(f"substr({time}, 1, 10)")


def month_of(time: str) -> Column:
    """Extract ``yyyy-MM`` from a standard time."""
    return expr(f"substr({time}, 1, 7)")


def split_bill_time(time: str) -> dict[str, Column]:
    """Split a standard time into the invoice columns ``bill_date`` (yyyyMMdd) and ``bill_time`` (HH:mm:ss)."""
    return {
        "bill_date": expr(
            f"substr({time}, 1, 4) || substr({time}, 6, 2) || substr({time}, 9, 2)"
        ),
        "bill_time": expr(f"substr({time}, 12, 8)"),
    }
