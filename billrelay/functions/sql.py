"""DuckDB expressions shared by the ``sql`` modules.

Each package's ``sql`` module provides a reference implementation of its queries in plain DuckDB SQL, over views
named after the extracts. The SQL implements the rules literally, without optimization, so that it does not
share bugs with the Spark plans. The tests compare the two implementations.
"""


def trim(text: str) -> str:
    """Strip trailing spaces."""
    return f"rtrim({text}, ' ')"


def same(left: str, right: str) -> str:
    """Compare two strings for equality, ignoring trailing spaces."""
    return f"{trim(left)} = {trim(right)}"


def blank(text: str) -> str:
    """Check whether a string is null, empty or only spaces."""
    return f"coalesce({trim(text)}, '') = ''"


def texts(**columns: str) -> str:
    """Build a select list of aliased string expressions, replacing null with ''."""
    return ", ".join(
        f"coalesce({expr}, '') AS {name}" for name, expr in columns.items()
    )


def select_text_columns(table: str, names: str) -> str:
    """Build a select list of a table's string columns, replacing null with ''."""
    return texts(**{name: f"{table}.{name}" for name in names.split()})


def select_blank_columns(names: str) -> str:
    """Build a select list of empty string columns."""
    return ", ".join(f"'' AS {name}" for name in names.split())


def standard_time(time: str) -> str:
    """Convert source time to standard time. A value is valid if it round-trips through parsing and formatting."""
    normalized = f"(CASE WHEN length({trim(time)}) = 8 THEN {trim(time)} || '00:00:00' ELSE {trim(time)} END)"
    parsed = f"try_strptime({normalized}, '%Y%m%d%H:%M:%S')"
    is_valid = (
        f"strftime({parsed}, '%Y%m%d%H:%M:%S') = {normalized} AND year({parsed}) >= 1"
    )
    return f"(CASE WHEN {is_valid} THEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') END)"


def in_period(time: str, settlement: str = "s") -> str:
    """Check whether a fee time falls within an inpatient settlement's period."""
    return f"{trim(f'{settlement}.ksrq')} <= {trim(time)} AND {trim(time)} < {trim(f'{settlement}.jzrq')}"


def total(amount: str, condition: str = "true") -> str:
    """Sum the non-null amounts that match the condition, defaulting to 0."""
    return (
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS DECIMAL(26, 2))"
    )


def count(condition: str) -> str:
    """Count the rows that match the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def date_parts(time: str) -> str:
    """Build a select list that splits a standard time into ``bill_date`` and ``bill_time``."""
    return f"{time}[1:4] || {time}[6:7] || {time}[9:10] AS bill_date, {time}[12:19] AS bill_time"


def derived_id(kind: str, *parts: str) -> str:
    """Derive a deterministic 26-character id by hashing ``kind`` and ``parts``."""
    return f"'0' || upper(sha256(concat_ws('|', '{kind}', {', '.join(parts)}))[1:25])"


def with_content_ids(kind: str, columns: str, records_sql: str) -> str:
    """Prepend an id derived from each record's ``columns`` and its row number among exact duplicates."""
    content = " || ',' || ".join(
        f"coalesce(length({c}::VARCHAR) || ':' || {c}, '')" for c in columns.split()
    )
    row_number = f"row_number() OVER (PARTITION BY {content})"
    return f"SELECT {derived_id(kind, row_number, content)} AS {kind}, * FROM ({records_sql})"


def _to_scaled_integer(number: str) -> str:
    return f"CAST(CAST({number} AS DECIMAL(30, 4)) * 10000 AS HUGEINT)"


def _divide_to_cents(dividend: str, divisor: str) -> str:
    """Divide two integers to whole cents, rounding half away from zero. DuckDB would divide decimals as doubles."""
    abs_cents = f"(abs({dividend}) + abs({divisor}) // 2) // nullif(abs({divisor}), 0)"
    return f"(CAST(sign({dividend}) * sign({divisor}) * ({abs_cents}) AS DECIMAL(36, 0)) * 0.01)"


_NET_PRICE = f"({_to_scaled_integer('l.ylsj')} - {_to_scaled_integer('l.yhdj')})"
_UNITS = f"{_to_scaled_integer('l.ypsl')} * l.ts * l.cfts"

# The hospital's pricing formulas for an outpatient line item aliased as ``l``.
REGISTRATION_AMOUNT = _divide_to_cents(
    f"{_to_scaled_integer('l.xmdj')} * {_to_scaled_integer('l.xmsl')}", "1000000"
)
PRESCRIPTION_PRICE = _divide_to_cents(
    f"{_NET_PRICE} * 200", f"{_to_scaled_integer('l.ykxs')} * 2"
)
PRESCRIPTION_QUANTITY = _divide_to_cents(_UNITS, "100")
PRESCRIPTION_AMOUNT = _divide_to_cents(
    f"{_NET_PRICE} * {_UNITS}", f"{_to_scaled_integer('l.ykxs')} * 100"
)
