"""Hospital pricing rules for outpatient lines.

Every value is computed exactly from the unrounded inputs and then rounded once to two decimal places, with
ties rounded away from zero (HALF_UP).
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    rtrim,
    try_divide,
    try_multiply,
    when,
)

from billrelay.functions.money import AMOUNT, PRICE, QUANTITY
from billrelay.sources.extracts import Extracts

# Decimal scale of the prices and quantities on outpatient lines.
_LINE_SCALE = 4


def _to_scaled_integer(value: Column, scale: int) -> Column:
    return (value * 10**scale).cast("decimal(26,0)")


def _prorate_by_pack_size(value: Column, multiplier: Column) -> Column:
    """Compute ``value * multiplier / ykxs`` rounded to two decimal places, or null if the pack size is zero.

    Spark may reduce the scale of a decimal product or quotient to six, and double rounding would then turn
    0.00499999 into 0.01. To avoid this, divide scaled integers and truncate exactly to three decimal places.
    Typical values fit in 64 bits; only larger ones fall back to the slower 38-digit decimal arithmetic.
    """
    scale = 2 * _LINE_SCALE
    scaled = _to_scaled_integer(value, scale)
    divisor = nullif(_to_scaled_integer(col("ykxs"), scale - 3), lit(0))

    bigint_product = try_multiply(scaled.try_cast("bigint"), multiplier)
    decimal_product = try_multiply(scaled, multiplier)
    truncated = coalesce(
        call_function("div", bigint_product, divisor.cast("bigint")) * Decimal("0.001"),
        try_divide(decimal_product - decimal_product % divisor, divisor * 1000),
    )
    return F.round(truncated, 2)


def _net_pack_price() -> Column:
    return col("ylsj") - col("yhdj")


def _doses() -> Column:
    return col("ts").cast("bigint") * col("cfts")


def registration_amount() -> Column:
    """Compute a registration line's amount: price times quantity."""
    return F.round(col("xmdj") * col("xmsl"), 2)


def prescription_price() -> Column:
    """Compute a prescription line's unit price: the discounted pack price divided by the pack size."""
    return _prorate_by_pack_size(_net_pack_price(), lit(1))


def prescription_quantity() -> Column:
    """Compute the units dispensed for a prescription line: quantity times days times repeats."""
    return F.round(col("ypsl") * _doses(), 2)


def prescription_amount() -> Column:
    """Compute a prescription line's amount from the unrounded unit price and quantity.

    The result is null for a null input, a zero pack size, or overflow (over 10^22, far beyond any column's range).
    """
    return _prorate_by_pack_size(_net_pack_price() * col("ypsl"), _doses())


def price_lines(extracts: Extracts) -> DataFrame:
    """Compute ``price``, ``quantity`` and ``amount`` for every line. Each is null if unknown or on overflow."""

    def select_by_kind(
        registration: Column, prescription: Column, sql_type: str
    ) -> Column:
        is_registration = col("kind") == "registration"
        return when(is_registration, registration.try_cast(sql_type)).otherwise(
            prescription.try_cast(sql_type)
        )

    return extracts["outpatient_lines"].select(
        "xh",
        "kind",
        rtrim("xmdm").alias("item_code"),
        select_by_kind(col("xmdj"), prescription_price(), PRICE).alias("price"),
        select_by_kind(col("xmsl"), prescription_quantity(), QUANTITY).alias(
            "quantity"
        ),
        select_by_kind(registration_amount(), prescription_amount(), AMOUNT).alias(
            "amount"
        ),
    )
