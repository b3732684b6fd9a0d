"""Map the hospital's item codes to the insurance catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim, substring, when

from billrelay.functions.text import null_to_empty
from billrelay.operators.keyed import KEY, first_per_key, lookup
from billrelay.sources.extracts import Extracts

# Maximum character lengths of the catalogue code and name in a fee record.
CODE_WIDTH = 50
NAME_WIDTH = 25

UNMAPPED = "none"


def get_catalogue_entries(extracts: Extracts) -> DataFrame:
    """Deduplicate the catalogue by ``code``, keeping the minimum name (null is treated as '')."""
    entries = extracts.code_list("catalogue").filter(col("code").isNotNull())
    return entries.groupBy(rtrim("code").alias("code")).agg(
        F.min(null_to_empty("name")).alias("name")
    )


def map_items(extracts: Extracts) -> DataFrame:
    """Return one row per drug or service ``item_code`` with its matching catalogue entry.

    Service mappings take precedence over drug mappings, and ``mapped_by`` records which was used. Ties are
    broken by the lowest catalogue code. Unmapped items get ``mapped_by`` 'none' and an empty code and name.
    ``medlist_codg`` and ``medlist_name`` are truncated to fit a fee record; ``catalogue_code`` is the full code.
    """
    catalogue = get_catalogue_entries(extracts).withColumn(KEY, col("code"))
    mappings = lookup(
        extracts.code_list("drug", "service"),
        "rtrim(dydm_si21)",
        catalogue,
        into="entry",
        spread_by="code",
    )
    order_by = ["entry IS NULL", "kind != 'service'", "entry.code"]
    return first_per_key(mappings, "rtrim(code)", order_by, ["kind", "entry"]).select(
        col(KEY).alias("item_code"),
        when(col("entry").isNull(), UNMAPPED).otherwise(col("kind")).alias("mapped_by"),
        null_to_empty(substring("entry.code", 1, CODE_WIDTH)).alias("medlist_codg"),
        null_to_empty(substring("entry.name", 1, NAME_WIDTH)).alias("medlist_name"),
        col("entry.code").alias("catalogue_code"),
    )


def with_catalogue_entry(
    extracts: Extracts, df: DataFrame, item_code_expr: str, spread_by: str
) -> DataFrame:
    """Add an ``entry`` struct with the item's codes and name from :func:`map_items`, or null if it is unmapped."""
    mapped_items = map_items(extracts).filter(col("mapped_by") != UNMAPPED)
    entries = mapped_items.select(
        col("item_code").alias(KEY), "medlist_codg", "medlist_name", "catalogue_code"
    )
    return lookup(df, item_code_expr, entries, into="entry", spread_by=spread_by)
