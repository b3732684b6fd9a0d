"""Generate a longer synthetic history by replicating extracts into earlier years."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, mode, sequence

from billrelay.sources.extracts import Extracts
from billrelay.sources.hospital_layouts import SOURCE_TIME_COLUMNS

_RECEIPT_KEY_COLUMNS = ("sjh", "tsjh", "ghsjh", "jssjh")
_NUMERIC_KEY_COLUMNS = (
    "xh",
    "txh",
    "ghxh",
    "syxh",
    "jsxh",
    "hcxh",
    "tmxxh",
    "feedetl_sn",
)


class ExtendedHistoryExtracts(Extracts):
    """Extracts extended with copies of their rows, backdated in two-year steps and assigned lower keys.

    The admission with the most fee lines is treated as a long-running account and keeps its key in every copy.
    """

    def __init__(self, spark, folder: str, times: int) -> None:
        super().__init__(spark, folder)
        self._times = times
        self._standing = (
            Extracts(spark, folder)["inpatient_fees"].agg(mode("syxh")).first()[0]
        )

    def _read(self, table: str) -> DataFrame:
        df = super()._read(table)
        if table == "code_lists":
            return df
        exprs = {
            name: f"if({name} = {self._standing}, {name}, {name} - 1000000 * back)"
            for name in _NUMERIC_KEY_COLUMNS
        }
        exprs |= {
            name: f"if(back = 0 OR rtrim({name}) = '', {name}, 'R' || back || {name})"
            for name in _RECEIPT_KEY_COLUMNS
        }
        for name in SOURCE_TIME_COLUMNS.get(table, ()):
            exprs[name] = (
                f"coalesce((try_cast(left({name}, 4) AS int) - 2 * back) || substr({name}, 5), {name})"
            )
        replicated_df = df.withColumn(
            "back", explode(sequence(lit(0), lit(self._times - 1)))
        )
        return replicated_df.selectExpr(
            *(f"{exprs.get(name, name)} AS {name}" for name in df.columns)
        )
