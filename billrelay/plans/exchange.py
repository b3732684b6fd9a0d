"""Transform staged bills into rows for the seven exchange tables."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from billrelay.codes import INPATIENT, NO, YES
from billrelay.functions.text import parse_count, null_to_empty, default_if_blank
from billrelay.functions.times import split_bill_time
from billrelay.operators.key_sets import KeySet, KeyColumn, extract_keys
from billrelay.operators.keyed import splittable_join
from billrelay.operators.rows import first_matching_rule
from billrelay.parameters import Institution
from billrelay.plans.records import is_insured
from billrelay.sources.exchange_layouts import EXCHANGE_LAYOUTS
from billrelay.sources.staging_layouts import (
    BILL_DAY,
    BILL_ID,
    RECORD_LAYOUTS,
    INPATIENT_COLUMNS,
    VISIT_ID,
)

# Returns the staged records for a given table name.
RecordReader = Callable[[str], DataFrame]

# Constants the exchange requires for a bill delivered by the hospital and not yet read by the insurer.
_FIXED_VALUES = {
    "bill_type": "1",
    "reim_flag": YES,
    "read_stas": NO,
    "rept_upld_flag": NO,
    "qury_rstl_flag": NO,
}

# Settlement types (setl_type).
_INSURED, _SELF_FUNDED = "1", "2"


def make_bill_record_reader(
    bills_df: DataFrame, read_records: RecordReader
) -> RecordReader:
    """Return a reader that prefilters records to ``bills_df``, which should be a small, materialized subset of bills.

    The filter is approximate and may return records of other bills. Joining to ``bills_df`` drops these false positives.
    """
    key_columns = {name: KeyColumn(name, name) for name in (BILL_ID, VISIT_ID)}
    key_set = KeySet(extract_keys(bills_df, *key_columns.values()))
    return lambda table: key_set.likely_rows_of(
        read_records(table), key_columns[RECORD_LAYOUTS[table].owner]
    )


def with_bill_record(ledger_df: DataFrame, read_records: RecordReader) -> DataFrame:
    """Left join ledger rows to their bill records; ``has_bill`` is null for unmatched rows.

    Every exchange table needs the bill columns, so each job performs this join once.
    """
    bills_df = (
        read_records("bill")
        .drop("bill_date", "bill_time")
        .withColumn("has_bill", lit(True))
    )
    return ledger_df.join(bills_df, BILL_ID, "left")


@dataclass(frozen=True)
class ExchangeRows:
    """Builds exchange rows from ``bills``, the output of :func:`with_bill_record`, keeping the bill ID and ``bill_day``.

    Every row includes invoice fields, so a bill without a bill record produces no rows. The header
    and relation tables also require a visit record.
    """

    bills: DataFrame
    records: RecordReader
    institution: Institution
    published_at: str

    def table(self, name: str) -> DataFrame:
        """Build the rows for the named exchange table."""
        builders = {
            "header": self.headers,
            "file": self.files,
            "diagnosis": self.diagnoses,
            "fee": self.fees,
            "surgery": self.surgeries,
            "status": self.statuses,
            "relation": self.relations,
        }
        return builders[name]()

    def headers(self) -> DataFrame:
        """Return one row per bill with its visit, invoice, amounts and child row counts (null if there are none)."""
        df = self._invoiced().join(
            self._counts("fee", "fee_detl_count"), BILL_ID, "left"
        )
        df = (
            df.join(self.records("visit"), VISIT_ID)
            .join(self._counts("diagnosis", "diag_info_count"), VISIT_ID, "left")
            .join(self._counts("surgery", "oprn_info_count"), VISIT_ID, "left")
        )
        inpatient_exprs = {
            **{
                name: null_to_empty(name)
                for name in ("dscg_way", "adm_caty", "dscg_caty")
            },
            **{name: parse_count(name) for name in ("fetts", "geso_val", "fetus_cnt")},
            "die_date": default_if_blank("die_date"),
            "oprn_info_count": col("oprn_info_count"),
        }
        column_mapping = {
            "elec_setl_cert_flag": "rhred_flag",
            "bill_amt": "medfee_amt",
            **split_bill_time("bill_time"),
            **{
                name: when(_is_inpatient(), expr)
                for name, expr in inpatient_exprs.items()
            },
        }
        return self._conform("header", df, column_mapping, nullable=INPATIENT_COLUMNS)

    def files(self) -> DataFrame:
        """Return the location where the insurer can fetch each bill's invoice."""
        return self._conform("file", self._invoiced())

    def statuses(self) -> DataFrame:
        """Return each invoice's identifiers and reversal flag."""
        return self._conform("status", self._invoiced())

    def diagnoses(self) -> DataFrame:
        """Return diagnosis records joined to their bill's invoice."""
        return self._children("diagnosis", self._invoiced())

    def fees(self) -> DataFrame:
        """Return fee records joined to their bill's invoice. The exchange links fees to the visit, not the bill."""
        return self._children("fee", self._invoiced())

    def surgeries(self) -> DataFrame:
        """Return surgery records joined to their bill's invoice, for inpatient bills only."""
        return self._children("surgery", self._invoiced().filter(_is_inpatient()))

    def relations(self) -> DataFrame:
        """Link each invoice to the insurer's settlement, with the earliest primary and secondary diagnoses."""
        diagnosis = struct(
            *(
                null_to_empty(name).alias(name)
                for name in ("diag_time", "diag_code", "diag_name")
            )
        )
        is_primary = col("maindiag_flag") == YES
        first_diagnoses_df = (
            self.records("diagnosis")
            .groupBy(VISIT_ID)
            .agg(
                F.min(when(is_primary, diagnosis)).alias("main"),
                F.min(when(~is_primary, diagnosis)).alias("other"),
            )
        )
        column_mapping = {
            "med_type": "mdtrt_type",
            "bill_date": "bill_time",
            "setl_date": "bill_time",
            "psn_no": "hi_no",
            "insu_type": "insutype",
            "maindiag_code": "main.diag_code",
            "maindiag_name": "main.diag_name",
            "scddiag_code": "other.diag_code",
            "scddiag_name": "other.diag_name",
        }
        df = (
            self._invoiced()
            .join(self.records("visit"), VISIT_ID)
            .join(first_diagnoses_df, VISIT_ID, "left")
        )
        return self._conform("relation", df, column_mapping)

    def headerless(self) -> DataFrame:
        """Return bills that produce no header row, with the first matching ``reason``: 'no_bill' or 'no_visit'."""
        visits_df = self.records("visit").select(VISIT_ID, lit(True).alias("has_visit"))
        reason = first_matching_rule(
            {"no_bill": isnull("has_bill"), "no_visit": isnull("has_visit")}
        )
        return (
            self.bills.join(visits_df, VISIT_ID, "left")
            .select(BILL_ID, reason.alias("reason"), BILL_DAY)
            .filter(col("reason").isNotNull())
        )

    def _invoiced(self) -> DataFrame:
        return self.bills.filter("has_bill")

    def _counts(self, table: str, count_column: str) -> DataFrame:
        return (
            self.records(table)
            .groupBy(RECORD_LAYOUTS[table].owner)
            .agg(count("*").alias(count_column))
        )

    def _children(self, table: str, bills_df: DataFrame) -> DataFrame:
        return self._conform(
            table,
            splittable_join(self.records(table), bills_df, RECORD_LAYOUTS[table].owner),
        )

    def _conform(
        self,
        table: str,
        df: DataFrame,
        column_mapping: Mapping[str, Column | str] | None = None,
        nullable: Collection[str] = (),
    ) -> DataFrame:
        layout = EXCHANGE_LAYOUTS[table]
        literal_values = {
            **_FIXED_VALUES,
            "supnins_code": self.institution.supervisor_code,
            "fixmedins_code": self.institution.code,
            "fixmedins_name": self.institution.name,
            "fix_blng_admdvs": self.institution.region_code,
            "blng_admdvs_code": self.institution.region_code,
            "crte_time": self.published_at,
            "updt_time": self.published_at,
        }
        common_exprs = {
            name: lit(value)
            for name, value in literal_values.items()
            if name in layout.columns
        }
        common_exprs["setl_type"] = when(is_insured(), _INSURED).otherwise(_SELF_FUNDED)
        passthrough_columns = [
            name for name in (BILL_ID, BILL_DAY) if name not in layout.columns
        ]
        return layout.conform(
            df,
            {**common_exprs, **(column_mapping or {})},
            nullable=nullable,
            keep=passthrough_columns,
        )


def _is_inpatient() -> Column:
    return col("mdtrt_type") == INPATIENT
