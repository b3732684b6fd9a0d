"""Key-based pruning of the source extracts to the rows that a set of settlements can reference.

A bill may reference rows of any age, so only the settlements can be filtered by date. Their receipt, admission and
settlement numbers are used to look up encounters, insurer responses, invoices, lines and fees. The matched
registrations and invoices supply keys for further lookups. Each step pushes its key ranges down to the scans. For
extracts sorted by key, the data scanned therefore scales with the number of bills rather than the full history;
for unsorted extracts, this still holds for the data shuffled.

The staging rules produce the same records as on the full extracts, since every row they can reference is retained.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim

from billrelay.codes import INPATIENT, OUTPATIENT, SETTLED
from billrelay.functions.times import standard_time
from billrelay.operators.intervals import IntervalJoinSpec, interval_join
from billrelay.operators.key_sets import KeySet, KeyColumn, extract_keys
from billrelay.operators.keyed import splittable_join
from billrelay.operators.rows import union_by_name
from billrelay.parameters import DayWindow, Scope
from billrelay.runtime import broadcast_if_small, run_in_parallel
from billrelay.sources.extracts import Extracts

#: Longer windows are assumed to cover too much of the extracts for key-based pruning to be worthwhile.
LONGEST_NARROW_WINDOW_DAYS = 62

SETTLEMENT_TABLES = {
    OUTPATIENT: "outpatient_settlements",
    INPATIENT: "inpatient_settlements",
}
SETTLEMENT_TIMES = {"outpatient_settlements": "sfrq", "inpatient_settlements": "jsrq"}
#: The tables that determine whether a settlement is eligible for staging.
EVIDENCE_TABLES = ("encounters", "insurer_records", "invoices")

_IS_OUTPATIENT = f"mdtrt_type = '{OUTPATIENT}'"
_IS_INPATIENT = f"mdtrt_type = '{INPATIENT}'"
_FEE_TIMES = ("zxrq", "cfrq")

#: The keys that identify a settlement in its source table and in the ledger.
SETTLEMENT_PRIMARY_KEYS = {
    "outpatient_settlements": KeyColumn("receipt", "sjh"),
    "inpatient_settlements": KeyColumn("settlement", "xh"),
}
LEDGER_KEYS = (
    KeyColumn("receipt", "his_jssjh", _IS_OUTPATIENT),
    KeyColumn("settlement", "his_jsxh", _IS_INPATIENT),
)

#: Keys for looking up a settlement's encounter, and the insurer responses and invoices for it and its original.
EVIDENCE_KEYS = {
    "outpatient_settlements": (
        *(KeyColumn("registered receipt", column) for column in ("sjh", "ghsjh")),
        *(KeyColumn("answered receipt", column) for column in ("sjh", "tsjh")),
    ),
    "inpatient_settlements": (
        KeyColumn("admission", "syxh", period=("ksrq", "jzrq")),
        *(KeyColumn("answered settlement", column) for column in ("xh", "hcxh")),
    ),
}
# Keys for follow-up lookups from fetched registrations, fetched invoices and ledger rows.
_REGISTRATION_KEYS = (
    KeyColumn("registration", "xh", _IS_OUTPATIENT),
    *(
        KeyColumn("charged registration", column, _IS_OUTPATIENT)
        for column in ("xh", "txh")
    ),
)
_CANCELLED_INVOICE_KEY = KeyColumn("invoice", "hcxh")
_BILLED_REGISTRATION_KEY = KeyColumn("registration", "his_ghxh", _IS_OUTPATIENT)
_BILLED_ADMISSION_KEY = KeyColumn("admission", "his_syxh", _IS_INPATIENT)

_INSURER_RESPONSE_KEYS = (
    KeyColumn("answered receipt", "sjh"),
    KeyColumn("answered settlement", "jsxh"),
)
ADMISSION_KEY = KeyColumn("admission", "syxh")
#: The key columns used to look up rows in each table.
LOOKUP_KEYS_BY_TABLE = {
    "encounters": (
        KeyColumn("registered receipt", "jssjh", _IS_OUTPATIENT),
        KeyColumn("admission", "xh", _IS_INPATIENT),
    ),
    "insurer_records": (*_INSURER_RESPONSE_KEYS, ADMISSION_KEY),
    "invoices": _INSURER_RESPONSE_KEYS,
    "outpatient_lines": (
        KeyColumn("receipt", "jssjh", "kind = 'prescription'"),
        KeyColumn("charged registration", "ghxh", "kind = 'registration'"),
    ),
    "diagnoses": (ADMISSION_KEY, KeyColumn("registration", "ghxh")),
    "surgeries": (ADMISSION_KEY,),
}

Materializer = Callable[[DataFrame], DataFrame]


class NarrowedExtracts(Extracts):
    """Completed settlements in the scope and window (or those preselected in ``whole``), plus their related rows.

    ``keep`` materializes each table: the settlement and evidence tables eagerly, the others on first access.
    Ledger rows may be passed as ``bills``. Their encounters' diagnoses and surgeries are included even if the
    settlement has been deleted or now references a different encounter.
    """

    def __init__(
        self,
        whole: Extracts,
        scope: Scope,
        window: DayWindow,
        keep: Materializer,
        bills: DataFrame | None = None,
    ) -> None:
        super().__init__(whole.spark, whole.folder, whole.codes)
        self._whole = whole
        self._window = window
        self._keep = keep
        self._in_scope = [
            SETTLEMENT_TABLES[visit_type] for visit_type in scope.visit_types
        ]
        self.check(self._in_scope)
        keys = [
            extract_keys(
                self[table], SETTLEMENT_PRIMARY_KEYS[table], *EVIDENCE_KEYS[table]
            )
            for table in self._in_scope
        ]
        self._keys = KeySet(
            *keys,
            *([] if bills is None else [extract_keys(bills, _BILLED_ADMISSION_KEY)]),
        )

        fetch_tasks = [partial(self._fetch, table) for table in EVIDENCE_TABLES]
        self._tables |= zip(
            EVIDENCE_TABLES, run_in_parallel(self.spark, fetch_tasks), strict=True
        )
        keys = [
            extract_keys(self["encounters"], *_REGISTRATION_KEYS),
            extract_keys(self["invoices"], _CANCELLED_INVOICE_KEY),
        ]
        self._keys |= KeySet(
            *keys,
            *([] if bills is None else [extract_keys(bills, _BILLED_REGISTRATION_KEY)]),
        )
        if _CANCELLED_INVOICE_KEY.kind in self._keys:
            self._tables["invoices"] = self._with_cancelled(self["invoices"])

    def own_entries(self, journal: DataFrame, path: str) -> DataFrame:
        """Filter a scan of the ledger journal at ``path`` to the entries for these settlements."""
        return self._keys.stored_rows(journal, path, *LEDGER_KEYS)

    def fees_of_periods(self) -> DataFrame:
        """Return fee lines performed or ordered within a billing period of their admission, excluding any gaps."""
        fees = self["inpatient_fees"]
        periods = self["inpatient_settlements"].select("syxh", "ksrq", "jzrq")
        performed_spec, ordered_spec = (
            IntervalJoinSpec("syxh", time_col, "ksrq", "jzrq")
            for time_col in _FEE_TIMES
        )
        matched, unmatched = (
            interval_join(fees, periods, performed_spec, how)
            for how in ("left_semi", "left_anti")
        )
        return union_by_name(
            [matched, interval_join(unmatched, periods, ordered_spec, "left_semi")]
        )

    def _read(self, table: str) -> DataFrame:
        if table in SETTLEMENT_TIMES:
            return self._settlements(table)
        if table == "inpatient_fees":
            file_filter = self._keys.near_files(ADMISSION_KEY, times=_FEE_TIMES)
            return self._keep(
                self._whole.some(table, self._fees_of_stays, files=file_filter)
            )
        return (
            self._fetch(table) if table in LOOKUP_KEYS_BY_TABLE else self._whole[table]
        )

    def _settlements(self, table: str) -> DataFrame:
        if table not in self._in_scope:
            return self._whole[table].limit(0)
        if self._whole.has_chosen_settlements:
            return self._whole[table]
        time_col = SETTLEMENT_TIMES[table]
        row_filter = (
            (col("ybjszt") == SETTLED)
            & self._window.holds_source_time(time_col)
            & standard_time(time_col).isNotNull()
        )
        file_filter = self._window.meets_source_times(
            f"lowest.{time_col}", f"highest.{time_col}"
        )
        return self._keep(
            self._whole.some(table, lambda df: df.filter(row_filter), files=file_filter)
        )

    def _fetch(self, table: str) -> DataFrame:
        return self._keep(
            self._whole.by_keys(table, self._keys, *LOOKUP_KEYS_BY_TABLE[table])
        )

    def _with_cancelled(self, invoices: DataFrame) -> DataFrame:
        invoice_key = _CANCELLED_INVOICE_KEY._replace(column="xh")
        cancelled = self._whole.by_keys(
            "invoices", self._keys, invoice_key, second_order=True
        )
        return self._keep(
            union_by_name([invoices, cancelled.join(invoices, "xh", "left_anti")])
        )

    def _fees_of_stays(self, fees: DataFrame) -> DataFrame:
        """Return fee lines between the start of an admission's first billing period and the end of its last.

        A long-running account has lines across the full history, so the scan must filter on time as well as admission.
        """
        stays = (
            self["inpatient_settlements"]
            .filter("rtrim(ksrq) < rtrim(jzrq)")
            .groupBy("syxh")
            .agg(
                F.min(rtrim("ksrq")).alias("since"), F.max(rtrim("jzrq")).alias("until")
            )
        )
        candidates = fees.filter(self._keys.near(ADMISSION_KEY, times=_FEE_TIMES))
        within_stay = " OR ".join(
            f"since <= rtrim({time_col}) AND rtrim({time_col}) < until"
            for time_col in _FEE_TIMES
        )
        stays = broadcast_if_small(stays, self._keys.count(ADMISSION_KEY.kind))
        return splittable_join(
            candidates, stays, "syxh", "left_semi", f"({within_stay})"
        )


def narrow_extracts(
    extracts: Extracts,
    scope: Scope,
    window: DayWindow,
    keep: Materializer = lambda df: df,
    always: bool = False,
) -> Extracts:
    """Prune the extracts if the window is short, settlements are preselected or ``always`` is set.

    Otherwise, or if they are already :class:`NarrowedExtracts`, return them unchanged.
    """
    should_prune = (
        always
        or extracts.has_chosen_settlements
        or window.days <= LONGEST_NARROW_WINDOW_DAYS
    )
    if isinstance(extracts, NarrowedExtracts) or not should_prune:
        return extracts
    return NarrowedExtracts(extracts, scope, window, keep)
