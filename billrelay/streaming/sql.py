"""DuckDB reference queries for the expected final output of each stream. See :mod:`billrelay.functions.sql`."""

from billrelay.functions.sql import count, in_period, same, standard_time, total, trim
from billrelay.jobs.sql import (
    EMPTY_LEDGER,
    delivered,
    delivered_from_systems,
    staged_bills,
    sums,
    pending_bills,
)
from billrelay.plans.sql import ALL_DAYS, SOURCE_KEY

SYNCED_BILLS = f"""
SELECT {SOURCE_KEY}, bill_time, self_funded_flag, rhred_flag, upload_stas, header_rows, diagnosis_rows, fee_rows,
    surgery_rows, fee_total
FROM ({delivered(staged_bills(ALL_DAYS, EMPTY_LEDGER))})"""

_DELIVERY_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT {delivery} AS delivery, * FROM ({delivered_from_systems(cutoff, ALL_DAYS)})"
    for delivery, cutoff in enumerate(("2025-04-01", "2025-07-15", "infinity"), 1)
)

BILLS_AS_FIRST_RELEASED = f"""
SELECT {SOURCE_KEY}, bill_time, self_funded_flag, rhred_flag, upload_stas, delivery, header_rows, diagnosis_rows,
    fee_rows, surgery_rows, fee_total
FROM ({_DELIVERY_SNAPSHOTS}) QUALIFY delivery = min(delivery) OVER (PARTITION BY {SOURCE_KEY})"""

_RUN_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT '{run_date}' AS run_date, * FROM ({delivered_from_systems(run_date, ALL_DAYS)})"
    for run_date in ("2025-06-29", "2025-07-03")
)

BILLS_CAUGHT_UP = f"""
SELECT {SOURCE_KEY}, bill_time, self_funded_flag, rhred_flag, upload_stas, run_date, header_rows, diagnosis_rows,
    fee_rows, surgery_rows, fee_total
FROM ({_RUN_SNAPSHOTS}) QUALIFY run_date = min(run_date) OVER (PARTITION BY {SOURCE_KEY})"""

DAILY_DELIVERIES = f"""
SELECT mdtrt_type, bill_time[1:10] AS bill_day, count(*) AS bills, {sums("file_rows", "header_rows", "fee_rows")},
    {total("medfee_amt")} AS medfee_total, {total("fee_total")} AS fee_total
FROM ({delivered(pending_bills("true"))}) GROUP BY ALL"""

INVOICE_MATCHES = f"""
SELECT i.xh AS invoice_xh, {trim("s.sjh")} AS sjh, {standard_time("s.sfrq")} AS bill_time, s.zje, i.pjdm, i.pjhm
FROM outpatient_settlements s JOIN invoices i ON {same("i.sjh", "s.sjh")} WHERE s.ybjszt = 2"""

DAILY_SETTLEMENT_TOTALS = " UNION ALL ".join(
    f"""SELECT '{visit_type}' AS mdtrt_type, coalesce({standard_time(time_col)}[1:10], 'unreadable') AS bill_day,
        count(*) AS settlements, {count(f"jlzt = {reversal_status}")} AS reversals,
        {count(f"{trim('ybdm')} = '{self_funded_code}'")} AS self_funded, {total("zje")} AS net_amount
    FROM {table} WHERE ybjszt = 2 GROUP BY ALL"""
    for visit_type, table, time_col, reversal_status, self_funded_code in (
        ("1", "outpatient_settlements", "sfrq", 2, "001"),
        ("2", "inpatient_settlements", "jsrq", 1, "101"),
    )
)

PERIOD_FEE_TOTALS = f"""
SELECT s.xh, s.syxh, count(*) AS fee_lines, {total("if(s.jlzt = 1, -f.zje, f.zje)")} AS fee_total,
    max({standard_time("f.zxrq")}) AS last_fee_time
FROM inpatient_settlements s JOIN inpatient_fees f ON f.syxh = s.syxh AND {in_period("f.zxrq")}
WHERE s.ybjszt = 2 GROUP BY ALL"""
