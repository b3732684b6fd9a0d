"""Expected results for the job test scenarios, as plain DuckDB SQL. See :mod:`billrelay.functions.sql`."""

from billrelay.audits.sql import DELIVERY_DISCREPANCIES, OWNED_ROWS, due_rows
from billrelay.functions.sql import count, total
from billrelay.plans import sql as rules
from billrelay.plans.sql import (
    HALF_YEAR,
    RUN_TIME,
    SOURCE_KEY,
    DateRange,
    in_window,
    worklist,
)

EMPTY_LEDGER = "(FROM ledger WHERE false)"
SCOPES = """(VALUES ('outpatient', '1'), ('inpatient', '2'), ('all', '1'), ('all', '2')) scopes(scope, mdtrt_type)"""

_RECORD_KINDS = ("visit", "bill", "diagnosis", "fee", "surgery")
_ROW_COUNT_COLUMNS = ", ".join(f"{kind}_rows" for kind in _RECORD_KINDS)
_DUMP_RECORD_SUMMARIES = """SELECT kind, if(kind IN ('visit', 'bill'), record_id, parent_id) AS owner, true AS sound,
    coalesce(bill_no, '') AS bill_no, medfee_amt, hifp_pay_amt, detitem_fee_sumamt, psn_name, chfpdr_name,
    record_id AS record FROM staged_records"""


def sums(*columns: str) -> str:
    """Build a select list that sums each count column, keeping its name as the alias."""
    return ", ".join(
        f"CAST(coalesce(sum({name}), 0) AS BIGINT) AS {name}" for name in columns
    )


def with_records(bills_sql: str, summaries_sql: str) -> str:
    """Build a query that adds record and reject counts, bill amounts and the ``records`` list to each bill."""
    row_counts = ", ".join(
        f"""{count(f"kind = '{kind}' AND sound")} AS {kind}_rows"""
        for kind in _RECORD_KINDS
    )
    bill_aggs = (
        f"min({name}) FILTER (kind = 'bill') AS {name}"
        for name in ("bill_no", "medfee_amt", "hifp_pay_amt")
    )
    visit_aggs = (
        f"min({name}) FILTER (kind = 'visit') AS {name}"
        for name in ("psn_name", "chfpdr_name")
    )
    return f"""
    WITH bills AS MATERIALIZED ({bills_sql})
    SELECT b.*, {row_counts}, {", ".join(bill_aggs)}, {", ".join(visit_aggs)},
        {total("detitem_fee_sumamt", "kind = 'fee' AND sound")} AS fee_total,
        list_sort(list(record::VARCHAR) FILTER (sound)) AS records,
        {count("kind = 'fee' AND NOT sound")} AS bad_fee, {count("kind = 'surgery' AND NOT sound")} AS bad_surgery
    FROM bills b LEFT JOIN (
        SELECT x.setl_bill_id AS bill, r.* FROM ({summaries_sql}) r JOIN (
            SELECT setl_bill_id, setl_bill_id AS owner, true AS by_bill FROM bills UNION ALL
            SELECT setl_bill_id, bill_mdtrt_info_id, false FROM bills
        ) x ON x.owner = r.owner AND x.by_bill = (r.kind IN ('bill', 'fee'))
    ) ON bill = b.setl_bill_id
    GROUP BY ALL"""


def staged_bills(
    date_range: DateRange, ledger: str = "ledger", hospital: str = "H0001"
) -> str:
    """Build a query for the bills a staging run selects in a date range, with their record counts."""
    return with_records(worklist(date_range, ledger, hospital), rules.RECORD_SUMMARIES)


def pending_bills(condition: str) -> str:
    """Build a query for the dump's bills that await publishing and match ``condition``, with their record counts."""
    pending_sql = f"FROM ledger WHERE mdtrt_type IN ('1', '2') AND upload_stas IN ('2', '3') AND {condition}"
    return with_records(pending_sql, _DUMP_RECORD_SUMMARIES)


def delivered(bills_sql: str) -> str:
    """Build a query that maps bills and their record counts to the values the exchange receives."""
    return f"""
    SELECT setl_bill_id, {SOURCE_KEY}, bill_time, self_funded_flag, rhred_flag, '4' AS upload_stas,
        bill_rows * visit_rows AS header_rows, bill_rows AS file_rows, bill_rows AS status_rows,
        header_rows AS relation_rows, bill_rows * diagnosis_rows AS diagnosis_rows,
        if(mdtrt_type = '2', bill_rows * surgery_rows, 0) AS surgery_rows, bill_rows * fee_rows AS fee_rows,
        if(bill_rows = 1, fee_total, 0) AS fee_total, if(header_rows = 1, bill_no, NULL) AS bill_no,
        if(header_rows = 1, medfee_amt, NULL) AS medfee_amt, if(header_rows = 1, hifp_pay_amt, NULL) AS hifp_pay_amt,
        if(header_rows = 1, psn_name, NULL) AS psn_name, if(header_rows = 1, chfpdr_name, NULL) AS chfpdr_name
    FROM ({bills_sql})"""


_STAGED = staged_bills(HALF_YEAR)
_PUBLISHED = delivered(pending_bills(in_window("bill_time", HALF_YEAR)))
_STAGED_BILL_COLUMNS = """setl_bill_id, upload_stas = '1' AS resumed, '2' AS upload_stas, visit_rows > 0 AS has_visit,
    bill_no, medfee_amt, hifp_pay_amt, diagnosis_rows"""
_PUBLISHED_BILL_COLUMNS = f"""setl_bill_id, upload_stas, {RUN_TIME} AS updt_time, header_rows, file_rows, status_rows,
    relation_rows, diagnosis_rows"""

STAGED_OUTPATIENT_BILLS = f"""
SELECT his_ghxh, his_jssjh, {_STAGED_BILL_COLUMNS}, fee_rows, fee_total FROM ({_STAGED}) WHERE mdtrt_type = '1'"""

STAGED_INPATIENT_BILLS = f"""
SELECT his_syxh, his_jsxh, {_STAGED_BILL_COLUMNS}, surgery_rows, fee_rows, fee_total
FROM ({_STAGED}) WHERE mdtrt_type = '2'"""

STAGED_PER_SCOPE = f"""
SELECT scope, {count("upload_stas = '0'")} AS new_bills, {count("upload_stas = '1'")} AS resumed_bills,
    {sums(*_ROW_COUNT_COLUMNS.split(", "))}, {total("fee_total")} AS fee_total, count(setl_bill_id) > 0 AS had_work
FROM {SCOPES} LEFT JOIN (FROM ({_STAGED}) WHERE self_funded_flag = '0') USING (mdtrt_type) GROUP BY scope"""

STAGED_AFTER_RESTART = f"""
SELECT {SOURCE_KEY}, '1' AS state_at_stop, '2' AS upload_stas, true AS ids_kept, {_ROW_COUNT_COLUMNS}, fee_total
FROM ({_STAGED})"""

REJECT_COUNTS = f"""
FROM (
    SELECT {SOURCE_KEY}, unnest(['no_visit', 'no_bill', 'bad_fee', 'bad_surgery']) AS reason,
        unnest([1 - visit_rows, 1 - bill_rows, bad_fee, bad_surgery]) AS rejected_rows
    FROM ({_STAGED})
) WHERE rejected_rows > 0"""

MERGED_LEDGER = f"""
WITH work AS MATERIALIZED ({worklist(HALF_YEAR)})
SELECT setl_bill_id, bill_mdtrt_info_id, setl_bill_id AS old_setl_bill_id, {SOURCE_KEY}, bill_time, rhred_flag,
    self_funded_flag, if(resumed, '2', upload_stas) AS upload_stas, crte_time,
    if(resumed, {RUN_TIME}, updt_time) AS updt_time, if(resumed, 'resumed', 'kept') AS outcome
FROM (SELECT *, EXISTS (FROM work w WHERE w.resumed_setl_bill_id = l.setl_bill_id) AS resumed FROM ledger l)
UNION ALL
SELECT setl_bill_id, bill_mdtrt_info_id, NULL, {SOURCE_KEY}, bill_time, rhred_flag, self_funded_flag, '2',
    {RUN_TIME}, {RUN_TIME}, 'added'
FROM work WHERE upload_stas = '0'"""

LOADED_ROW_COUNTS = f"""
SELECT 'ledger' AS staging_table, 0::BIGINT AS rows_after_init, count(*) AS stored_rows, 0::BIGINT AS rejected_rows
FROM ledger
UNION ALL
SELECT kind, 0, {count("complete")}, {count("NOT complete")}
FROM (SELECT unnest({list(_RECORD_KINDS)}) AS kind) LEFT JOIN (
    SELECT kind, CASE kind
        WHEN 'visit' THEN biz_sn || psn_name || begntime || endtime || med_type
        WHEN 'bill' THEN bill_stas_id || setl_rlts_id || medfee_amt || bill_code || bill_no || bill_chkcode
            || bill_amt || bill_date || bill_time
        WHEN 'fee' THEN parent_id || fee_ocur_time || cnt || pric || detitem_fee_sumamt || medlist_codg
        ELSE parent_id END IS NOT NULL AS complete
    FROM staged_records
) USING (kind) GROUP BY kind"""

PUBLISHED_OUTPATIENT_BILLS = f"""
SELECT {_PUBLISHED_BILL_COLUMNS}, fee_rows, fee_total FROM ({_PUBLISHED}) WHERE mdtrt_type = '1'"""

PUBLISHED_INPATIENT_BILLS = f"""
SELECT {_PUBLISHED_BILL_COLUMNS}, surgery_rows, fee_rows, fee_total FROM ({_PUBLISHED}) WHERE mdtrt_type = '2'"""

_EXCHANGE_TABLES = {
    "header": (rules.EXCHANGE_HEADERS, "medfee_amt"),
    "file": (rules.EXCHANGE_FILES, "0"),
    "diagnosis": (rules.EXCHANGE_DIAGNOSES, "0"),
    "fee": (rules.EXCHANGE_FEES, "detitem_fee_sumamt"),
    "surgery": (rules.EXCHANGE_SURGERIES, "0"),
    "status": (rules.EXCHANGE_STATUSES, "0"),
    "relation": (rules.EXCHANGE_RELATIONS, "medfee_amt"),
}

PUBLISHED_PER_SCOPE = f"WITH published AS MATERIALIZED ({_PUBLISHED}) " + " UNION ALL ".join(
    f"""SELECT scope, '{table}' AS exchange_table, count(setl_bill_id) AS pending_bills,
        pending_bills > 0 AS had_work, CAST(coalesce(sum({table}_rows), 0) AS BIGINT) AS written_rows,
        {count(f"{table}_rows > 0")} AS bills_with_rows
    FROM {SCOPES} LEFT JOIN published USING (mdtrt_type) GROUP BY scope"""
    for table in _EXCHANGE_TABLES
)

REPAIRED_EXCHANGE = f"""
WITH mended AS MATERIALIZED (
    SELECT setl_bill_id FROM ledger SEMI JOIN ({DELIVERY_DISCREPANCIES}) USING (setl_bill_id)
        SEMI JOIN staged_records ON kind = 'bill' AND record_id = setl_bill_id
    WHERE upload_stas IN ('2', '3', '4')
)
SELECT exchange_table, row_id, bill_code, bill_no,
    if(exchange_table IN ('header', 'relation', 'fee'), amount, NULL) AS amount, crte_time, false AS repaired
FROM ({OWNED_ROWS}) ANTI JOIN mended USING (setl_bill_id)
UNION ALL
SELECT exchange_table, row_id, bill_code, bill_no, amount, {RUN_TIME}, true
FROM ({due_rows("true")}) SEMI JOIN mended USING (setl_bill_id)"""

DATABASE_TOTALS = " UNION ALL ".join(
    f"""SELECT '{table}' AS exchange_table, count(*) AS rows_first, count(*) AS rows_after_retry,
        {total(amount_expr)} AS amount_total FROM ({table_sql})"""
    for table, (table_sql, amount_expr) in _EXCHANGE_TABLES.items()
)

_LAST_DAY = ("2025-06-30", "2025-07-01")
_STORED_KEY = ", ".join(
    f"if(l.setl_bill_id IS NULL, b.{name}, l.{name}) AS {name}"
    for name in SOURCE_KEY.split(", ")
)

PUBLISHED_BY_DAILY_RUN = f"""
SELECT {_STORED_KEY}, b.upload_stas, staged_now, bill_no, medfee_amt, header_rows, diagnosis_rows, fee_rows,
    surgery_rows
FROM (
    SELECT *, true AS staged_now FROM ({delivered(staged_bills(_LAST_DAY))}) UNION ALL
    SELECT *, false FROM ({delivered(pending_bills(in_window("bill_time", _LAST_DAY)))})
) b LEFT JOIN ledger l USING (setl_bill_id)"""

BACKFILL_TOTALS = f"""
SELECT bill_time[1:7] AS bill_month, mdtrt_type, count(*) AS bills, {count("rhred_flag = '1'")} AS reversals,
    {count("self_funded_flag = '1'")} AS self_funded,
    {sums("header_rows", "diagnosis_rows", "fee_rows", "surgery_rows")}, {total("medfee_amt")} AS medfee_total,
    {total("hifp_pay_amt")} AS fund_total, {total("fee_total")} AS fee_total
FROM ({delivered(staged_bills(HALF_YEAR, EMPTY_LEDGER))}) GROUP BY ALL"""


def build_extract_ctes(
    cutoff_date: str, staff_visit_types: str = "'1', '2'", condition: str = "true"
) -> str:
    """Build the ten extract CTEs from source rows that arrived before ``cutoff_date`` and match ``condition``."""

    def select_from(*tables: str) -> str:
        return f"(FROM system_rows WHERE source_table IN {[*tables]} AND arrived < '{cutoff_date}' AND {condition})"

    visit_columns = "mdtrt_id, insutype, psn_no, insuplc_admdvs, begntime, med_type, matn_type, birctrl_type"
    payment_columns = "setl_id, fulamt_ownpay_amt, hifp_pay, oth_pay, acct_pay, psn_cash_pay, psn_part_amt, inscp_scp_amt"
    return f"""
    WITH encounters AS MATERIALIZED (
        SELECT '1' AS mdtrt_type, r.xh, r.txh, r.jssjh, r.ysdm, p.sfzh, p.hzxm, p.sex, p.blh,
            p.xh IS NOT NULL AS has_patient
        FROM {select_from("clinic_registrations")} r LEFT JOIN {select_from("clinic_patients")} p ON p.xh = r.patid
        UNION ALL BY NAME SELECT '2' AS mdtrt_type, xh, sfzh, hzxm, sex, rqrq, cqrq, ysdm FROM {select_from("ward_admissions")}
    ), outpatient_settlements AS MATERIALIZED (
        FROM clinic_settlements WHERE arrived < '{cutoff_date}'
    ), inpatient_settlements AS MATERIALIZED (
        SELECT xh, syxh, hcxh, jsrq, ksrq, jzrq, ybjszt, ybdm, jlzt, zje FROM {select_from("ward_settlements")}
    ), outpatient_lines AS MATERIALIZED (
        SELECT 'registration' AS kind, xh, ghxh, xmdm, xmmc, xmdj, xmsl FROM {select_from("clinic_registration_lines")}
        UNION ALL BY NAME
        SELECT 'prescription' AS kind, l.xh, p.jssjh, l.tmxxh, l.ypdm AS xmdm, l.ypmc AS xmmc, l.ypgg, l.ts, l.cfts,
            l.ylsj, l.yhdj, l.ykxs, l.cf_ypsl AS ypsl
        FROM {select_from("clinic_prescription_lines")} l LEFT JOIN {select_from("clinic_prescriptions")} p ON p.xh = l.cfxh
    ), inpatient_fees AS MATERIALIZED (
        SELECT coalesce(h.syxh, i.syxh) AS syxh, h.zxrq, h.ypsl, h.ypdj, h.zje, h.ypdm, h.ypmc, h.ypgg, i.cfrq, i.cnt,
            i.pric, i.det_item_fee_sumamt, i.med_chrgitm_type, i.dydm, i.xmmc, i.xmgg, i.chrgitm_lv, i.ybshbz
        FROM {select_from("ward_fees")} h FULL JOIN {select_from("ward_insurer_fees")} i ON i.xh = h.xh AND i.syxh = h.syxh
    ), insurer_records AS MATERIALIZED (
        SELECT 'visit' AS kind, xh, sjh, {visit_columns}, ipt_otp_no FROM {select_from("clinic_insurer_visits")}
        UNION ALL BY NAME SELECT 'settlement' AS kind, xh, sjh, {payment_columns} FROM {select_from("clinic_insurer_settlements")}
        UNION ALL BY NAME SELECT 'cancellation' AS kind, xh, sjh FROM {select_from("clinic_cancellations")}
        UNION ALL BY NAME
        SELECT 'line' AS kind, xh, sjh, feedetl_sn, med_chrgitm_type, pric, cnt, det_item_fee_sumamt, chrgitm_lv
        FROM {select_from("clinic_insurer_lines")}
        UNION ALL BY NAME
        SELECT 'visit' AS kind, xh, syxh, {visit_columns}, ybdjzt, endtime, fetts, geso_val, fetus_cnt, dscg_way, die_date,
            ipt_no, medrcdno, atddr_no, chfpdr_name, adm_dept_codg, dscg_dept_codg
        FROM {select_from("ward_insurer_visits")}
        UNION ALL BY NAME SELECT 'settlement' AS kind, xh, jsxh, {payment_columns} FROM {select_from("ward_insurer_settlements")}
        UNION ALL BY NAME SELECT 'cancellation' AS kind, xh, jsxh FROM {select_from("ward_cancellations")}
    ), invoices AS MATERIALIZED (
        SELECT xh, sjh, hcxh, pjdm, pjhm, jym, kpd, url FROM {select_from("clinic_invoices")}
        UNION ALL BY NAME SELECT xh, jsxh, pjdm, pjhm, jym, kpd, url FROM {select_from("ward_invoices")}
    ), diagnoses AS MATERIALIZED (
        SELECT ghxh, zdlb, zdlx, zddm, zdmc, lrrq AS zdrq, ysdm FROM {select_from("clinic_diagnoses")}
        UNION ALL BY NAME SELECT syxh, zdlb, zdlx, zddm, zdmc, zdrq, zdysdm AS ysdm FROM {select_from("ward_diagnoses")}
    ), surgeries AS MATERIALIZED (
        SELECT xh, syxh, jlzt, ssdj, ssmc, ssdm, kssj, jssj, mzkssj, mzjssj,
            ARRAY(SELECT struct_pack(m.rylb, m.ryxm, m.rydm) FROM {select_from("ward_surgical_teams")} m WHERE m.ssxh = s.xh)
                AS team
        FROM {select_from("ward_surgeries")} s
    ), code_lists AS MATERIALIZED (
        SELECT 'staff' AS kind, id AS code, name, if(source_table = 'clinic_staff', '1', '2') AS mdtrt_type
        FROM system_lists WHERE source_table IN ('clinic_staff', 'ward_staff') AND mdtrt_type IN ({staff_visit_types})
        UNION ALL BY NAME
        SELECT 'drug' AS kind, ypdm AS code, dydm_si21 FROM system_lists WHERE source_table = 'clinic_drugs'
        UNION ALL BY NAME
        SELECT 'service' AS kind, id AS code, dydm_si21 FROM system_lists WHERE source_table = 'clinic_services'
        UNION ALL BY NAME
        SELECT 'catalogue' AS kind, hilist_code AS code, hilist_name AS name
        FROM system_lists WHERE source_table = 'clinic_catalogue'
    )"""


def delivered_from_systems(
    cutoff_date: str, date_range: DateRange, hospital: str = "H0001"
) -> str:
    """Build a query for a date range's delivered bills, using source rows that arrived before ``cutoff_date``."""
    bills_sql = delivered(staged_bills(date_range, EMPTY_LEDGER, hospital))
    header_columns = ", ".join(
        f"if(has_patient, {name}, NULL) AS {name}"
        for name in ("psn_name", "chfpdr_name", "medfee_amt")
    )
    return f"""
    FROM (
        {build_extract_ctes(cutoff_date, "'1'")} SELECT b.* REPLACE (if(has_patient, header_rows, 0) AS header_rows, {header_columns})
        FROM ({bills_sql}) b JOIN encounters r ON b.mdtrt_type = '1' AND r.mdtrt_type = '1' AND r.xh = b.his_ghxh
    ) UNION ALL FROM ({build_extract_ctes(cutoff_date, "'2'")} FROM ({bills_sql}) WHERE mdtrt_type = '2')"""


_EXTRACTS = """encounters outpatient_settlements inpatient_settlements outpatient_lines inpatient_fees insurer_records
    invoices diagnoses surgeries code_lists""".split()
_DELIVERY_COLUMNS = "upload_stas, psn_name, chfpdr_name, medfee_amt, header_rows, diagnosis_rows, fee_rows, surgery_rows"

CONSOLIDATED_EXTRACTS = f"""
{build_extract_ctes("infinity")}
SELECT extract_table, kind, mdtrt_type, xh, sjh, jssjh, ghxh, syxh, jsxh, has_patient, sfzh, hzxm, ysdm, xmdm, xmmc,
    zdrq, pjhm, zje, det_item_fee_sumamt, hifp_pay, len(team)::INTEGER AS team_size, code, name, dydm_si21
FROM ({" UNION ALL BY NAME ".join(f"SELECT '{table}' AS extract_table, * FROM {table}" for table in _EXTRACTS)})"""

BILLS_OF_TWO_DAILY_RUNS = " UNION ALL ".join(
    f"SELECT {SOURCE_KEY}, '{run_date}' AS run_date, {_DELIVERY_COLUMNS}, fee_total FROM ({delivered_from_systems(run_date, (prev_date, run_date))})"
    for prev_date, run_date in (_LAST_DAY, ("2025-07-01", "2025-07-02"))
)

BILLS_OF_TWO_HOSPITALS = f"""
SELECT 'H0001' AS fixmedins_code, {SOURCE_KEY}, setl_bill_id, {_DELIVERY_COLUMNS}
FROM ({delivered(staged_bills(HALF_YEAR, EMPTY_LEDGER))})
UNION ALL
SELECT 'H0002', {SOURCE_KEY}, setl_bill_id, {_DELIVERY_COLUMNS} FROM ({delivered_from_systems("infinity", HALF_YEAR, "H0002")})"""

_JUNE = ("2025-06-01", "2025-07-01")
_DELIVERY_COUNT_COLUMNS = """upload_stas, header_rows, file_rows, status_rows, header_rows AS relation_rows, diagnosis_rows,
    fee_rows, surgery_rows, fee_total"""

BILLS_OF_OVERLAPPING_RUNS = f"""
SELECT 'H0001' AS fixmedins_code, {SOURCE_KEY}, '3' AS state_at_failure, {_DELIVERY_COUNT_COLUMNS}
FROM ({delivered(staged_bills(_JUNE, EMPTY_LEDGER))})
UNION ALL
SELECT 'H0002', {SOURCE_KEY}, if({in_window("bill_time", _JUNE)}, '4', NULL), {_DELIVERY_COUNT_COLUMNS}
FROM ({delivered_from_systems("infinity", (_JUNE[0], "2025-07-02"), "H0002")})"""
