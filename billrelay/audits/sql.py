"""DuckDB SQL implementations of the audits. See :mod:`billrelay.functions.sql`."""

from billrelay.functions.sql import (
    PRESCRIPTION_AMOUNT,
    REGISTRATION_AMOUNT,
    blank,
    count,
    in_period,
    same,
    standard_time,
    total,
    trim,
)
from billrelay.plans.sql import ALL_DAYS, SOURCE_KEY, due_bills
from billrelay.sources.hospital_layouts import SOURCE_TIME_COLUMNS
from billrelay.sources.staging_layouts import DECLARED_WIDTHS

BLOCKED_SETTLEMENTS = f"""
WITH due AS MATERIALIZED ({due_bills(ALL_DAYS)})
SELECT '1' AS mdtrt_type, {trim("s.sjh")} AS sjh, NULL::BIGINT AS xh, s.zje, CASE
    WHEN {standard_time("s.sfrq")} IS NULL THEN 'bad_time'
    WHEN NOT EXISTS (FROM encounters r WHERE r.mdtrt_type = '1' AND {same("r.jssjh", "s.ghsjh")})
        THEN 'no_encounter'
    WHEN NOT EXISTS (FROM invoices i WHERE {same("i.sjh", "s.sjh")})
        AND NOT EXISTS (FROM invoices i WHERE {same("i.sjh", "s.tsjh")}) THEN 'no_invoice'
    ELSE 'incomplete_evidence' END AS reason
FROM outpatient_settlements s
WHERE s.ybjszt = 2 AND NOT EXISTS (FROM due WHERE due.mdtrt_type = '1' AND {same("his_jssjh", "s.sjh")})
UNION ALL
SELECT '2', NULL, s.xh, s.zje, CASE
    WHEN {standard_time("s.jsrq")} IS NULL THEN 'bad_time'
    WHEN NOT EXISTS (FROM encounters r WHERE r.mdtrt_type = '2' AND r.xh = s.syxh) THEN 'no_encounter'
    WHEN NOT EXISTS (FROM invoices i WHERE i.jsxh = s.xh)
        AND NOT EXISTS (FROM invoices i WHERE i.jsxh = s.hcxh) THEN 'no_invoice'
    ELSE 'incomplete_evidence' END
FROM inpatient_settlements s
WHERE s.ybjszt = 2 AND NOT EXISTS (FROM due WHERE due.mdtrt_type = '2' AND his_jsxh = s.xh)"""

TIME_QUALITY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {count("text IS NULL")} AS null_rows,
        {count("text = ''")} AS empty_rows, {count("moment IS NOT NULL AND length(text) = 16")} AS full_rows,
        {count("moment IS NOT NULL AND length(text) = 8")} AS date_only_rows,
        {count("moment IS NULL AND text <> ''")} AS malformed_rows, min(moment) AS earliest, max(moment) AS latest
    FROM (SELECT {trim(column)} AS text, {standard_time(column)} AS moment FROM {table})"""
    for table, columns in SOURCE_TIME_COLUMNS.items()
    for column in columns
)

_ADMISSIONS = "SELECT xh FROM encounters WHERE mdtrt_type = '2'"
_RECEIPTS = "SELECT sjh FROM outpatient_settlements"

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{foreign_key}' AS link, count(*) AS referring_rows, {count("dangles")} AS dangling_rows,
        count(DISTINCT value) FILTER (dangles) AS dangling_values
    FROM (
        SELECT value, NOT EXISTS (FROM ({parent_keys}) t(target) WHERE {trim("target::VARCHAR")} = value) AS dangles
        FROM (SELECT {trim(f"{foreign_key}::VARCHAR")} AS value FROM {foreign_key.split(".")[0]}) WHERE value <> ''
    )"""
    for foreign_key, parent_keys in {
        "outpatient_settlements.ghsjh": "SELECT jssjh FROM encounters WHERE mdtrt_type = '1'",
        "outpatient_settlements.tsjh": _RECEIPTS,
        "outpatient_lines.jssjh": _RECEIPTS,
        "inpatient_settlements.syxh": _ADMISSIONS,
        "inpatient_fees.syxh": _ADMISSIONS,
        "inpatient_settlements.hcxh": "SELECT xh FROM inpatient_settlements",
        "invoices.hcxh": "SELECT xh FROM invoices",
        "insurer_records.feedetl_sn": "SELECT xh FROM outpatient_lines",
        "diagnoses.ysdm": "SELECT code FROM code_lists WHERE kind = 'staff'",
    }.items()
)

INVOICE_NUMBER_ANOMALIES = f"""
WITH used AS (
    SELECT {trim("pjdm")} AS book, CAST({trim("pjhm")} AS BIGINT) AS number, count(*) AS uses FROM invoices
    WHERE NOT {blank("pjdm")} AND regexp_full_match({trim("pjhm")}, '[0-9]{{1,18}}') GROUP BY ALL
)
SELECT book AS pjdm, number AS first_number, number AS last_number, 'reused' AS finding, uses AS quantity
FROM used WHERE uses > 1
UNION ALL
SELECT book, number + 1, next - 1, 'gap', next - number - 1
FROM (SELECT *, lead(number) OVER (PARTITION BY book ORDER BY number) AS next FROM used) WHERE next > number + 1"""

UNMAPPED_ITEM_USAGE = f"""
SELECT *, row_number() OVER (ORDER BY amount DESC, item_code) AS priority FROM (
    SELECT {trim("l.xmdm")} AS item_code, min(l.xmmc) AS item_name, count(*) AS line_count,
        count(DISTINCT {trim("z.sjh")}) AS receipt_count, {total("z.det_item_fee_sumamt")} AS amount
    FROM insurer_records z JOIN outpatient_lines l ON z.kind = 'line' AND l.xh = z.feedetl_sn
    WHERE NOT {blank("l.xmdm")} AND NOT EXISTS (
        FROM code_lists m JOIN code_lists c ON c.kind = 'catalogue' AND {same("c.code", "m.dydm_si21")}
        WHERE m.kind IN ('drug', 'service') AND {same("m.code", "l.xmdm")}
    ) GROUP BY ALL
)"""

_BILL = "FROM staged_records r WHERE r.kind = 'bill' AND r.record_id = l.setl_bill_id"
_FEES = "FROM staged_records r WHERE r.kind = 'fee' AND r.parent_id = l.setl_bill_id"
_VISIT_COLUMNS = "FROM staged_records r WHERE r.kind = 'visit' AND r.record_id = l.bill_mdtrt_info_id"
_DIAGNOSES = "FROM staged_records r WHERE r.kind = 'diagnosis' AND r.parent_id = l.bill_mdtrt_info_id"
_IMBALANCE = f"(SELECT coalesce(medfee_amt, 0) {_BILL}) - (SELECT sum(coalesce(detitem_fee_sumamt, 0)) {_FEES})"

BILL_ISSUES = " UNION ALL ".join(
    f"""SELECT setl_bill_id, '{problem}' AS problem, mdtrt_type,
        CAST({_IMBALANCE if problem == "unbalanced" else "NULL"} AS DECIMAL(26, 2)) AS difference
    FROM ledger l WHERE upload_stas IN ('2', '3') AND {condition}"""
    for problem, condition in {
        "no_visit": f"NOT EXISTS ({_VISIT_COLUMNS})",
        "no_bill": f"NOT EXISTS ({_BILL})",
        "no_fees": f"NOT EXISTS ({_FEES})",
        "blank_invoice": f"""EXISTS (
            {_BILL} AND ({blank("bill_code")} OR {blank("bill_no")} OR {blank("bill_chkcode")}))""",
        "main_diagnosis": f"EXISTS ({_DIAGNOSES}) AND (SELECT count(*) {_DIAGNOSES} AND maindiag_flag = '1') <> 1",
        "unbalanced": f"{_IMBALANCE} <> 0",
    }.items()
)

WIDTH_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT record_id, '{column}' AS column_name, kind, {width} AS declared_width,
        CAST(length({column}) AS INTEGER) AS actual_length
    FROM staged_records WHERE kind = '{kind}' AND length({column}) > {width}"""
    for kind, widths in DECLARED_WIDTHS.items()
    for column, width in widths.items()
)

DUPLICATE_BILLS = f"""
SELECT {SOURCE_KEY}, count(*) AS entries, {count("upload_stas = '4'")} AS published_entries,
    min(bill_time) AS first_bill_time, max(bill_time) AS last_bill_time,
    first(setl_bill_id ORDER BY upload_stas DESC, setl_bill_id) AS furthest_setl_bill_id
FROM (
    SELECT * REPLACE ({trim("his_jssjh")} AS his_jssjh, 0 AS his_syxh, 0 AS his_jsxh) FROM ledger
    WHERE mdtrt_type = '1' AND his_ghxh IS NOT NULL AND his_jssjh IS NOT NULL
    UNION ALL
    SELECT * REPLACE (0 AS his_ghxh, '0' AS his_jssjh) FROM ledger
    WHERE mdtrt_type = '2' AND his_syxh IS NOT NULL AND his_jsxh IS NOT NULL
) GROUP BY ALL HAVING count(*) > 1"""

SOURCE_DRIFT = " UNION ALL ".join(
    f"""SELECT setl_bill_id, mdtrt_type, upload_stas, bill_time, {standard_time(time_col)} AS source_time, CASE
        WHEN {key} IS NULL THEN 'missing' WHEN s.ybjszt IS DISTINCT FROM 2 THEN 'unsettled'
        WHEN source_time IS NULL THEN 'bad_time' WHEN source_time <> bill_time THEN 'redated' END AS drift
    FROM ledger l LEFT JOIN {table} s ON {join_condition}
    WHERE mdtrt_type = '{visit_type}' AND upload_stas IN ('2', '3', '4') AND drift IS NOT NULL"""
    for visit_type, table, key, time_col, join_condition in (
        (
            "1",
            "outpatient_settlements",
            "s.sjh",
            "s.sfrq",
            same("s.sjh", "l.his_jssjh"),
        ),
        ("2", "inpatient_settlements", "s.xh", "s.jsrq", "s.xh = l.his_jsxh"),
    )
)


def _period_fees_subquery(aggregate: str, time_col: str) -> str:
    return f"(SELECT {aggregate} FROM inpatient_fees f WHERE f.syxh = s.syxh AND {in_period(time_col)})"


INPATIENT_TOTALS = f"""
SELECT *, CAST(bill_total - hospital_total AS DECIMAL(26, 2)) AS difference,
    coalesce(bill_total = hospital_total, false) AS balanced
FROM (
    SELECT xh, syxh, bill_total, hospital_lines, insurer_lines,
        if(jlzt = 1, -hospital, hospital) AS hospital_total, if(jlzt = 1, -insurer, insurer) AS insurer_total
    FROM (
        SELECT s.xh, s.syxh, s.jlzt, s.zje AS bill_total,
            {_period_fees_subquery("count(*)", "f.zxrq")} AS hospital_lines,
            {_period_fees_subquery("count(*)", "f.cfrq")} AS insurer_lines,
            {_period_fees_subquery(total("f.zje"), "f.zxrq")} AS hospital,
            {_period_fees_subquery(total("f.det_item_fee_sumamt"), "f.cfrq")} AS insurer
        FROM inpatient_settlements s WHERE s.ybjszt = 2
    )
)"""

FEE_COVERAGE = f"""
SELECT syxh, {count("periods = 0")} AS unbilled_lines, {count("periods = 1")} AS billed_once_lines,
    {count("periods > 1")} AS overbilled_lines, {total("zje", "periods = 0")} AS unbilled_amount,
    {total("zje", "periods > 1")} AS overbilled_amount
FROM (
    SELECT f.syxh, f.zje, (
        SELECT count(*) FROM inpatient_settlements s
        WHERE s.ybjszt = 2 AND s.jlzt = 0 AND s.syxh = f.syxh AND {in_period("f.zxrq")}
    ) AS periods
    FROM inpatient_fees f WHERE f.syxh IS NOT NULL
) GROUP BY syxh"""

OUTPATIENT_LINE_MISMATCHES = f"""
SELECT insurer_xh, feedetl_sn, hospital_amount, insurer_amount, CASE
    WHEN line IS NULL THEN 'unknown_line' WHEN repeated THEN 'repeated'
    WHEN hospital_amount IS NULL OR insurer_amount IS NULL THEN 'unpriced'
    WHEN hospital_amount <> insurer_amount THEN 'differs' END AS problem
FROM (
    SELECT z.xh AS insurer_xh, z.feedetl_sn, l.xh AS line, z.det_item_fee_sumamt AS insurer_amount,
        TRY_CAST(if(l.kind = 'registration', {REGISTRATION_AMOUNT}, {PRESCRIPTION_AMOUNT}) AS DECIMAL(16, 2))
            AS hospital_amount,
        EXISTS (
            FROM insurer_records e
            WHERE e.kind = 'line' AND e.xh < z.xh AND e.feedetl_sn = z.feedetl_sn AND {same("e.sjh", "z.sjh")}
        ) AS repeated
    FROM insurer_records z LEFT JOIN outpatient_lines l ON l.xh = z.feedetl_sn WHERE z.kind = 'line'
) WHERE problem IS NOT NULL"""

PAYMENT_SPLIT_MISMATCHES = f"""
SELECT a.xh AS insurer_xh, if(a.sjh IS NULL, '2', '1') AS mdtrt_type, coalesce(o.zje, i.zje) AS bill_total,
    CAST(coalesce(hifp_pay, 0) + coalesce(oth_pay, 0) + coalesce(acct_pay, 0) + coalesce(psn_cash_pay, 0)
        AS DECIMAL(26, 2)) AS paid_total,
    CAST(bill_total - paid_total AS DECIMAL(26, 2)) AS difference, CASE
    WHEN o.sjh IS NULL AND i.xh IS NULL THEN 'no_bill' WHEN bill_total IS NULL THEN 'no_total'
    WHEN difference <> 0 THEN 'differs' END AS problem
FROM insurer_records a LEFT JOIN outpatient_settlements o ON {same("o.sjh", "a.sjh")}
    LEFT JOIN inpatient_settlements i ON i.xh = if(a.sjh IS NULL, a.jsxh, NULL)
WHERE a.kind = 'settlement' AND problem IS NOT NULL"""

REVERSAL_PAIRS = " UNION ALL ".join(
    f"""SELECT {id_columns}, o.{key} IS NOT NULL AS original_found, s.zje AS reversal_amount,
        o.zje AS original_amount, CAST(s.zje + o.zje AS DECIMAL(26, 2)) AS net_amount,
        CAST({standard_time(f"s.{time_col}")}[1:10]::DATE - {standard_time(f"o.{time_col}")}[1:10]::DATE AS INTEGER) AS days_between,
        EXISTS (FROM insurer_records c WHERE c.kind = 'cancellation' AND {cancellation_condition}) AS insurer_cancelled
    FROM {table} s LEFT JOIN {table} o ON {join_condition} WHERE s.jlzt = {reversal_code}"""
    for table, key, time_col, reversal_code, id_columns, join_condition, cancellation_condition in (
        (
            *("outpatient_settlements", "sjh", "sfrq", 2),
            f"'1' AS mdtrt_type, {trim('s.sjh')} AS sjh, NULL::BIGINT AS xh",
            same("o.sjh", "s.tsjh"),
            same("c.sjh", "s.tsjh"),
        ),
        (
            "inpatient_settlements",
            "xh",
            "jsrq",
            1,
            "'2', NULL, s.xh",
            "o.xh = s.hcxh",
            "c.jsxh = s.hcxh",
        ),
    )
)

MISSING_EVIDENCE = f"""
WITH pieces AS (
    SELECT kind, {trim("sjh")} AS sjh, jsxh FROM insurer_records UNION ALL
    SELECT 'invoice', {trim("sjh")}, jsxh FROM invoices
), settlements AS (
    SELECT '1' AS mdtrt_type, {trim("s.sjh")} AS sjh, NULL::BIGINT AS xh, NULL::BIGINT AS syxh,
        nullif({trim("s.tsjh")}, '') AS original_sjh, NULL::BIGINT AS original_xh, {standard_time("sfrq")} AS settled_at,
        zje, {trim("ybdm")} = '001' AS self_funded, jlzt = 2 AS reversal,
        ARRAY(SELECT kind FROM pieces p WHERE p.sjh = {trim("s.sjh")})
        || ARRAY(SELECT 'original_' || kind FROM pieces p WHERE p.sjh = {trim("s.tsjh")}) AS present
    FROM outpatient_settlements s WHERE ybjszt = 2
    UNION ALL
    SELECT '2', NULL, xh, syxh, NULL, hcxh, {standard_time("jsrq")}, zje, {trim("ybdm")} = '101', jlzt = 1,
        ARRAY(SELECT kind FROM pieces p WHERE p.jsxh = s.xh AND kind <> 'visit')
        || ARRAY(SELECT 'original_' || kind FROM pieces p WHERE p.jsxh = s.hcxh AND kind <> 'visit')
        || if(EXISTS (FROM insurer_records v WHERE kind = 'visit' AND v.syxh = s.syxh AND ybdjzt <> 2),
            ['visit', 'original_visit'], [])
    FROM inpatient_settlements s WHERE ybjszt = 2
), needs AS (
    SELECT *, ['visit', 'settlement', 'invoice'] AS as_insured,
        ['original_visit', 'original_cancellation', 'original_invoice'] AS as_reversal
    FROM settlements
)
SELECT mdtrt_type, sjh, xh, syxh, original_sjh, original_xh, missing, settled_at, zje FROM (
    SELECT *, unnest(CASE
        WHEN self_funded THEN ['invoice']
        WHEN reversal AND original_sjh IS NULL AND original_xh IS NULL THEN ['no_original']
        WHEN reversal THEN as_reversal ELSE as_insured END) AS missing
    FROM needs WHERE NOT list_has_all(present, as_insured) AND NOT list_has_all(present, as_reversal)
) WHERE NOT list_contains(present, missing)"""

_VISIT_COLUMNS = "mdtrt_id, insutype, psn_no, insuplc_admdvs, begntime, med_type, matn_type, birctrl_type"
_PAYMENT_FIELDS = """if(kind = 'settlement', (
    setl_id, fulamt_ownpay_amt, hifp_pay, oth_pay, acct_pay, psn_cash_pay, psn_part_amt, inscp_scp_amt
), NULL)"""

DUPLICATE_RESPONSES = " UNION ALL ".join(
    f"""SELECT kind, {key_columns}, count(*) AS answers, count(*) - {count(is_eligible)} AS skipped,
        min(xh) FILTER ({is_eligible}) AS first_xh, count(DISTINCT row({value_columns})) FILTER ({is_eligible}) > 1 AS conflicting
    FROM insurer_records a WHERE kind IN ({kinds}) AND a.{key} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
    for key, key_columns, kinds, is_eligible, value_columns in (
        (
            "sjh",
            f"{trim('a.sjh')} AS sjh, NULL::BIGINT AS syxh, NULL::BIGINT AS jsxh",
            "'visit', 'settlement', 'cancellation'",
            "true",
            f"if(kind = 'visit', ({_VISIT_COLUMNS}, ipt_otp_no), NULL), {_PAYMENT_FIELDS}",
        ),
        (
            "syxh",
            "NULL, syxh, NULL",
            "'visit'",
            "ybdjzt <> 2",
            f"""{_VISIT_COLUMNS}, endtime, fetts, geso_val, fetus_cnt, dscg_way, die_date, ipt_no, medrcdno, atddr_no,
                chfpdr_name, adm_dept_codg, dscg_dept_codg""",
        ),
        (
            "jsxh",
            "NULL, NULL, jsxh",
            "'settlement', 'cancellation'",
            "true",
            _PAYMENT_FIELDS,
        ),
    )
)

OWNED_ROWS = f"""
SELECT d.*, CASE
    WHEN exchange_table IN ('header', 'file') THEN (SELECT l.setl_bill_id FROM ledger l WHERE l.setl_bill_id = row_id)
    WHEN exchange_table IN ('status', 'relation') THEN coalesce(
        (SELECT min(l.setl_bill_id) FROM ledger l JOIN (
            SELECT record_id, 'status' AS names, bill_stas_id AS id FROM staged_records WHERE kind = 'bill' UNION ALL
            SELECT record_id, 'relation', setl_rlts_id FROM staged_records WHERE kind = 'bill'
        ) ON record_id = l.setl_bill_id WHERE names = d.exchange_table AND id = d.row_id),
        (SELECT min(l.setl_bill_id) FROM delivered_rows f JOIN ledger l ON l.setl_bill_id = f.row_id
        WHERE f.exchange_table = 'file' AND f.bill_code = d.bill_code AND f.bill_no = d.bill_no
            AND NOT {blank("f.bill_code")} AND NOT {blank("f.bill_no")}))
    ELSE (SELECT l.setl_bill_id FROM ledger l WHERE l.bill_mdtrt_info_id = d.bill_mdtrt_info_id) END AS setl_bill_id
FROM delivered_rows d WHERE exchange_table IN ('header', 'file', 'diagnosis', 'fee', 'surgery', 'status', 'relation')"""


def due_rows(condition: str) -> str:
    """Build SQL for the expected exchange rows (control columns only) of ledger rows ``l`` matching ``condition``."""
    return f"""
    WITH invoiced AS (
        SELECT l.setl_bill_id, l.bill_mdtrt_info_id, l.mdtrt_type, coalesce(b.bill_code, '') AS bill_code,
            coalesce(b.bill_no, '') AS bill_no, b.bill_stas_id, b.setl_rlts_id, b.medfee_amt,
            l.bill_mdtrt_info_id IN (SELECT record_id FROM staged_records WHERE kind = 'visit') AS visited
        FROM ledger l JOIN staged_records b ON b.kind = 'bill' AND b.record_id = l.setl_bill_id WHERE {condition}
    )
    SELECT setl_bill_id, bill_code, bill_no, unnest(['header', 'relation']) AS exchange_table,
        unnest([setl_bill_id, coalesce(setl_rlts_id, '')]) AS row_id, medfee_amt AS amount
    FROM invoiced WHERE visited
    UNION ALL
    SELECT setl_bill_id, bill_code, bill_no, unnest(['file', 'status']),
        unnest([setl_bill_id, coalesce(bill_stas_id, '')]), NULL
    FROM invoiced
    UNION ALL
    SELECT setl_bill_id, i.bill_code, i.bill_no, kind, record_id, if(kind = 'fee', detitem_fee_sumamt, NULL)
    FROM invoiced i JOIN staged_records ON kind = 'fee' AND parent_id = setl_bill_id
    UNION ALL
    SELECT setl_bill_id, i.bill_code, i.bill_no, kind, record_id, NULL
    FROM invoiced i JOIN staged_records ON parent_id = bill_mdtrt_info_id
    WHERE kind = 'diagnosis' OR kind = 'surgery' AND mdtrt_type = '2'"""


DELIVERY_DISCREPANCIES = f"""
WITH owned AS MATERIALIZED ({OWNED_ROWS}), due AS MATERIALIZED ({due_rows("l.upload_stas = '4'")}),
children AS (
    SELECT setl_bill_id, [{count("exchange_table = 'diagnosis'")}, {count("exchange_table = 'fee'")},
        {count("exchange_table = 'surgery'")}] AS counts
    FROM (FROM due UNION ALL BY NAME FROM owned ANTI JOIN due USING (setl_bill_id)) GROUP BY ALL
), compared AS (
    SELECT setl_bill_id, exchange_table, row_id, least(count(d.exchange_table), 1) AS due_rows,
        count(o.exchange_table) AS delivered_rows,
        bool_or((o.bill_code, o.bill_no, o.amount) IS DISTINCT FROM (d.bill_code, d.bill_no, d.amount)) AS differs,
        bool_or([coalesce(n, 0) FOR n IN [diag_info_count, fee_detl_count, oprn_info_count]] <> counts) AS miscounts
    FROM owned o FULL JOIN due d USING (setl_bill_id, exchange_table, row_id) LEFT JOIN children USING (setl_bill_id)
    GROUP BY ALL
)
FROM (
    SELECT setl_bill_id, upload_stas, exchange_table, row_id, unnest([
        if(delivered_rows = 0, 'missing', NULL),
        if(due_rows = 0 AND setl_bill_id IN (SELECT setl_bill_id FROM due), 'unexpected', NULL),
        if(due_rows > 0 AND delivered_rows > 0 AND differs, 'changed', NULL),
        if(delivered_rows > 1, 'doubled', NULL),
        if(upload_stas = '4' AND exchange_table = 'header' AND delivered_rows > 0 AND miscounts, 'miscounted', NULL),
        if(upload_stas <> '4', 'unfinished', NULL),
        if(setl_bill_id IS NULL, 'orphan', NULL)
    ]) AS finding, due_rows, delivered_rows
    FROM compared LEFT JOIN ledger USING (setl_bill_id)
) WHERE finding IS NOT NULL"""

UNDELIVERABLE_RECORDS = """
SELECT record_id, kind, owner_id, if(state IS NULL, 'orphan', 'leftover') AS reason FROM (
    SELECT *, if(
        kind IN ('bill', 'fee'),
        (SELECT upload_stas FROM ledger WHERE setl_bill_id = owner_id),
        (SELECT upload_stas FROM ledger WHERE bill_mdtrt_info_id = owner_id)
    ) AS state
    FROM (SELECT *, if(kind IN ('visit', 'bill'), record_id, parent_id) AS owner_id FROM staged_records)
) WHERE kind IN ('visit', 'bill', 'diagnosis', 'fee', 'surgery') AND coalesce(state, '1') = '1'"""
