"""Billing rules implemented in plain DuckDB SQL. See :mod:`billrelay.functions.sql`."""

from billrelay.functions.sql import (
    PRESCRIPTION_AMOUNT,
    PRESCRIPTION_PRICE,
    PRESCRIPTION_QUANTITY,
    REGISTRATION_AMOUNT,
    blank,
    select_blank_columns,
    select_text_columns,
    date_parts,
    derived_id,
    in_period,
    same,
    standard_time,
    texts,
    trim,
    with_content_ids,
)

DateRange = tuple[str, str]

# Date ranges are (inclusive start, exclusive end).
HALF_YEAR = ("2025-01-01", "2025-07-01")
ALL_DAYS = ("0000", "A")
RUN_TIME = "'2025-07-02 02:00:00'"
SOURCE_KEY = "mdtrt_type, his_ghxh, his_jssjh, his_syxh, his_jsxh"


def in_window(time_expr: str, date_range: DateRange) -> str:
    """Return a predicate that checks whether a standard-format timestamp is within the date range."""
    return f"{time_expr} >= '{date_range[0]}' AND {time_expr} < '{date_range[1]}'"


def _receipt_has_evidence(receipt_col: str, *kinds: str) -> str:
    predicates = (
        f"EXISTS (FROM insurer_records a WHERE a.kind = '{k}' AND {same('a.sjh', receipt_col)})"
        for k in kinds
    )
    return " AND ".join(
        [*predicates, f"EXISTS (FROM invoices i WHERE {same('i.sjh', receipt_col)})"]
    )


def _settlement_has_evidence(settlement_col: str, *kinds: str) -> str:
    predicates = (
        f"EXISTS (FROM insurer_records a WHERE a.kind = '{k}' AND a.jsxh = {settlement_col})"
        for k in kinds
    )
    return " AND ".join(
        [*predicates, f"EXISTS (FROM invoices i WHERE i.jsxh = {settlement_col})"]
    )


def due_bills(date_range: DateRange) -> str:
    """Build a query for due outpatient and inpatient bills in the date range, with the settlement's ``zje``."""
    has_insurer_visit = "EXISTS (FROM insurer_records v WHERE v.kind = 'visit' AND v.syxh = s.syxh AND v.ybdjzt <> 2)"
    return f"""
    SELECT {SOURCE_KEY}, bill_time, flags[1] AS self_funded_flag, flags[2] AS rhred_flag, zje FROM (
        SELECT '1' AS mdtrt_type, r.xh AS his_ghxh, {trim("s.sjh")} AS his_jssjh, 0 AS his_syxh, 0 AS his_jsxh,
            {standard_time("s.sfrq")} AS bill_time, s.zje,
            CASE WHEN {_receipt_has_evidence("s.sjh", "visit", "settlement")} THEN '00'
                WHEN {_receipt_has_evidence("s.tsjh", "visit", "cancellation")} THEN '01'
                WHEN {trim("s.ybdm")} = '001' AND {_receipt_has_evidence("s.sjh")} THEN if(s.jlzt = 2, '11', '10')
            END AS flags
        FROM outpatient_settlements s JOIN encounters r ON r.mdtrt_type = '1' AND {same("r.jssjh", "s.ghsjh")}
        WHERE s.ybjszt = 2
        UNION ALL
        SELECT '2', 0, '0', s.syxh, s.xh, {standard_time("s.jsrq")}, s.zje,
            CASE WHEN {has_insurer_visit} AND {_settlement_has_evidence("s.xh", "settlement")} THEN '00'
                WHEN {has_insurer_visit} AND {_settlement_has_evidence("s.hcxh", "cancellation")} THEN '01'
                WHEN {trim("s.ybdm")} = '101' AND {_settlement_has_evidence("s.xh")} THEN if(s.jlzt = 1, '11', '10')
            END
        FROM inpatient_settlements s JOIN encounters r ON r.mdtrt_type = '2' AND r.xh = s.syxh
        WHERE s.ybjszt = 2
    ) WHERE flags IS NOT NULL AND {in_window("bill_time", date_range)}"""


def worklist(
    date_range: DateRange, ledger_table: str = "ledger", hospital_code: str = "H0001"
) -> str:
    """Build a query for due bills not yet staged in the ledger, reusing existing IDs or deriving new ones."""
    ledger_lookup = f"""FROM {ledger_table} l WHERE l.mdtrt_type = b.mdtrt_type AND {in_window("l.bill_time", date_range)}
        AND if(l.mdtrt_type = '1', l.his_ghxh, l.his_syxh) = b.his_ghxh + b.his_syxh
        AND if(l.mdtrt_type = '1', {same("l.his_jssjh", "b.his_jssjh")}, l.his_jsxh = b.his_jsxh)"""
    key_parts = (
        f"lower(hex('{hospital_code}'))",
        "mdtrt_type",
        "his_ghxh",
        "his_syxh",
        "his_jsxh",
        "bill_time",
        "his_jssjh",
    )
    return f"""
    SELECT *, if(resumed_setl_bill_id IS NULL, '0', '1') AS upload_stas,
        coalesce(resumed_setl_bill_id, {derived_id("setl_bill_id", *key_parts)}) AS setl_bill_id,
        coalesce(resumed_bill_mdtrt_info_id, {derived_id("bill_mdtrt_info_id", *key_parts)}) AS bill_mdtrt_info_id
    FROM (
        SELECT b.*,
            (SELECT min(setl_bill_id) {ledger_lookup} AND l.upload_stas = '1') AS resumed_setl_bill_id,
            (SELECT arg_min(bill_mdtrt_info_id, setl_bill_id) {ledger_lookup} AND l.upload_stas = '1')
                AS resumed_bill_mdtrt_info_id
        FROM ({due_bills(date_range)}) b
        WHERE NOT EXISTS ({ledger_lookup} AND l.upload_stas IN ('2', '3', '4'))
    )"""


_CLASS_COLUMNS = "bill_time, self_funded_flag, rhred_flag"

DUE_OUTPATIENT_BILLS = f"SELECT his_ghxh, his_jssjh, {_CLASS_COLUMNS} FROM ({due_bills(HALF_YEAR)}) WHERE mdtrt_type = '1'"

DUE_INPATIENT_BILLS = f"SELECT his_syxh, his_jsxh, {_CLASS_COLUMNS} FROM ({due_bills(HALF_YEAR)}) WHERE mdtrt_type = '2'"

STAGING_WORKLIST = f"""
SELECT {SOURCE_KEY}, {_CLASS_COLUMNS}, upload_stas, resumed_setl_bill_id, resumed_bill_mdtrt_info_id
FROM ({worklist(HALF_YEAR)})"""

PUBLISHING_WORKLIST = f"""
SELECT setl_bill_id, bill_mdtrt_info_id, {SOURCE_KEY}, bill_time, rhred_flag, self_funded_flag, upload_stas,
    upload_stas = '3' AS is_retry
FROM ledger WHERE mdtrt_type IN ('1', '2') AND upload_stas IN ('2', '3') AND {in_window("bill_time", HALF_YEAR)}"""

CATALOGUE_MAPPING = f"""
SELECT {trim("m.code")} AS item_code, if(c.code IS NULL, 'none', m.kind) AS mapped_by,
    {texts(medlist_codg=f"({trim('c.code')})[1:50]", medlist_name="c.name[1:25]")}
FROM code_lists m LEFT JOIN code_lists c ON c.kind = 'catalogue' AND {same("c.code", "m.dydm_si21")}
WHERE m.kind IN ('drug', 'service') AND m.code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_code ORDER BY c.code IS NULL, m.kind DESC, {trim("c.code")}, coalesce(c.name, '')
) = 1"""

PRICED_LINES = f"""
SELECT xh, kind, {trim("xmdm")} AS item_code, CAST(xmdj AS DECIMAL(16, 6)) AS price,
    CAST(xmsl AS DECIMAL(16, 4)) AS quantity, TRY_CAST({REGISTRATION_AMOUNT} AS DECIMAL(16, 2)) AS amount
FROM outpatient_lines l WHERE kind = 'registration'
UNION ALL
SELECT xh, kind, {trim("xmdm")}, TRY_CAST({PRESCRIPTION_PRICE} AS DECIMAL(16, 6)),
    TRY_CAST({PRESCRIPTION_QUANTITY} AS DECIMAL(16, 4)), TRY_CAST({PRESCRIPTION_AMOUNT} AS DECIMAL(16, 2))
FROM outpatient_lines l WHERE kind <> 'registration'"""

# The queries from here through _SURGERIES read their input from a relation named ``bills``.

_PATIENT_COLUMNS = f"""{texts(cert_no="r.sfzh", psn_name="r.hzxm")}, if({trim("r.sex")} = '男', '1', '2') AS gend"""
_DOCTOR_LOOKUP = (
    f"FROM code_lists d WHERE d.kind = 'staff' AND {same('d.code', 'r.ysdm')}"
)
_DOCTOR_COLUMNS = texts(
    chfpdr_code="r.ysdm", chfpdr_name=f"(SELECT min(d.name) {_DOCTOR_LOOKUP})"
)
_INSURANCE_COLUMNS = texts(
    insutype="v.insutype",
    hi_no="v.psn_no",
    hi_admdvs_code="v.insuplc_admdvs",
    begntime="v.begntime",
)
_CARE_COLUMNS = "med_type matn_type birctrl_type"
_STAY_COLUMNS = "fetts geso_val fetus_cnt dscg_way die_date"
_OUTPATIENT_SETTLEMENT_JOIN = f"bills b JOIN outpatient_settlements s ON b.mdtrt_type = '1' AND {same('s.sjh', 'b.his_jssjh')}"
_INPATIENT_SETTLEMENT_JOIN = (
    "bills b JOIN inpatient_settlements s ON b.mdtrt_type = '2' AND s.xh = b.his_jsxh"
)
_REGISTRATION_JOIN = f"""{_OUTPATIENT_SETTLEMENT_JOIN}
    JOIN encounters r ON r.mdtrt_type = '1' AND r.xh = b.his_ghxh AND {same("r.jssjh", "s.ghsjh")}"""
_ADMISSION_JOIN = f"{_INPATIENT_SETTLEMENT_JOIN} AND s.syxh = b.his_syxh JOIN encounters r ON r.mdtrt_type = '2' AND r.xh = b.his_syxh"
_INSURER_RECEIPT = "if(b.rhred_flag = '1', s.tsjh, s.sjh)"
_INVOICED_SETTLEMENT = "if(b.rhred_flag = '1', s.hcxh, s.xh)"

_OUTPATIENT_VISITS_INSURED = f"""
SELECT b.bill_mdtrt_info_id, {texts(biz_sn="v.mdtrt_id")}, {_PATIENT_COLUMNS}, {_INSURANCE_COLUMNS}, {texts(endtime="v.begntime")},
    {select_text_columns("v", f"{_CARE_COLUMNS} ipt_otp_no")}, {texts(medrcdno="r.blh")}, {_DOCTOR_COLUMNS}
FROM {_REGISTRATION_JOIN} JOIN insurer_records v ON v.kind = 'visit' AND {same("v.sjh", _INSURER_RECEIPT)}
WHERE b.self_funded_flag = '0'
QUALIFY row_number() OVER (PARTITION BY b.setl_bill_id ORDER BY v.xh) = 1"""

_OUTPATIENT_VISITS_SELF_FUNDED = f"""
SELECT b.bill_mdtrt_info_id, CAST(r.xh AS VARCHAR) AS biz_sn, {_PATIENT_COLUMNS}, {select_blank_columns("insutype hi_no hi_admdvs_code")},
    {texts(begntime=standard_time("s.sfrq"), endtime=standard_time("s.sfrq"))}, {select_blank_columns(f"{_CARE_COLUMNS} ipt_otp_no medrcdno")},
    {_DOCTOR_COLUMNS}
FROM {_REGISTRATION_JOIN} WHERE b.self_funded_flag = '1'"""

_INPATIENT_VISITS_INSURED = f"""
SELECT b.bill_mdtrt_info_id, {texts(biz_sn="v.mdtrt_id")}, {_PATIENT_COLUMNS}, {_INSURANCE_COLUMNS},
    coalesce(if({blank("v.endtime")}, {standard_time("r.cqrq")}, v.endtime), '') AS endtime,
    {select_text_columns("v", f"{_CARE_COLUMNS} {_STAY_COLUMNS}")},
    {texts(ipt_otp_no="v.ipt_no", medrcdno="v.medrcdno", chfpdr_code="v.atddr_no", chfpdr_name="v.chfpdr_name")},
    {texts(adm_caty="v.adm_dept_codg", dscg_caty="v.dscg_dept_codg")}
FROM {_ADMISSION_JOIN} JOIN insurer_records v ON v.kind = 'visit' AND v.syxh = r.xh AND v.ybdjzt <> 2
WHERE b.self_funded_flag = '0'
QUALIFY row_number() OVER (PARTITION BY b.setl_bill_id ORDER BY v.xh) = 1"""

_INPATIENT_VISITS_SELF_FUNDED = f"""
SELECT b.bill_mdtrt_info_id, CAST(r.xh AS VARCHAR) AS biz_sn, {_PATIENT_COLUMNS}, {select_blank_columns("insutype hi_no hi_admdvs_code")},
    {texts(begntime=standard_time("r.rqrq"), endtime=standard_time("r.cqrq"))},
    {select_blank_columns(f"{_CARE_COLUMNS} {_STAY_COLUMNS} ipt_otp_no medrcdno")}, {_DOCTOR_COLUMNS}, {select_blank_columns("adm_caty dscg_caty")}
FROM {_ADMISSION_JOIN} WHERE b.self_funded_flag = '1' AND EXISTS ({_DOCTOR_LOOKUP})"""


def _negate_if_reversal(column: str) -> str:
    return f"if(b.rhred_flag = '1', -{column}, {column})"


_BILL_COLUMNS = f"""b.setl_bill_id, {derived_id("bill_stas_id", "b.setl_bill_id")} AS bill_stas_id,
    {derived_id("setl_rlts_id", "b.setl_bill_id")} AS setl_rlts_id, {select_text_columns("a", "setl_id")}, s.zje AS medfee_amt,
    coalesce({_negate_if_reversal("a.fulamt_ownpay_amt")}, 0) AS psn_ownpay,
    coalesce({_negate_if_reversal("a.hifp_pay")}, 0) AS hifp_pay_amt,
    coalesce({_negate_if_reversal("a.oth_pay")}, 0) AS oth_pay,
    coalesce({_negate_if_reversal("a.acct_pay")}, 0) AS psn_acct_pay,
    coalesce({_negate_if_reversal("a.psn_cash_pay")}, 0) AS psn_cash_pay,
    coalesce({_negate_if_reversal("a.psn_part_amt")}, 0) AS psn_selfpay,
    coalesce({_negate_if_reversal("a.inscp_scp_amt")}, 0) AS inscp_amt,
    {texts(bill_code="i.pjdm", bill_no="i.pjhm", bill_chkcode="i.jym", biller="i.kpd", rechker="i.kpd")},
    s.zje AS bill_amt, {date_parts("b.bill_time")},
    {texts(file_url="i.url", rel_elec_setl_cert_code="o.pjdm", rel_elec_setl_cert_no="o.pjhm")}"""
_INSURER_SETTLEMENT_JOIN = (
    "insurer_records a ON a.kind = 'settlement' AND b.self_funded_flag = '0'"
)
_IS_BILLABLE = "s.zje IS NOT NULL AND (b.self_funded_flag <> '0' OR a.xh IS NOT NULL)"
_BILL_DEDUP_CLAUSE = (
    "QUALIFY row_number() OVER (PARTITION BY b.setl_bill_id ORDER BY i.xh, a.xh) = 1"
)

_OUTPATIENT_BILLS = f"""
SELECT {_BILL_COLUMNS}
FROM {_OUTPATIENT_SETTLEMENT_JOIN} JOIN invoices i ON {same("i.sjh", "s.sjh")} LEFT JOIN invoices o ON o.xh = i.hcxh
    LEFT JOIN {_INSURER_SETTLEMENT_JOIN} AND {same("a.sjh", _INSURER_RECEIPT)}
WHERE {_IS_BILLABLE} {_BILL_DEDUP_CLAUSE}"""

_INPATIENT_BILLS = f"""
SELECT {_BILL_COLUMNS}
FROM {_INPATIENT_SETTLEMENT_JOIN} JOIN invoices i ON i.jsxh = {_INVOICED_SETTLEMENT} LEFT JOIN invoices o ON o.jsxh = s.hcxh
    LEFT JOIN {_INSURER_SETTLEMENT_JOIN} AND a.jsxh = {_INVOICED_SETTLEMENT}
WHERE {_IS_BILLABLE} AND (SELECT count(*) FROM invoices x WHERE x.jsxh = s.hcxh) <= 1 {_BILL_DEDUP_CLAUSE}"""


def _diagnoses_query(join_condition: str) -> str:
    return f"""
    SELECT b.bill_mdtrt_info_id, {texts(diag_type="CAST(g.zdlb AS VARCHAR)")},
        if({trim("g.zdlx")} = '0', '1', '0') AS maindiag_flag,
        {texts(diag_code="g.zddm", diag_name="g.zdmc", diag_time=standard_time("g.zdrq"))},
        {texts(diag_dr_code="g.ysdm", diag_dr_name="d.name")}
    FROM bills b JOIN diagnoses g ON {join_condition} JOIN code_lists d ON d.kind = 'staff' AND {same("d.code", "g.ysdm")}"""


_OUTPATIENT_DIAGNOSES = _diagnoses_query("b.mdtrt_type = '1' AND g.ghxh = b.his_ghxh")
_INPATIENT_DIAGNOSES = _diagnoses_query(
    "b.mdtrt_type = '2' AND g.syxh = b.his_syxh AND g.zdlb = 2"
)

_PRESCRIPTION_LINES_JOIN = (
    f"JOIN outpatient_lines l ON l.kind = 'prescription' AND {same('l.jssjh', 's.sjh')}"
)


def _registration_lines_join(registration_col: str) -> str:
    return f"""JOIN encounters r ON r.mdtrt_type = '1' AND {same("r.jssjh", "s.sjh")}
        JOIN outpatient_lines l ON l.kind = 'registration' AND l.ghxh = {registration_col}"""


def _insured_lines_query(
    lines_join: str, line_id_col: str, spec_expr: str, refund: bool
) -> str:
    receipt_col, confirmation_kind, sign = (
        ("s.tsjh", "cancellation", "-") if refund else ("s.sjh", "settlement", "")
    )
    return f"""
    SELECT b.setl_bill_id, {texts(fee_ocur_time=standard_time("s.sfrq"))}, {sign}z.cnt AS cnt, z.pric,
        {sign}z.det_item_fee_sumamt AS detitem_fee_sumamt, {select_text_columns("m", "medlist_codg medlist_name")},
        {texts(spec=spec_expr)}, {select_text_columns("z", "med_chrgitm_type chrgitm_lv")}
    FROM {_OUTPATIENT_SETTLEMENT_JOIN} {lines_join}
        JOIN insurer_records z ON z.kind = 'line' AND {same("z.sjh", receipt_col)} AND z.feedetl_sn = {line_id_col}
        JOIN insurer_records v ON v.kind = 'visit' AND {same("v.sjh", receipt_col)}
        JOIN insurer_records a ON a.kind = '{confirmation_kind}' AND {same("a.sjh", receipt_col)}
        LEFT JOIN ({CATALOGUE_MAPPING}) m ON m.item_code = {trim("l.xmdm")}
    WHERE b.self_funded_flag = '0' AND z.det_item_fee_sumamt <> 0"""


_OUTPATIENT_FEES_INSURED = f"""
{_insured_lines_query(_registration_lines_join("r.xh"), "l.xh", "''", refund=False)} UNION ALL
{_insured_lines_query(_registration_lines_join("r.txh"), "l.xh", "''", refund=True)} UNION ALL
{_insured_lines_query(_PRESCRIPTION_LINES_JOIN, "l.xh", "l.ypgg", refund=False)} UNION ALL
{_insured_lines_query(_PRESCRIPTION_LINES_JOIN, "l.tmxxh", "l.ypgg", refund=True)}"""

_OUTPATIENT_FEES_SELF_FUNDED = f"""
SELECT setl_bill_id, {texts(fee_ocur_time=standard_time("sfrq"))}, TRY_CAST(cnt AS DECIMAL(16, 4)) AS cnt,
    TRY_CAST(pric AS DECIMAL(16, 6)) AS pric, TRY_CAST(amount AS DECIMAL(16, 2)) AS detitem_fee_sumamt,
    {texts(medlist_codg="code", medlist_name="name", spec="spec")}, {select_blank_columns("med_chrgitm_type chrgitm_lv")}
FROM (
    SELECT b.setl_bill_id, s.sfrq, {trim("l.xmdm")} AS code, {trim("l.xmmc")} AS name, '' AS spec,
        CAST(l.xmdj AS VARCHAR) AS pric, CAST(l.xmsl AS VARCHAR) AS cnt, {REGISTRATION_AMOUNT} AS amount
    FROM {_OUTPATIENT_SETTLEMENT_JOIN} {_registration_lines_join("r.xh")} WHERE b.self_funded_flag = '1'
    UNION ALL
    SELECT b.setl_bill_id, s.sfrq, {trim("l.xmdm")}, {trim("l.xmmc")}, {trim("l.ypgg")},
        CAST({PRESCRIPTION_PRICE} AS VARCHAR), CAST(sum({PRESCRIPTION_QUANTITY}) AS VARCHAR),
        sum({PRESCRIPTION_AMOUNT})
    FROM {_OUTPATIENT_SETTLEMENT_JOIN} {_PRESCRIPTION_LINES_JOIN} WHERE b.self_funded_flag = '1' GROUP BY ALL
)"""

_PERIOD_FEES = f"{_INPATIENT_SETTLEMENT_JOIN} AND s.syxh = b.his_syxh JOIN inpatient_fees f ON f.syxh = s.syxh"

_INPATIENT_FEES_INSURED = f"""
SELECT b.setl_bill_id, {texts(fee_ocur_time=standard_time("f.cfrq"))}, {_negate_if_reversal("f.cnt")} AS cnt, f.pric,
    {_negate_if_reversal("f.det_item_fee_sumamt")} AS detitem_fee_sumamt,
    {texts(medlist_codg="f.dydm", medlist_name="f.xmmc", spec="f.xmgg")},
    {select_text_columns("f", "med_chrgitm_type chrgitm_lv")}, {texts(hosp_appr_flag="f.ybshbz")}
FROM {_PERIOD_FEES} WHERE b.self_funded_flag = '0' AND {in_period("f.cfrq")}"""

_INPATIENT_FEES_SELF_FUNDED = f"""
SELECT b.setl_bill_id, {texts(fee_ocur_time=standard_time("f.zxrq"))}, {_negate_if_reversal("f.ypsl")} AS cnt, f.ypdj AS pric,
    {_negate_if_reversal("f.zje")} AS detitem_fee_sumamt, {texts(medlist_codg="f.ypdm", medlist_name="f.ypmc", spec="f.ypgg")},
    {select_blank_columns("med_chrgitm_type chrgitm_lv hosp_appr_flag")}
FROM {_PERIOD_FEES} WHERE b.self_funded_flag = '1' AND {in_period("f.zxrq")}"""

_SURGERIES = f"""
SELECT bill_mdtrt_info_id, xh AS surgery_xh, {texts(oprn_oprt_name="ssmc", oprn_oprt_code="ssdm")},
    if(place = 1, '1', '0') AS main_oprn_flag, {texts(oprn_begntime=standard_time("kssj"), oprn_endtime=standard_time("jssj"))},
    {texts(oper_dr_name="surgeons[1].ryxm", oper_dr_code="surgeons[1].rydm")},
    {texts(anst_dr_name="anaesthetists[1].ryxm", anst_dr_code="anaesthetists[1].rydm")},
    {texts(anst_begntime=standard_time("mzkssj"), anst_endtime=standard_time("mzjssj"))},
    coalesce(len(surgeons) > 1 OR len(anaesthetists) > 1, false) AS crowded
FROM (
    SELECT b.bill_mdtrt_info_id, o.*,
        [m FOR m IN o.team IF {trim("m.rylb")} = '1'] AS surgeons,
        [m FOR m IN o.team IF {trim("m.rylb")} = '8'] AS anaesthetists,
        row_number() OVER (
            PARTITION BY b.setl_bill_id ORDER BY o.ssdj NULLS FIRST, {trim("o.kssj")} NULLS FIRST, o.xh
        ) AS place
    FROM bills b JOIN surgeries o ON b.mdtrt_type = '2' AND o.syxh = b.his_syxh AND o.jlzt = 2
)"""

_NUMBERS_PRESENT = (
    "cnt IS NOT NULL AND pric IS NOT NULL AND detitem_fee_sumamt IS NOT NULL"
)


def _build_ledger_query(
    records_query: str, condition: str = "true", columns: str = "*"
) -> str:
    return f"WITH bills AS (FROM ledger) SELECT {columns} FROM ({records_query}) WHERE {condition}"


OUTPATIENT_VISITS_INSURED = _build_ledger_query(_OUTPATIENT_VISITS_INSURED)
OUTPATIENT_VISITS_SELF_FUNDED = _build_ledger_query(_OUTPATIENT_VISITS_SELF_FUNDED)
OUTPATIENT_BILLS = _build_ledger_query(_OUTPATIENT_BILLS)
OUTPATIENT_FEES_INSURED = _build_ledger_query(
    _OUTPATIENT_FEES_INSURED, _NUMBERS_PRESENT
)
OUTPATIENT_FEES_SELF_FUNDED = _build_ledger_query(
    _OUTPATIENT_FEES_SELF_FUNDED, _NUMBERS_PRESENT
)
INPATIENT_VISITS_INSURED = _build_ledger_query(_INPATIENT_VISITS_INSURED)
INPATIENT_VISITS_SELF_FUNDED = _build_ledger_query(_INPATIENT_VISITS_SELF_FUNDED)
INPATIENT_BILLS = _build_ledger_query(_INPATIENT_BILLS)
INPATIENT_SURGERIES = _build_ledger_query(
    _SURGERIES, "NOT crowded", "* EXCLUDE (crowded)"
)

_DIAGNOSIS_COLUMNS = "bill_mdtrt_info_id diag_type maindiag_flag diag_code diag_name diag_time diag_dr_code diag_dr_name"
_FEE_COLUMNS = """setl_bill_id fee_ocur_time cnt pric detitem_fee_sumamt medlist_codg medlist_name spec med_chrgitm_type
    chrgitm_lv hosp_appr_flag"""

OUTPATIENT_DIAGNOSES = with_content_ids(
    "diag_info_id", _DIAGNOSIS_COLUMNS, _build_ledger_query(_OUTPATIENT_DIAGNOSES)
)
INPATIENT_DIAGNOSES = with_content_ids(
    "diag_info_id", _DIAGNOSIS_COLUMNS, _build_ledger_query(_INPATIENT_DIAGNOSES)
)
INPATIENT_FEES_INSURED = with_content_ids(
    "fee_detl_id",
    _FEE_COLUMNS,
    _build_ledger_query(_INPATIENT_FEES_INSURED, _NUMBERS_PRESENT),
)
INPATIENT_FEES_SELF_FUNDED = with_content_ids(
    "fee_detl_id",
    _FEE_COLUMNS,
    _build_ledger_query(_INPATIENT_FEES_SELF_FUNDED, _NUMBERS_PRESENT),
)


def _build_summary_query(columns: str, *queries: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT {columns}, to_json(r) AS record FROM ({query}) r" for query in queries
    )


# One row per record derived from ``bills``: kind, parent ID (``owner``), validity (``sound``), amounts and JSON.
RECORD_SUMMARIES = " UNION ALL BY NAME ".join(
    [
        _build_summary_query(
            "'visit' AS kind, bill_mdtrt_info_id AS owner, true AS sound, psn_name, chfpdr_name",
            _OUTPATIENT_VISITS_INSURED,
            _OUTPATIENT_VISITS_SELF_FUNDED,
            _INPATIENT_VISITS_INSURED,
            _INPATIENT_VISITS_SELF_FUNDED,
        ),
        _build_summary_query(
            "'bill' AS kind, setl_bill_id AS owner, true AS sound, bill_no, medfee_amt, hifp_pay_amt",
            _OUTPATIENT_BILLS,
            _INPATIENT_BILLS,
        ),
        _build_summary_query(
            "'diagnosis' AS kind, bill_mdtrt_info_id AS owner, true AS sound",
            _OUTPATIENT_DIAGNOSES,
            _INPATIENT_DIAGNOSES,
        ),
        _build_summary_query(
            f"'fee' AS kind, setl_bill_id AS owner, {_NUMBERS_PRESENT} AS sound, detitem_fee_sumamt",
            _OUTPATIENT_FEES_INSURED,
            _OUTPATIENT_FEES_SELF_FUNDED,
            _INPATIENT_FEES_INSURED,
            _INPATIENT_FEES_SELF_FUNDED,
        ),
        _build_summary_query(
            "'surgery' AS kind, bill_mdtrt_info_id AS owner, NOT crowded AS sound",
            _SURGERIES,
        ),
    ]
)

_LEDGER_BILL_JOIN = """ledger l
    JOIN staged_records b ON l.upload_stas IN ('2', '3') AND b.kind = 'bill' AND b.record_id = l.setl_bill_id"""
_LEDGER_BILL_VISIT_JOIN = f"{_LEDGER_BILL_JOIN} JOIN staged_records v ON v.kind = 'visit' AND v.record_id = l.bill_mdtrt_info_id"
_INVOICE_COLUMNS = select_text_columns("b", "bill_code bill_no")
_TYPE_COLUMNS = "'1' AS bill_type, if(l.self_funded_flag = '0', '1', '2') AS setl_type"
_AUDIT_COLUMNS = f"{RUN_TIME} AS updt_time, {RUN_TIME} AS crte_time"


def _if_inpatient(expr: str) -> str:
    return f"CASE WHEN l.mdtrt_type = '2' THEN {expr} END"


def _parse_inpatient_count(column: str) -> str:
    count_expr = f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}') THEN CAST({column} AS INTEGER) END"
    return _if_inpatient(f"if({blank(column)}, 0, {count_expr})")


def _child_count(kind: str, parent_id_col: str) -> str:
    child_lookup = f"FROM staged_records c WHERE c.kind = '{kind}' AND c.parent_id = l.{parent_id_col}"
    return f"(SELECT CAST(nullif(count(*), 0) AS INTEGER) {child_lookup})"


def _first_diagnosis(column: str, flag_condition: str) -> str:
    return f"""coalesce((
        SELECT d.{column} FROM staged_records d
        WHERE d.kind = 'diagnosis' AND d.parent_id = l.bill_mdtrt_info_id AND d.maindiag_flag {flag_condition}
        ORDER BY coalesce(d.diag_time, ''), coalesce(d.diag_code, ''), coalesce(d.diag_name, '') LIMIT 1
    ), '')"""


EXCHANGE_HEADERS = f"""
SELECT l.bill_mdtrt_info_id, l.setl_bill_id, {_INVOICE_COLUMNS}, {select_text_columns("b", "bill_chkcode")}, {_TYPE_COLUMNS}, l.mdtrt_type,
    l.rhred_flag AS elec_setl_cert_flag, {select_text_columns("b", "rel_elec_setl_cert_code rel_elec_setl_cert_no")},
    'S0001' AS supnins_code, {select_text_columns("v", "cert_no psn_name gend")}, {select_text_columns("b", "biller rechker")},
    b.medfee_amt AS bill_amt, {date_parts("l.bill_time")}, {select_text_columns("v", "insutype hi_no")},
    b.psn_ownpay, b.medfee_amt, b.hifp_pay_amt, b.oth_pay, b.psn_acct_pay, b.psn_cash_pay, b.psn_selfpay,
    'H0001' AS fixmedins_code, 'Example Hospital' AS fixmedins_name, '990100' AS fix_blng_admdvs,
    {select_text_columns("v", f"begntime endtime {_CARE_COLUMNS}")}, {_parse_inpatient_count("v.fetts")} AS fetts,
    {_parse_inpatient_count("v.geso_val")} AS geso_val, {_parse_inpatient_count("v.fetus_cnt")} AS fetus_cnt,
    {_if_inpatient("coalesce(v.dscg_way, '')")} AS dscg_way,
    {_if_inpatient(f"if({blank('v.die_date')}, NULL, v.die_date)")} AS die_date,
    {select_text_columns("v", "ipt_otp_no medrcdno")}, {select_text_columns("b", "setl_id")}, {select_text_columns("v", "chfpdr_code chfpdr_name")},
    {_if_inpatient("coalesce(v.adm_caty, '')")} AS adm_caty, {_if_inpatient("coalesce(v.dscg_caty, '')")} AS dscg_caty,
    {RUN_TIME} AS crte_time, {_child_count("diagnosis", "bill_mdtrt_info_id")} AS diag_info_count,
    {_child_count("fee", "setl_bill_id")} AS fee_detl_count,
    {_if_inpatient(_child_count("surgery", "bill_mdtrt_info_id"))} AS oprn_info_count
FROM {_LEDGER_BILL_VISIT_JOIN}"""

EXCHANGE_FILES = f"""
SELECT l.setl_bill_id, {_INVOICE_COLUMNS}, {select_text_columns("b", "file_url")}, 0 AS read_stas, 'H0001' AS fixmedins_code,
    0 AS rept_upld_flag, {_AUDIT_COLUMNS}
FROM {_LEDGER_BILL_JOIN}"""

EXCHANGE_STATUSES = f"""
SELECT l.setl_bill_id, {select_text_columns("b", "bill_stas_id bill_code bill_no bill_chkcode")}, l.rhred_flag,
    '1' AS reim_flag, '0' AS qury_rstl_flag, 'H0001' AS fixmedins_code, {_AUDIT_COLUMNS}
FROM {_LEDGER_BILL_JOIN}"""

EXCHANGE_DIAGNOSES = f"""
SELECT c.record_id AS diag_info_id, l.bill_mdtrt_info_id, {_INVOICE_COLUMNS},
    {select_text_columns("c", "diag_type maindiag_flag diag_code diag_name diag_time diag_dr_code diag_dr_name")},
    {RUN_TIME} AS crte_time
FROM {_LEDGER_BILL_JOIN} JOIN staged_records c ON c.kind = 'diagnosis' AND c.parent_id = l.bill_mdtrt_info_id"""

EXCHANGE_FEES = f"""
SELECT c.record_id AS fee_detl_id, l.bill_mdtrt_info_id, {_INVOICE_COLUMNS}, {select_text_columns("c", "fee_ocur_time")},
    c.cnt, c.pric, c.detitem_fee_sumamt,
    {select_text_columns("c", "med_chrgitm_type medlist_name medlist_codg spec chrgitm_lv hosp_appr_flag")},
    {RUN_TIME} AS crte_time
FROM {_LEDGER_BILL_JOIN} JOIN staged_records c ON c.kind = 'fee' AND c.parent_id = l.setl_bill_id"""

EXCHANGE_SURGERIES = f"""
SELECT c.record_id AS oprn_info_id, l.bill_mdtrt_info_id, {_INVOICE_COLUMNS},
    {select_text_columns("c", "oprn_oprt_name oprn_oprt_code main_oprn_flag oprn_begntime oprn_endtime oper_dr_name")},
    {select_text_columns("c", "oper_dr_code anst_dr_name anst_dr_code anst_begntime anst_endtime")}, {RUN_TIME} AS crte_time
FROM {_LEDGER_BILL_JOIN} JOIN staged_records c ON c.kind = 'surgery' AND c.parent_id = l.bill_mdtrt_info_id
WHERE l.mdtrt_type = '2'"""

EXCHANGE_RELATIONS = f"""
SELECT l.setl_bill_id, {select_text_columns("b", "setl_rlts_id bill_code bill_no bill_chkcode")}, '990100' AS blng_admdvs_code,
    {_TYPE_COLUMNS}, l.mdtrt_type AS med_type, l.bill_time AS bill_date, b.medfee_amt,
    {select_text_columns("v", "hi_admdvs_code biz_sn")}, {select_text_columns("b", "setl_id")}, {select_text_columns("v", "cert_no")},
    l.bill_time AS setl_date, {texts(psn_no="v.hi_no", psn_name="v.psn_name", insu_type="v.insutype")},
    b.inscp_amt, b.hifp_pay_amt,
    {_first_diagnosis("diag_code", "= '1'")} AS maindiag_code,
    {_first_diagnosis("diag_name", "= '1'")} AS maindiag_name,
    {_first_diagnosis("diag_code", "<> '1'")} AS scddiag_code,
    {_first_diagnosis("diag_name", "<> '1'")} AS scddiag_name,
    '0' AS read_stas, '0' AS rept_upld_flag, {_AUDIT_COLUMNS}
FROM {_LEDGER_BILL_VISIT_JOIN}"""

_FETCHED_COLUMNS = "kind, mdtrt_type, xh, sjh, jssjh, ghxh, syxh, jsxh, zddm, zdrq, ypdm, zxrq, cfrq, zje"
_MATCHES_SETTLEMENT = f"""EXISTS (FROM receipts s WHERE {same("f.sjh", "s.sjh")} OR {same("f.sjh", "s.tsjh")})
    OR EXISTS (FROM periods s WHERE f.jsxh IN (s.xh, s.hcxh))"""
_MATCHES_ADMISSION = "syxh IN (SELECT syxh FROM periods)"
_FETCH_PREDICATES = {
    "encounters": """mdtrt_type = '1' AND xh IN (SELECT xh FROM registrations)
        OR mdtrt_type = '2' AND xh IN (SELECT syxh FROM periods)""",
    "outpatient_settlements": "sjh IN (SELECT sjh FROM receipts)",
    "inpatient_settlements": "xh IN (SELECT xh FROM periods)",
    "outpatient_lines": f"""kind = 'prescription' AND EXISTS (FROM receipts s WHERE {same("f.jssjh", "s.sjh")})
        OR kind = 'registration' AND EXISTS (FROM registrations r WHERE f.ghxh IN (r.xh, r.txh))""",
    "inpatient_fees": f"""EXISTS (
        FROM periods s WHERE s.syxh = f.syxh AND ({in_period("f.zxrq")} OR {in_period("f.cfrq")})
    )""",
    "insurer_records": f"{_MATCHES_SETTLEMENT} OR {_MATCHES_ADMISSION}",
    "invoices": f"{_MATCHES_SETTLEMENT} OR xh IN (SELECT hcxh FROM invoices f WHERE {_MATCHES_SETTLEMENT})",
    "diagnoses": f"{_MATCHES_ADMISSION} OR ghxh IN (SELECT xh FROM registrations)",
    "surgeries": _MATCHES_ADMISSION,
}
_FETCH_QUERIES = [
    f"SELECT '{table}' AS extract_table, * FROM {table} f WHERE {predicate}"
    for table, predicate in _FETCH_PREDICATES.items()
]

SINGLE_DAY_SOURCE_ROWS = f"""
WITH receipts AS (FROM outpatient_settlements WHERE ybjszt = 2 AND {standard_time("sfrq")}[1:10] = '2025-06-30'),
periods AS (FROM inpatient_settlements WHERE ybjszt = 2 AND {standard_time("jsrq")}[1:10] = '2025-06-30'),
registrations AS (
    FROM encounters r
    WHERE mdtrt_type = '1' AND EXISTS (FROM receipts s WHERE {same("r.jssjh", "s.sjh")} OR {same("r.jssjh", "s.ghsjh")})
)
SELECT extract_table, {_FETCHED_COLUMNS}, det_item_fee_sumamt FROM ({" UNION ALL BY NAME ".join(_FETCH_QUERIES)})"""
