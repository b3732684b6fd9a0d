"""Schemas of the tables extracted from the hospital's outpatient and inpatient systems.

Column names match the source systems; see the README for a glossary.
"""

from billrelay.sources.layout import Layout

ENCOUNTERS = Layout(
    "encounters",
    """xh bigint, mdtrt_type string, sfzh string, hzxm string, sex string, ysdm string, txh bigint,
    jssjh string, patid bigint, blh string, rqrq string, cqrq string""",
)

OUTPATIENT_SETTLEMENTS = Layout(
    "outpatient_settlements",
    "sjh string, tsjh string, ghsjh string, sfrq string, ybjszt int, ybdm string, jlzt int, zje decimal(16,2)",
)

INPATIENT_SETTLEMENTS = Layout(
    "inpatient_settlements",
    """xh bigint, syxh bigint, hcxh bigint, jsrq string, ksrq string, jzrq string, ybjszt int, ybdm string,
    jlzt int, zje decimal(16,2)""",
)

OUTPATIENT_LINES = Layout(
    "outpatient_lines",
    """xh bigint, kind string, xmdm string, xmmc string, ghxh bigint, xmdj decimal(12,4), xmsl decimal(12,4),
    jssjh string, tmxxh bigint, ypgg string, ylsj decimal(12,4), yhdj decimal(12,4), ykxs decimal(12,4),
    ypsl decimal(12,4), ts int, cfts int""",
)

INPATIENT_FEES = Layout(
    "inpatient_fees",
    """syxh bigint, zxrq string, ypdm string, ypmc string, ypgg string, ypsl decimal(16,4),
    ypdj decimal(16,6), zje decimal(16,2), cfrq string, dydm string, xmmc string, xmgg string,
    cnt decimal(16,4), pric decimal(16,6), det_item_fee_sumamt decimal(16,2), med_chrgitm_type string,
    chrgitm_lv string, ybshbz string""",
)

INSURER_RECORDS = Layout(
    "insurer_records",
    """xh bigint, kind string, sjh string, syxh bigint, jsxh bigint, mdtrt_id string, insutype string,
    psn_no string, insuplc_admdvs string, begntime string, med_type string, matn_type string,
    birctrl_type string, ipt_otp_no string, ybdjzt int, endtime string, fetts string, geso_val string,
    fetus_cnt string, dscg_way string, die_date string, ipt_no string, medrcdno string, atddr_no string,
    chfpdr_name string, adm_dept_codg string, dscg_dept_codg string, setl_id string,
    fulamt_ownpay_amt decimal(16,2), hifp_pay decimal(16,2), oth_pay decimal(16,2), acct_pay decimal(16,2),
    psn_cash_pay decimal(16,2), psn_part_amt decimal(16,2), inscp_scp_amt decimal(16,2), feedetl_sn bigint,
    cnt decimal(16,4), pric decimal(16,6), det_item_fee_sumamt decimal(16,2), med_chrgitm_type string,
    chrgitm_lv string""",
)

INVOICES = Layout(
    "invoices",
    """xh bigint, sjh string, jsxh bigint, hcxh bigint, pjdm string, pjhm string, jym string, kpd string,
    url string""",
)

DIAGNOSES = Layout(
    "diagnoses",
    "ghxh bigint, syxh bigint, zdlb int, zdlx string, zddm string, zdmc string, zdrq string, ysdm string",
)

SURGERIES = Layout(
    "surgeries",
    """xh bigint, syxh bigint, jlzt int, ssdj int, ssmc string, ssdm string, kssj string, jssj string,
    mzkssj string, mzjssj string, team array<struct<rylb: string, ryxm: string, rydm: string>>""",
)

TEAM_MEMBER_FIELDS = ("rylb", "ryxm", "rydm")

CODE_LISTS = Layout(
    "code_lists", "kind string, code string, name string, dydm_si21 string"
)

HOSPITAL_LAYOUTS = {
    layout.name: layout
    for layout in (
        ENCOUNTERS,
        OUTPATIENT_SETTLEMENTS,
        INPATIENT_SETTLEMENTS,
        OUTPATIENT_LINES,
        INPATIENT_FEES,
        INSURER_RECORDS,
        INVOICES,
        DIAGNOSES,
        SURGERIES,
        CODE_LISTS,
    )
}

# Extracts consolidated from the raw source tables also record whether a registration has a known patient and which
# system a staff entry belongs to. Without these columns, all patients count as known and both systems share one list.
OPTIONAL_COLUMNS = {
    "encounters": {"has_patient": "boolean"},
    "code_lists": {"mdtrt_type": "string"},
}

# Storage sort order of each extract: settlements by time, all other tables by the keys used in bill lookups.
# A row normally has only one of these keys set and nulls sort first, so each key's rows form a contiguous range.
SORT_KEYS = {
    "encounters": ("mdtrt_type", "jssjh", "xh"),
    "outpatient_settlements": ("sfrq", "sjh"),
    "inpatient_settlements": ("jsrq", "xh"),
    "outpatient_lines": ("kind", "jssjh", "ghxh", "xh"),
    "inpatient_fees": ("syxh", "zxrq", "cfrq", "ypdm"),
    "insurer_records": ("sjh", "jsxh", "syxh", "xh"),
    "invoices": ("sjh", "jsxh", "xh"),
    "diagnoses": ("ghxh", "syxh", "zdrq"),
    "surgeries": ("syxh", "xh"),
    "code_lists": ("kind", "code"),
}
# These two narrow tables are also looked up by a secondary key, so a second copy is stored sorted by that key.
SECONDARY_SORT_KEYS = {"invoices": ("xh",), "inpatient_settlements": ("syxh", "xh")}

# Columns containing source-system timestamps, by table.
SOURCE_TIME_COLUMNS = {
    "outpatient_settlements": ("sfrq",),
    "inpatient_settlements": ("jsrq", "ksrq", "jzrq"),
    "encounters": ("rqrq", "cqrq"),
    "diagnoses": ("zdrq",),
    "inpatient_fees": ("zxrq", "cfrq"),
    "surgeries": ("kssj", "jssj", "mzkssj", "mzjssj"),
}
