"""Schemas of the six staging tables: the ledger and the five bill record tables."""

from billrelay.sources.layout import Layout

BILL_ID = "setl_bill_id"
VISIT_ID = "bill_mdtrt_info_id"

# Date part of the ledger's bill_time. Every row is stored under its bill's date.
BILL_DAY = "bill_day"

# Natural key of a bill in the hospital systems. The other visit type's key columns are filled with zeros.
OUTPATIENT_KEY = ("his_ghxh", "his_jssjh")
INPATIENT_KEY = ("his_syxh", "his_jsxh")
SOURCE_KEY = ("mdtrt_type", *OUTPATIENT_KEY, *INPATIENT_KEY)

LEDGER = Layout(
    "ledger",
    """setl_bill_id string, bill_mdtrt_info_id string, his_ghxh bigint, his_jssjh string, his_syxh bigint,
    his_jsxh bigint, bill_time string, mdtrt_type string, rhred_flag string, self_funded_flag string,
    upload_stas string, crte_time string, updt_time string""",
    key=BILL_ID,
)

VISIT = Layout(
    "visit",
    """bill_mdtrt_info_id string, biz_sn string, cert_no string, psn_name string, gend string,
    insutype string, hi_no string, hi_admdvs_code string, begntime string, endtime string, med_type string,
    matn_type string, birctrl_type string, fetts string, geso_val string, fetus_cnt string, dscg_way string,
    die_date string, ipt_otp_no string, medrcdno string, chfpdr_code string, chfpdr_name string,
    adm_caty string, dscg_caty string""",
    key=VISIT_ID,
    owner=VISIT_ID,
    required=("biz_sn", "psn_name", "begntime", "endtime", "med_type"),
)

# Visit columns that describe a hospital stay. They are null for outpatients.
INPATIENT_COLUMNS = (
    "fetts",
    "geso_val",
    "fetus_cnt",
    "dscg_way",
    "die_date",
    "adm_caty",
    "dscg_caty",
)

BILL = Layout(
    "bill",
    """setl_bill_id string, bill_stas_id string, setl_rlts_id string, setl_id string,
    medfee_amt decimal(16,2), psn_ownpay decimal(16,2), hifp_pay_amt decimal(16,2), oth_pay decimal(16,2),
    psn_acct_pay decimal(16,2), psn_cash_pay decimal(16,2), psn_selfpay decimal(16,2),
    inscp_amt decimal(16,2), bill_code string, bill_no string, bill_chkcode string, biller string,
    rechker string, bill_amt decimal(16,2), bill_date string, bill_time string, file_url string,
    rel_elec_setl_cert_code string, rel_elec_setl_cert_no string""",
    key=BILL_ID,
    owner=BILL_ID,
    required=(
        "bill_stas_id",
        "setl_rlts_id",
        "medfee_amt",
        "bill_code",
        "bill_no",
        "bill_chkcode",
        "bill_amt",
        "bill_date",
        "bill_time",
    ),
)

DIAGNOSIS = Layout(
    "diagnosis",
    """diag_info_id string, bill_mdtrt_info_id string, diag_type string, maindiag_flag string,
    diag_code string, diag_name string, diag_time string, diag_dr_code string, diag_dr_name string""",
    key="diag_info_id",
    owner=VISIT_ID,
    required=(VISIT_ID,),
)

FEE = Layout(
    "fee",
    """fee_detl_id string, setl_bill_id string, fee_ocur_time string, cnt decimal(16,4), pric decimal(16,6),
    detitem_fee_sumamt decimal(16,2), medlist_codg string, medlist_name string, spec string,
    med_chrgitm_type string, chrgitm_lv string, hosp_appr_flag string""",
    key="fee_detl_id",
    owner=BILL_ID,
    required=(
        BILL_ID,
        "fee_ocur_time",
        "cnt",
        "pric",
        "detitem_fee_sumamt",
        "medlist_codg",
    ),
)

SURGERY = Layout(
    "surgery",
    """oprn_info_id string, bill_mdtrt_info_id string, oprn_oprt_name string, oprn_oprt_code string,
    main_oprn_flag string, oprn_begntime string, oprn_endtime string, oper_dr_name string,
    oper_dr_code string, anst_dr_name string, anst_dr_code string, anst_begntime string,
    anst_endtime string""",
    key="oprn_info_id",
    owner=VISIT_ID,
    required=(VISIT_ID,),
)

RECORD_LAYOUTS = {
    layout.name: layout for layout in (VISIT, BILL, DIAGNOSIS, FEE, SURGERY)
}

# Reason code reported for each table's rejected rows.
REJECT_REASONS = {
    "visit": "no_visit",
    "bill": "no_bill",
    "diagnosis": "bad_diagnosis",
    "fee": "bad_fee",
    "surgery": "bad_surgery",
}

# Declared widths, in characters, of the free-text columns. Staging does not truncate longer values.
DECLARED_WIDTHS = {
    "visit": {
        "cert_no": 50,
        "psn_name": 50,
        "chfpdr_name": 30,
        "fetts": 3,
        "geso_val": 3,
        "fetus_cnt": 3,
    },
    "bill": {
        "bill_code": 50,
        "bill_no": 50,
        "bill_chkcode": 20,
        "biller": 50,
        "file_url": 1000,
    },
    "diagnosis": {"diag_code": 30, "diag_name": 255, "diag_dr_name": 30},
    "fee": {"medlist_codg": 50, "medlist_name": 50, "spec": 200},
    "surgery": {
        "oprn_oprt_name": 255,
        "oprn_oprt_code": 50,
        "oper_dr_name": 50,
        "anst_dr_name": 50,
    },
}
