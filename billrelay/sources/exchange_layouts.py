"""Schemas of the seven exchange tables used to deliver bills to the insurer."""

from billrelay.sources.layout import Layout
from billrelay.sources.staging_layouts import BILL_ID, VISIT_ID

HEADER = Layout(
    "header",
    """bill_mdtrt_info_id string, setl_bill_id string, bill_code string, bill_no string, bill_chkcode string,
    bill_type string, setl_type string, mdtrt_type string, elec_setl_cert_flag string,
    rel_elec_setl_cert_code string, rel_elec_setl_cert_no string, supnins_code string, cert_no string,
    psn_name string, gend string, biller string, rechker string, bill_amt decimal(16,2), bill_date string,
    bill_time string, insutype string, hi_no string, psn_ownpay decimal(16,2), medfee_amt decimal(16,2),
    hifp_pay_amt decimal(16,2), oth_pay decimal(16,2), psn_acct_pay decimal(16,2),
    psn_cash_pay decimal(16,2), psn_selfpay decimal(16,2), fixmedins_code string, fixmedins_name string,
    fix_blng_admdvs string, begntime string, endtime string, med_type string, matn_type string,
    birctrl_type string, fetts int, geso_val int, fetus_cnt int, dscg_way string, die_date string,
    ipt_otp_no string, medrcdno string, setl_id string, chfpdr_code string, chfpdr_name string,
    adm_caty string, dscg_caty string, crte_time string, diag_info_count int, fee_detl_count int,
    oprn_info_count int""",
    key=BILL_ID,
    owner=BILL_ID,
)

FILE = Layout(
    "file",
    """setl_bill_id string, bill_code string, bill_no string, file_url string, read_stas int,
    fixmedins_code string, rept_upld_flag int, updt_time string, crte_time string""",
    key=BILL_ID,
    owner=BILL_ID,
)

DIAGNOSIS = Layout(
    "diagnosis",
    """diag_info_id string, bill_mdtrt_info_id string, bill_code string, bill_no string, diag_type string,
    maindiag_flag string, diag_code string, diag_name string, diag_time string, diag_dr_code string,
    diag_dr_name string, crte_time string""",
    key="diag_info_id",
    owner=VISIT_ID,
)

FEE = Layout(
    "fee",
    """fee_detl_id string, bill_mdtrt_info_id string, bill_code string, bill_no string, fee_ocur_time string,
    cnt decimal(16,4), pric decimal(16,6), detitem_fee_sumamt decimal(16,2), med_chrgitm_type string,
    medlist_name string, medlist_codg string, spec string, chrgitm_lv string, hosp_appr_flag string,
    crte_time string""",
    key="fee_detl_id",
    owner=VISIT_ID,
)

SURGERY = Layout(
    "surgery",
    """oprn_info_id string, bill_mdtrt_info_id string, bill_code string, bill_no string,
    oprn_oprt_name string, oprn_oprt_code string, main_oprn_flag string, oprn_begntime string,
    oprn_endtime string, oper_dr_name string, oper_dr_code string, anst_dr_name string, anst_dr_code string,
    anst_begntime string, anst_endtime string, crte_time string""",
    key="oprn_info_id",
    owner=VISIT_ID,
)

STATUS = Layout(
    "status",
    """setl_bill_id string, bill_stas_id string, bill_code string, bill_no string, bill_chkcode string,
    rhred_flag string, reim_flag string, qury_rstl_flag string, fixmedins_code string, updt_time string,
    crte_time string""",
    key=BILL_ID,
    owner=BILL_ID,
)

RELATION = Layout(
    "relation",
    """setl_bill_id string, setl_rlts_id string, bill_code string, bill_no string, bill_chkcode string,
    blng_admdvs_code string, bill_type string, setl_type string, med_type string, bill_date string,
    medfee_amt decimal(16,2), hi_admdvs_code string, biz_sn string, setl_id string, cert_no string,
    setl_date string, psn_no string, psn_name string, insu_type string, inscp_amt decimal(16,2),
    hifp_pay_amt decimal(16,2), maindiag_code string, maindiag_name string, scddiag_code string,
    scddiag_name string, read_stas string, rept_upld_flag string, updt_time string, crte_time string""",
    key=BILL_ID,
    owner=BILL_ID,
)

EXCHANGE_LAYOUTS = {
    layout.name: layout
    for layout in (HEADER, FILE, DIAGNOSIS, FEE, SURGERY, STATUS, RELATION)
}

# Control columns used to reconcile a delivery: each table's row ID, invoice and amount, plus the row counts
# declared in the header.
ROW_IDS = {name: layout.key for name, layout in EXCHANGE_LAYOUTS.items()}
ROW_IDS |= {"status": "bill_stas_id", "relation": "setl_rlts_id"}
AMOUNT_COLUMNS = {
    "header": "medfee_amt",
    "relation": "medfee_amt",
    "fee": "detitem_fee_sumamt",
}
DECLARED_COUNT_COLUMNS = {
    "diagnosis": "diag_info_count",
    "fee": "fee_detl_count",
    "surgery": "oprn_info_count",
}
CONTROL = Layout(
    "delivered_rows",
    """exchange_table string, row_id string, bill_mdtrt_info_id string, bill_code string, bill_no string,
    amount decimal(16,2), diag_info_count int, fee_detl_count int, oprn_info_count int, crte_time string""",
)


def _rekey_layout(layout: Layout, key_column: str) -> Layout:
    return Layout(
        layout.name,
        layout.ddl.removeprefix(f"{BILL_ID} string, "),
        key=key_column,
        owner=key_column,
    )


# An insurer's status and relation tables may lack the bill ID. If so, use the bill record's status and relation IDs.
LAYOUTS_WITHOUT_BILL_ID = {
    "status": _rekey_layout(STATUS, "bill_stas_id"),
    "relation": _rekey_layout(RELATION, "setl_rlts_id"),
}

# Physical table names in the insurer's database.
DATABASE_TABLES = {
    "header": "mid_bsw_bill_mdtrt_info",
    "file": "mid_bsw_setl_bill",
    "diagnosis": "mid_bsw_diag_info",
    "fee": "mid_bsw_fee_detl",
    "surgery": "mid_bsw_oprn_info",
    "status": "mid_bsw_setl_bill_stas",
    "relation": "mid_bsw_setl_rlts",
}
