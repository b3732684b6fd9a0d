"""DuckDB SQL implementations of the reports. See :mod:`billrelay.functions.sql`."""

from billrelay.functions.sql import blank, count, total, trim
from billrelay.jobs.sql import SCOPES
from billrelay.plans.sql import HALF_YEAR, due_bills, in_window, worklist

_PLANNED_AND_RECORDED = f"""
    SELECT mdtrt_type, bill_time, 'planned ' || upload_stas AS state, zje FROM ({worklist(HALF_YEAR)}) UNION ALL
    SELECT mdtrt_type, bill_time, 'recorded ' || upload_stas, NULL FROM ledger
    WHERE mdtrt_type IN ('1', '2') AND {in_window("bill_time", HALF_YEAR)}"""
_UNPUBLISHED = "state IN ('recorded 2', 'recorded 3')"

WORK_COUNTS = f"""
SELECT scope, {count("state = 'due'")} AS eligible, {count("state = 'planned 0'")} AS to_open,
    {count("state = 'planned 1'")} AS to_resume, {count(_UNPUBLISHED)} AS to_publish,
    {count("state = 'recorded 4'")} AS published
FROM {SCOPES} LEFT JOIN (
    {_PLANNED_AND_RECORDED} UNION ALL SELECT mdtrt_type, bill_time, 'due', zje FROM ({due_bills(HALF_YEAR)})
) USING (mdtrt_type) GROUP BY scope"""

DAYS_TO_RERUN = f"""
SELECT mdtrt_type, bill_time[1:10] AS bill_day, {count("state = 'planned 0'")} AS missed_bills,
    {count("state = 'planned 1'")} AS half_staged_bills, {count(_UNPUBLISHED)} AS unpublished_bills,
    {total("zje")} AS unstaged_amount, bool_or(state = 'recorded 4') AS day_was_run
FROM ({_PLANNED_AND_RECORDED}) GROUP BY ALL HAVING missed_bills + half_staged_bills + unpublished_bills > 0"""


def _parse_timestamp(column: str, pattern: str, date_format: str) -> str:
    is_well_formed = f"regexp_full_match({column}, '[0-9]{{4}}{pattern}:[0-5][0-9]:[0-5][0-9]') AND {column} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({column}, '{date_format} %H:%M:%S') END"


_STANDARD_DATE_FORMAT = ("-[0-9]{2}-[0-9]{2} [0-9]{2}", "%Y-%m-%d")
_SLASH_DATE_FORMAT = ("/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}", "%Y/%m/%d")

PUBLISH_DELAY = f"""
SELECT bill_month, mdtrt_type, bills, timed_bills, by_next_day, delays[(timed_bills + 1) // 2] AS median_seconds,
    delays[(95 * timed_bills + 99) // 100] AS p95_seconds, delays[timed_bills] AS max_seconds
FROM (
    SELECT bill_time[1:7] AS bill_month, mdtrt_type, count(*) AS bills, count(delay) AS timed_bills,
        {count("delivered::DATE <= settled::DATE + 1")} AS by_next_day, list(delay ORDER BY delay) AS delays
    FROM (
        SELECT *, {_parse_timestamp("bill_time", *_STANDARD_DATE_FORMAT)} AS settled,
            coalesce({_parse_timestamp("updt_time", *_STANDARD_DATE_FORMAT)}, {_parse_timestamp("updt_time", *_SLASH_DATE_FORMAT)}) AS delivered,
            date_diff('second', settled, delivered) AS delay
        FROM ledger WHERE upload_stas = '4'
    ) GROUP BY ALL
)"""

DAILY_BILL_TOTALS = f"""
SELECT coalesce(day, 'all') AS bill_day, coalesce(b.mdtrt_type, 'all') AS mdtrt_type,
    coalesce(b.self_funded_flag, 'all') AS self_funded_flag, count(*) AS bills,
    {count("rhred_flag = '1'")} AS reversals, {total("zje", "rhred_flag = '0'")} AS charged_amount,
    {total("zje", "rhred_flag = '1'")} AS reversed_amount, {total("zje")} AS net_amount
FROM (SELECT *, bill_time[1:10] AS day FROM ({due_bills(HALF_YEAR)})) b
GROUP BY ROLLUP (day, b.mdtrt_type, b.self_funded_flag)"""

MONTHLY_FUND_CLAIMS = f"""
WITH months AS (
    SELECT l.bill_time[1:7] AS bill_month, coalesce(v.insutype, '') AS insutype,
        coalesce(v.hi_admdvs_code, '') AS hi_admdvs_code, count(*) AS bills,
        {count("rhred_flag = '1'")} AS reversals,
        count(DISTINCT v.hi_no) FILTER (NOT {blank("v.hi_no")}) AS persons,
        {total("b.medfee_amt")} AS medfee_total, {total("b.hifp_pay_amt")} AS fund_total,
        {total("b.hifp_pay_amt", "upload_stas <> '4'")} AS unpublished_fund
    FROM ledger l JOIN staged_records b ON b.kind = 'bill' AND b.record_id = l.setl_bill_id
        JOIN staged_records v ON v.kind = 'visit' AND v.record_id = l.bill_mdtrt_info_id
    WHERE self_funded_flag = '0' AND upload_stas IN ('2', '3', '4') GROUP BY ALL
)
SELECT *, (
    SELECT {total("e.fund_total")} FROM months e
    WHERE e.insutype = m.insutype AND e.hi_admdvs_code = m.hi_admdvs_code AND e.bill_month <= m.bill_month
) AS fund_to_date
FROM months m"""

BILL_FEE_CATEGORIES = f"""
SELECT *, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY setl_bill_id), 0)::DOUBLE AS share_of_bill
FROM (
    SELECT setl_bill_id, coalesce({trim("med_chrgitm_type")}, '') AS category, count(*) AS fee_lines,
        {total("detitem_fee_sumamt")} AS amount,
        {total("detitem_fee_sumamt", "chrgitm_lv = '01'")} AS level_01_amount,
        {total("detitem_fee_sumamt", "chrgitm_lv = '02'")} AS level_02_amount,
        {total("detitem_fee_sumamt", "chrgitm_lv = '03'")} AS level_03_amount,
        {total("detitem_fee_sumamt", "(chrgitm_lv IN ('01', '02', '03')) IS NOT TRUE")} AS other_level_amount
    FROM ledger l JOIN staged_records f ON f.kind = 'fee' AND f.parent_id = l.setl_bill_id
    WHERE upload_stas IN ('2', '3', '4') GROUP BY ALL
)"""

RECEIPT_CHAINS = f"""
WITH RECURSIVE receipts AS (
    SELECT {trim("sjh")} AS sjh, nullif({trim("tsjh")}, '') AS parent, zje FROM outpatient_settlements
), placed AS (
    SELECT sjh, sjh AS root_sjh, 0 AS depth, zje FROM receipts r
    WHERE NOT EXISTS (FROM receipts p WHERE p.sjh = r.parent)
    UNION ALL
    SELECT r.sjh, p.root_sjh, p.depth + 1, r.zje FROM placed p JOIN receipts r ON r.parent = p.sjh
), chains AS (
    SELECT root_sjh, count(*) AS chain_receipts, {total("zje")} AS chain_net FROM placed GROUP BY root_sjh
)
SELECT sjh, root_sjh, depth, chain_receipts, chain_net, root_sjh IS NULL AS looped
FROM receipts LEFT JOIN placed USING (sjh) LEFT JOIN chains USING (root_sjh)"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE people AS (
    SELECT mdtrt_type, xh, patid, row_number() OVER (ORDER BY mdtrt_type, xh) AS person,
        if(trim({trim("sfzh")}, '0') = '', NULL, replace({trim("sfzh")}, 'x', 'X')) AS number
    FROM encounters
), links AS (
    SELECT a.person, b.person AS other FROM people a JOIN people b USING (patid) UNION
    SELECT a.person, b.person FROM people a JOIN people b USING (number)
), reached AS (
    SELECT person, person AS origin FROM people UNION
    SELECT l.other, r.origin FROM reached r JOIN links l USING (person) WHERE l.other > r.origin
), grouped AS (
    FROM people JOIN (SELECT person, min(origin) AS origin FROM reached GROUP BY person) USING (person)
)
SELECT g.mdtrt_type, g.xh, f.mdtrt_type AS group_mdtrt_type, f.xh AS group_xh, count(*) OVER members AS group_size,
    count(DISTINCT g.patid) OVER members AS group_cards, count(DISTINCT g.number) OVER members AS group_numbers
FROM grouped g JOIN people f ON f.person = g.origin WINDOW members AS (PARTITION BY g.origin)"""
