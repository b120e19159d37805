-- Per application: bureau credit owed, credit count, late months, worst band and debt-to-credit ratio.
WITH bureau_r AS (
    WITH bb AS (
        SELECT
            SK_ID_BUREAU,
            count(MONTHS_BALANCE) AS bb_months_count,
            count(*) FILTER (WHERE STATUS IN ('1', '2', '3', '4', '5')) AS bb_dpd_count,
            count(*) FILTER (WHERE STATUS IN ('3', '4', '5')) AS bb_severe_dpd_count,
            max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) END) AS bb_max_dpd_status
        FROM bureau_balance
        GROUP BY SK_ID_BUREAU
    ),
    j AS (
        SELECT b.*, bb.bb_months_count, bb.bb_dpd_count, bb.bb_severe_dpd_count, bb.bb_max_dpd_status
        FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
    )
    SELECT
        SK_ID_CURR,
        sum(AMT_CREDIT_SUM) AS bureau_sum_credit,
        sum(AMT_CREDIT_SUM_DEBT) AS bureau_sum_debt,
        max(AMT_CREDIT_MAX_OVERDUE) AS bureau_max_overdue_amt,
        avg(AMT_CREDIT_MAX_OVERDUE) AS bureau_mean_overdue_amt,
        max(CREDIT_DAY_OVERDUE) AS bureau_max_overdue_days,
        CAST(sum(CNT_CREDIT_PROLONG) AS BIGINT) AS bureau_sum_prolongations,
        count(SK_ID_BUREAU) AS bureau_total_count,
        count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS bureau_active_count,
        count(*) FILTER (WHERE CREDIT_ACTIVE = 'Bad debt') AS bureau_bad_debt_count,
        count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS bureau_closed_count,
        CAST(sum(bb_months_count) AS BIGINT) AS bureau_bb_total_months,
        CAST(sum(bb_dpd_count) AS BIGINT) AS bureau_bb_dpd_count,
        CAST(sum(bb_severe_dpd_count) AS BIGINT) AS bureau_bb_severe_dpd_count,
        max(bb_max_dpd_status) AS bureau_bb_max_dpd
    FROM j
    GROUP BY SK_ID_CURR
)
SELECT
    a.SK_ID_CURR, b.bureau_sum_credit, b.bureau_sum_debt, b.bureau_total_count,
    b.bureau_bb_dpd_count, b.bureau_bb_max_dpd,
    CASE WHEN b.bureau_sum_credit > 0 THEN b.bureau_sum_debt / b.bureau_sum_credit END AS bureau_debt_to_credit_ratio
FROM application a LEFT JOIN bureau_r b ON a.SK_ID_CURR = b.SK_ID_CURR
