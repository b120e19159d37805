-- Each application with all 46 history rollup columns of its client; NULL where it has no history.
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
),
prev_r AS (
    SELECT
        SK_ID_CURR,
        count(SK_ID_PREV) AS prev_app_total_count,
        count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS prev_app_approved_count,
        count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS prev_app_refused_count,
        count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Canceled') AS prev_app_canceled_count,
        avg(AMT_APPLICATION) AS prev_app_mean_application_amt,
        avg(AMT_CREDIT) AS prev_app_mean_credit_amt,
        avg(CNT_PAYMENT) AS prev_app_mean_installments,
        max(DAYS_DECISION) AS prev_app_last_decision_days
    FROM previous_application
    GROUP BY SK_ID_CURR
),
inst_r AS (
    SELECT
        SK_ID_CURR,
        avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS inst_mean_delay_days,
        max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS inst_max_delay_days,
        avg(AMT_INSTALMENT - AMT_PAYMENT) AS inst_mean_shortfall,
        avg(AMT_INSTALMENT) AS inst_mean_instalment_amt,
        count(SK_ID_PREV) AS inst_total_count
    FROM installments_payments
    GROUP BY SK_ID_CURR
),
pos_r AS (
    SELECT
        SK_ID_CURR,
        avg(CNT_INSTALMENT) AS pos_mean_instalment,
        sum(CNT_INSTALMENT_FUTURE) AS pos_sum_future_instalments,
        count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active') AS pos_active_count,
        count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Completed') AS pos_completed_count,
        avg(SK_DPD) AS pos_mean_dpd,
        max(SK_DPD) AS pos_max_dpd,
        avg(SK_DPD_DEF) AS pos_mean_dpd_def,
        count(SK_ID_PREV) AS pos_total_count
    FROM pos_cash_balance
    GROUP BY SK_ID_CURR
),
cc_r AS (
    WITH m AS (
        SELECT *, CASE WHEN AMT_CREDIT_LIMIT_ACTUAL > 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END AS credit_utilization
        FROM credit_card_balance
    )
    SELECT
        SK_ID_CURR,
        avg(SK_DPD) AS cc_mean_dpd,
        max(SK_DPD) AS cc_max_dpd,
        avg(SK_DPD_DEF) AS cc_mean_dpd_def,
        avg(credit_utilization) AS cc_mean_utilization,
        max(credit_utilization) AS cc_max_utilization,
        avg(AMT_PAYMENT_CURRENT) AS cc_mean_payment,
        avg(AMT_INST_MIN_REGULARITY) AS cc_mean_min_payment,
        avg(AMT_DRAWINGS_CURRENT) AS cc_mean_drawings_amt,
        avg(CNT_DRAWINGS_CURRENT) AS cc_mean_drawings_count,
        count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active') AS cc_active_count,
        count(SK_ID_PREV) AS cc_total_months
    FROM m
    GROUP BY SK_ID_CURR
),
joined AS (
    SELECT
        a.*,
        b.* EXCLUDE (SK_ID_CURR),
        p.* EXCLUDE (SK_ID_CURR),
        i.* EXCLUDE (SK_ID_CURR),
        o.* EXCLUDE (SK_ID_CURR),
        c.* EXCLUDE (SK_ID_CURR)
    FROM application a
    LEFT JOIN bureau_r b ON a.SK_ID_CURR = b.SK_ID_CURR
    LEFT JOIN prev_r p ON a.SK_ID_CURR = p.SK_ID_CURR
    LEFT JOIN inst_r i ON a.SK_ID_CURR = i.SK_ID_CURR
    LEFT JOIN pos_r o ON a.SK_ID_CURR = o.SK_ID_CURR
    LEFT JOIN cc_r c ON a.SK_ID_CURR = c.SK_ID_CURR
)
SELECT * FROM joined
