-- The 87-column numeric feature table: kept application columns, 46 rollups, 10 category indices,
-- 3 time features and 5 ratios, one row per application.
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
),
vocab AS (
    WITH cells AS (
        SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value FROM application
        UNION ALL SELECT 'FLAG_OWN_CAR', FLAG_OWN_CAR FROM application
        UNION ALL SELECT 'FLAG_OWN_REALTY', FLAG_OWN_REALTY FROM application
        UNION ALL SELECT 'NAME_CONTRACT_TYPE', NAME_CONTRACT_TYPE FROM application
        UNION ALL SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM application
        UNION ALL SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM application
        UNION ALL SELECT 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM application
        UNION ALL SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM application
        UNION ALL SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM application
        UNION ALL SELECT 'ORGANIZATION_TYPE', ORGANIZATION_TYPE FROM application
    ),
    counts AS (
        SELECT column_name, value, count(*) AS value_count FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
    )
    SELECT
        column_name, value, value_count,
        CAST(row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value ASC) - 1 AS INTEGER) AS value_index
    FROM counts
),
sizes AS (
    SELECT column_name, count(*) AS k FROM vocab GROUP BY column_name
)
SELECT
    j.SK_ID_CURR, j.TARGET, j.AMT_CREDIT, j.AMT_ANNUITY, j.AMT_GOODS_PRICE, j.AMT_INCOME_TOTAL, j.CNT_CHILDREN, j.CNT_FAM_MEMBERS, j.DAYS_REGISTRATION, j.DAYS_ID_PUBLISH, j.EXT_SOURCE_1, j.EXT_SOURCE_2, j.EXT_SOURCE_3, j.OBS_30_CNT_SOCIAL_CIRCLE, j.DEF_30_CNT_SOCIAL_CIRCLE, j.OBS_60_CNT_SOCIAL_CIRCLE, j.DEF_60_CNT_SOCIAL_CIRCLE, j.AMT_REQ_CREDIT_BUREAU_HOUR, j.AMT_REQ_CREDIT_BUREAU_DAY, j.AMT_REQ_CREDIT_BUREAU_WEEK, j.AMT_REQ_CREDIT_BUREAU_MON, j.AMT_REQ_CREDIT_BUREAU_QRT, j.AMT_REQ_CREDIT_BUREAU_YEAR,
    j.* EXCLUDE (SK_ID_CURR, TARGET, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, AMT_INCOME_TOTAL, CNT_CHILDREN, CNT_FAM_MEMBERS, DAYS_REGISTRATION, DAYS_ID_PUBLISH, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, OBS_60_CNT_SOCIAL_CIRCLE, DEF_60_CNT_SOCIAL_CIRCLE, AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_CONTRACT_TYPE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE, DAYS_BIRTH, DAYS_EMPLOYED),
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'CODE_GENDER' AND v.value = j.CODE_GENDER), (SELECT s.k FROM sizes s WHERE s.column_name = 'CODE_GENDER'), 0) AS DOUBLE) AS code_gender_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'FLAG_OWN_CAR' AND v.value = j.FLAG_OWN_CAR), (SELECT s.k FROM sizes s WHERE s.column_name = 'FLAG_OWN_CAR'), 0) AS DOUBLE) AS flag_own_car_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'FLAG_OWN_REALTY' AND v.value = j.FLAG_OWN_REALTY), (SELECT s.k FROM sizes s WHERE s.column_name = 'FLAG_OWN_REALTY'), 0) AS DOUBLE) AS flag_own_realty_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_CONTRACT_TYPE' AND v.value = j.NAME_CONTRACT_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_CONTRACT_TYPE'), 0) AS DOUBLE) AS name_contract_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_INCOME_TYPE' AND v.value = j.NAME_INCOME_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_INCOME_TYPE'), 0) AS DOUBLE) AS name_income_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_EDUCATION_TYPE' AND v.value = j.NAME_EDUCATION_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_EDUCATION_TYPE'), 0) AS DOUBLE) AS name_education_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_FAMILY_STATUS' AND v.value = j.NAME_FAMILY_STATUS), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_FAMILY_STATUS'), 0) AS DOUBLE) AS name_family_status_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_HOUSING_TYPE' AND v.value = j.NAME_HOUSING_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_HOUSING_TYPE'), 0) AS DOUBLE) AS name_housing_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'OCCUPATION_TYPE' AND v.value = j.OCCUPATION_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'OCCUPATION_TYPE'), 0) AS DOUBLE) AS occupation_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'ORGANIZATION_TYPE' AND v.value = j.ORGANIZATION_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'ORGANIZATION_TYPE'), 0) AS DOUBLE) AS organization_type_index,
    abs(j.DAYS_BIRTH / 365) AS age_years,
    abs(j.DAYS_EMPLOYED / 365) AS employment_years,
    CASE WHEN j.DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS is_unemployed,
    CASE WHEN j.AMT_INCOME_TOTAL <> 0 THEN j.AMT_CREDIT / j.AMT_INCOME_TOTAL END AS credit_to_income_ratio,
    CASE WHEN j.AMT_INCOME_TOTAL <> 0 THEN j.AMT_ANNUITY / j.AMT_INCOME_TOTAL END AS annuity_to_income_ratio,
    CASE WHEN j.AMT_GOODS_PRICE <> 0 THEN j.AMT_CREDIT / j.AMT_GOODS_PRICE END AS credit_to_goods_ratio,
    CASE WHEN j.prev_app_total_count > 0 THEN j.prev_app_refused_count / j.prev_app_total_count END AS prev_app_refusal_rate,
    CASE WHEN j.bureau_sum_credit > 0 THEN j.bureau_sum_debt / j.bureau_sum_credit END AS bureau_debt_to_credit_ratio
FROM joined j
