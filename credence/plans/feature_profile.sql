-- Per feature-table column: filled and missing counts, minimum, maximum and mean.
WITH ft AS (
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
)
SELECT 1 AS position, 'SK_ID_CURR' AS column_name, count(SK_ID_CURR) AS non_null_count, count(*) - count(SK_ID_CURR) AS null_count, min(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, max(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, avg(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 2 AS position, 'TARGET' AS column_name, count(TARGET) AS non_null_count, count(*) - count(TARGET) AS null_count, min(CAST(TARGET AS DOUBLE)) AS min_value, max(CAST(TARGET AS DOUBLE)) AS max_value, avg(CAST(TARGET AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 3 AS position, 'AMT_CREDIT' AS column_name, count(AMT_CREDIT) AS non_null_count, count(*) - count(AMT_CREDIT) AS null_count, min(CAST(AMT_CREDIT AS DOUBLE)) AS min_value, max(CAST(AMT_CREDIT AS DOUBLE)) AS max_value, avg(CAST(AMT_CREDIT AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 4 AS position, 'AMT_ANNUITY' AS column_name, count(AMT_ANNUITY) AS non_null_count, count(*) - count(AMT_ANNUITY) AS null_count, min(CAST(AMT_ANNUITY AS DOUBLE)) AS min_value, max(CAST(AMT_ANNUITY AS DOUBLE)) AS max_value, avg(CAST(AMT_ANNUITY AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 5 AS position, 'AMT_GOODS_PRICE' AS column_name, count(AMT_GOODS_PRICE) AS non_null_count, count(*) - count(AMT_GOODS_PRICE) AS null_count, min(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS min_value, max(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS max_value, avg(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 6 AS position, 'AMT_INCOME_TOTAL' AS column_name, count(AMT_INCOME_TOTAL) AS non_null_count, count(*) - count(AMT_INCOME_TOTAL) AS null_count, min(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS min_value, max(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS max_value, avg(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 7 AS position, 'CNT_CHILDREN' AS column_name, count(CNT_CHILDREN) AS non_null_count, count(*) - count(CNT_CHILDREN) AS null_count, min(CAST(CNT_CHILDREN AS DOUBLE)) AS min_value, max(CAST(CNT_CHILDREN AS DOUBLE)) AS max_value, avg(CAST(CNT_CHILDREN AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 8 AS position, 'CNT_FAM_MEMBERS' AS column_name, count(CNT_FAM_MEMBERS) AS non_null_count, count(*) - count(CNT_FAM_MEMBERS) AS null_count, min(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS min_value, max(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS max_value, avg(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 9 AS position, 'DAYS_REGISTRATION' AS column_name, count(DAYS_REGISTRATION) AS non_null_count, count(*) - count(DAYS_REGISTRATION) AS null_count, min(CAST(DAYS_REGISTRATION AS DOUBLE)) AS min_value, max(CAST(DAYS_REGISTRATION AS DOUBLE)) AS max_value, avg(CAST(DAYS_REGISTRATION AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 10 AS position, 'DAYS_ID_PUBLISH' AS column_name, count(DAYS_ID_PUBLISH) AS non_null_count, count(*) - count(DAYS_ID_PUBLISH) AS null_count, min(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS min_value, max(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS max_value, avg(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 11 AS position, 'EXT_SOURCE_1' AS column_name, count(EXT_SOURCE_1) AS non_null_count, count(*) - count(EXT_SOURCE_1) AS null_count, min(CAST(EXT_SOURCE_1 AS DOUBLE)) AS min_value, max(CAST(EXT_SOURCE_1 AS DOUBLE)) AS max_value, avg(CAST(EXT_SOURCE_1 AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 12 AS position, 'EXT_SOURCE_2' AS column_name, count(EXT_SOURCE_2) AS non_null_count, count(*) - count(EXT_SOURCE_2) AS null_count, min(CAST(EXT_SOURCE_2 AS DOUBLE)) AS min_value, max(CAST(EXT_SOURCE_2 AS DOUBLE)) AS max_value, avg(CAST(EXT_SOURCE_2 AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 13 AS position, 'EXT_SOURCE_3' AS column_name, count(EXT_SOURCE_3) AS non_null_count, count(*) - count(EXT_SOURCE_3) AS null_count, min(CAST(EXT_SOURCE_3 AS DOUBLE)) AS min_value, max(CAST(EXT_SOURCE_3 AS DOUBLE)) AS max_value, avg(CAST(EXT_SOURCE_3 AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 14 AS position, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, count(OBS_30_CNT_SOCIAL_CIRCLE) AS non_null_count, count(*) - count(OBS_30_CNT_SOCIAL_CIRCLE) AS null_count, min(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS min_value, max(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS max_value, avg(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 15 AS position, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, count(DEF_30_CNT_SOCIAL_CIRCLE) AS non_null_count, count(*) - count(DEF_30_CNT_SOCIAL_CIRCLE) AS null_count, min(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS min_value, max(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS max_value, avg(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 16 AS position, 'OBS_60_CNT_SOCIAL_CIRCLE' AS column_name, count(OBS_60_CNT_SOCIAL_CIRCLE) AS non_null_count, count(*) - count(OBS_60_CNT_SOCIAL_CIRCLE) AS null_count, min(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS min_value, max(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS max_value, avg(CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 17 AS position, 'DEF_60_CNT_SOCIAL_CIRCLE' AS column_name, count(DEF_60_CNT_SOCIAL_CIRCLE) AS non_null_count, count(*) - count(DEF_60_CNT_SOCIAL_CIRCLE) AS null_count, min(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS min_value, max(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS max_value, avg(CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 18 AS position, 'AMT_REQ_CREDIT_BUREAU_HOUR' AS column_name, count(AMT_REQ_CREDIT_BUREAU_HOUR) AS non_null_count, count(*) - count(AMT_REQ_CREDIT_BUREAU_HOUR) AS null_count, min(CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) AS min_value, max(CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) AS max_value, avg(CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 19 AS position, 'AMT_REQ_CREDIT_BUREAU_DAY' AS column_name, count(AMT_REQ_CREDIT_BUREAU_DAY) AS non_null_count, count(*) - count(AMT_REQ_CREDIT_BUREAU_DAY) AS null_count, min(CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) AS min_value, max(CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) AS max_value, avg(CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 20 AS position, 'AMT_REQ_CREDIT_BUREAU_WEEK' AS column_name, count(AMT_REQ_CREDIT_BUREAU_WEEK) AS non_null_count, count(*) - count(AMT_REQ_CREDIT_BUREAU_WEEK) AS null_count, min(CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) AS min_value, max(CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) AS max_value, avg(CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 21 AS position, 'AMT_REQ_CREDIT_BUREAU_MON' AS column_name, count(AMT_REQ_CREDIT_BUREAU_MON) AS non_null_count, count(*) - count(AMT_REQ_CREDIT_BUREAU_MON) AS null_count, min(CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) AS min_value, max(CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) AS max_value, avg(CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 22 AS position, 'AMT_REQ_CREDIT_BUREAU_QRT' AS column_name, count(AMT_REQ_CREDIT_BUREAU_QRT) AS non_null_count, count(*) - count(AMT_REQ_CREDIT_BUREAU_QRT) AS null_count, min(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) AS min_value, max(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) AS max_value, avg(CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 23 AS position, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(AMT_REQ_CREDIT_BUREAU_YEAR) AS non_null_count, count(*) - count(AMT_REQ_CREDIT_BUREAU_YEAR) AS null_count, min(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS min_value, max(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS max_value, avg(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 24 AS position, 'bureau_sum_credit' AS column_name, count(bureau_sum_credit) AS non_null_count, count(*) - count(bureau_sum_credit) AS null_count, min(CAST(bureau_sum_credit AS DOUBLE)) AS min_value, max(CAST(bureau_sum_credit AS DOUBLE)) AS max_value, avg(CAST(bureau_sum_credit AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 25 AS position, 'bureau_sum_debt' AS column_name, count(bureau_sum_debt) AS non_null_count, count(*) - count(bureau_sum_debt) AS null_count, min(CAST(bureau_sum_debt AS DOUBLE)) AS min_value, max(CAST(bureau_sum_debt AS DOUBLE)) AS max_value, avg(CAST(bureau_sum_debt AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 26 AS position, 'bureau_max_overdue_amt' AS column_name, count(bureau_max_overdue_amt) AS non_null_count, count(*) - count(bureau_max_overdue_amt) AS null_count, min(CAST(bureau_max_overdue_amt AS DOUBLE)) AS min_value, max(CAST(bureau_max_overdue_amt AS DOUBLE)) AS max_value, avg(CAST(bureau_max_overdue_amt AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 27 AS position, 'bureau_mean_overdue_amt' AS column_name, count(bureau_mean_overdue_amt) AS non_null_count, count(*) - count(bureau_mean_overdue_amt) AS null_count, min(CAST(bureau_mean_overdue_amt AS DOUBLE)) AS min_value, max(CAST(bureau_mean_overdue_amt AS DOUBLE)) AS max_value, avg(CAST(bureau_mean_overdue_amt AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 28 AS position, 'bureau_max_overdue_days' AS column_name, count(bureau_max_overdue_days) AS non_null_count, count(*) - count(bureau_max_overdue_days) AS null_count, min(CAST(bureau_max_overdue_days AS DOUBLE)) AS min_value, max(CAST(bureau_max_overdue_days AS DOUBLE)) AS max_value, avg(CAST(bureau_max_overdue_days AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 29 AS position, 'bureau_sum_prolongations' AS column_name, count(bureau_sum_prolongations) AS non_null_count, count(*) - count(bureau_sum_prolongations) AS null_count, min(CAST(bureau_sum_prolongations AS DOUBLE)) AS min_value, max(CAST(bureau_sum_prolongations AS DOUBLE)) AS max_value, avg(CAST(bureau_sum_prolongations AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 30 AS position, 'bureau_total_count' AS column_name, count(bureau_total_count) AS non_null_count, count(*) - count(bureau_total_count) AS null_count, min(CAST(bureau_total_count AS DOUBLE)) AS min_value, max(CAST(bureau_total_count AS DOUBLE)) AS max_value, avg(CAST(bureau_total_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 31 AS position, 'bureau_active_count' AS column_name, count(bureau_active_count) AS non_null_count, count(*) - count(bureau_active_count) AS null_count, min(CAST(bureau_active_count AS DOUBLE)) AS min_value, max(CAST(bureau_active_count AS DOUBLE)) AS max_value, avg(CAST(bureau_active_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 32 AS position, 'bureau_bad_debt_count' AS column_name, count(bureau_bad_debt_count) AS non_null_count, count(*) - count(bureau_bad_debt_count) AS null_count, min(CAST(bureau_bad_debt_count AS DOUBLE)) AS min_value, max(CAST(bureau_bad_debt_count AS DOUBLE)) AS max_value, avg(CAST(bureau_bad_debt_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 33 AS position, 'bureau_closed_count' AS column_name, count(bureau_closed_count) AS non_null_count, count(*) - count(bureau_closed_count) AS null_count, min(CAST(bureau_closed_count AS DOUBLE)) AS min_value, max(CAST(bureau_closed_count AS DOUBLE)) AS max_value, avg(CAST(bureau_closed_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 34 AS position, 'bureau_bb_total_months' AS column_name, count(bureau_bb_total_months) AS non_null_count, count(*) - count(bureau_bb_total_months) AS null_count, min(CAST(bureau_bb_total_months AS DOUBLE)) AS min_value, max(CAST(bureau_bb_total_months AS DOUBLE)) AS max_value, avg(CAST(bureau_bb_total_months AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 35 AS position, 'bureau_bb_dpd_count' AS column_name, count(bureau_bb_dpd_count) AS non_null_count, count(*) - count(bureau_bb_dpd_count) AS null_count, min(CAST(bureau_bb_dpd_count AS DOUBLE)) AS min_value, max(CAST(bureau_bb_dpd_count AS DOUBLE)) AS max_value, avg(CAST(bureau_bb_dpd_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 36 AS position, 'bureau_bb_severe_dpd_count' AS column_name, count(bureau_bb_severe_dpd_count) AS non_null_count, count(*) - count(bureau_bb_severe_dpd_count) AS null_count, min(CAST(bureau_bb_severe_dpd_count AS DOUBLE)) AS min_value, max(CAST(bureau_bb_severe_dpd_count AS DOUBLE)) AS max_value, avg(CAST(bureau_bb_severe_dpd_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 37 AS position, 'bureau_bb_max_dpd' AS column_name, count(bureau_bb_max_dpd) AS non_null_count, count(*) - count(bureau_bb_max_dpd) AS null_count, min(CAST(bureau_bb_max_dpd AS DOUBLE)) AS min_value, max(CAST(bureau_bb_max_dpd AS DOUBLE)) AS max_value, avg(CAST(bureau_bb_max_dpd AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 38 AS position, 'prev_app_total_count' AS column_name, count(prev_app_total_count) AS non_null_count, count(*) - count(prev_app_total_count) AS null_count, min(CAST(prev_app_total_count AS DOUBLE)) AS min_value, max(CAST(prev_app_total_count AS DOUBLE)) AS max_value, avg(CAST(prev_app_total_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 39 AS position, 'prev_app_approved_count' AS column_name, count(prev_app_approved_count) AS non_null_count, count(*) - count(prev_app_approved_count) AS null_count, min(CAST(prev_app_approved_count AS DOUBLE)) AS min_value, max(CAST(prev_app_approved_count AS DOUBLE)) AS max_value, avg(CAST(prev_app_approved_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 40 AS position, 'prev_app_refused_count' AS column_name, count(prev_app_refused_count) AS non_null_count, count(*) - count(prev_app_refused_count) AS null_count, min(CAST(prev_app_refused_count AS DOUBLE)) AS min_value, max(CAST(prev_app_refused_count AS DOUBLE)) AS max_value, avg(CAST(prev_app_refused_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 41 AS position, 'prev_app_canceled_count' AS column_name, count(prev_app_canceled_count) AS non_null_count, count(*) - count(prev_app_canceled_count) AS null_count, min(CAST(prev_app_canceled_count AS DOUBLE)) AS min_value, max(CAST(prev_app_canceled_count AS DOUBLE)) AS max_value, avg(CAST(prev_app_canceled_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 42 AS position, 'prev_app_mean_application_amt' AS column_name, count(prev_app_mean_application_amt) AS non_null_count, count(*) - count(prev_app_mean_application_amt) AS null_count, min(CAST(prev_app_mean_application_amt AS DOUBLE)) AS min_value, max(CAST(prev_app_mean_application_amt AS DOUBLE)) AS max_value, avg(CAST(prev_app_mean_application_amt AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 43 AS position, 'prev_app_mean_credit_amt' AS column_name, count(prev_app_mean_credit_amt) AS non_null_count, count(*) - count(prev_app_mean_credit_amt) AS null_count, min(CAST(prev_app_mean_credit_amt AS DOUBLE)) AS min_value, max(CAST(prev_app_mean_credit_amt AS DOUBLE)) AS max_value, avg(CAST(prev_app_mean_credit_amt AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 44 AS position, 'prev_app_mean_installments' AS column_name, count(prev_app_mean_installments) AS non_null_count, count(*) - count(prev_app_mean_installments) AS null_count, min(CAST(prev_app_mean_installments AS DOUBLE)) AS min_value, max(CAST(prev_app_mean_installments AS DOUBLE)) AS max_value, avg(CAST(prev_app_mean_installments AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 45 AS position, 'prev_app_last_decision_days' AS column_name, count(prev_app_last_decision_days) AS non_null_count, count(*) - count(prev_app_last_decision_days) AS null_count, min(CAST(prev_app_last_decision_days AS DOUBLE)) AS min_value, max(CAST(prev_app_last_decision_days AS DOUBLE)) AS max_value, avg(CAST(prev_app_last_decision_days AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 46 AS position, 'inst_mean_delay_days' AS column_name, count(inst_mean_delay_days) AS non_null_count, count(*) - count(inst_mean_delay_days) AS null_count, min(CAST(inst_mean_delay_days AS DOUBLE)) AS min_value, max(CAST(inst_mean_delay_days AS DOUBLE)) AS max_value, avg(CAST(inst_mean_delay_days AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 47 AS position, 'inst_max_delay_days' AS column_name, count(inst_max_delay_days) AS non_null_count, count(*) - count(inst_max_delay_days) AS null_count, min(CAST(inst_max_delay_days AS DOUBLE)) AS min_value, max(CAST(inst_max_delay_days AS DOUBLE)) AS max_value, avg(CAST(inst_max_delay_days AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 48 AS position, 'inst_mean_shortfall' AS column_name, count(inst_mean_shortfall) AS non_null_count, count(*) - count(inst_mean_shortfall) AS null_count, min(CAST(inst_mean_shortfall AS DOUBLE)) AS min_value, max(CAST(inst_mean_shortfall AS DOUBLE)) AS max_value, avg(CAST(inst_mean_shortfall AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 49 AS position, 'inst_mean_instalment_amt' AS column_name, count(inst_mean_instalment_amt) AS non_null_count, count(*) - count(inst_mean_instalment_amt) AS null_count, min(CAST(inst_mean_instalment_amt AS DOUBLE)) AS min_value, max(CAST(inst_mean_instalment_amt AS DOUBLE)) AS max_value, avg(CAST(inst_mean_instalment_amt AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 50 AS position, 'inst_total_count' AS column_name, count(inst_total_count) AS non_null_count, count(*) - count(inst_total_count) AS null_count, min(CAST(inst_total_count AS DOUBLE)) AS min_value, max(CAST(inst_total_count AS DOUBLE)) AS max_value, avg(CAST(inst_total_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 51 AS position, 'pos_mean_instalment' AS column_name, count(pos_mean_instalment) AS non_null_count, count(*) - count(pos_mean_instalment) AS null_count, min(CAST(pos_mean_instalment AS DOUBLE)) AS min_value, max(CAST(pos_mean_instalment AS DOUBLE)) AS max_value, avg(CAST(pos_mean_instalment AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 52 AS position, 'pos_sum_future_instalments' AS column_name, count(pos_sum_future_instalments) AS non_null_count, count(*) - count(pos_sum_future_instalments) AS null_count, min(CAST(pos_sum_future_instalments AS DOUBLE)) AS min_value, max(CAST(pos_sum_future_instalments AS DOUBLE)) AS max_value, avg(CAST(pos_sum_future_instalments AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 53 AS position, 'pos_active_count' AS column_name, count(pos_active_count) AS non_null_count, count(*) - count(pos_active_count) AS null_count, min(CAST(pos_active_count AS DOUBLE)) AS min_value, max(CAST(pos_active_count AS DOUBLE)) AS max_value, avg(CAST(pos_active_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 54 AS position, 'pos_completed_count' AS column_name, count(pos_completed_count) AS non_null_count, count(*) - count(pos_completed_count) AS null_count, min(CAST(pos_completed_count AS DOUBLE)) AS min_value, max(CAST(pos_completed_count AS DOUBLE)) AS max_value, avg(CAST(pos_completed_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 55 AS position, 'pos_mean_dpd' AS column_name, count(pos_mean_dpd) AS non_null_count, count(*) - count(pos_mean_dpd) AS null_count, min(CAST(pos_mean_dpd AS DOUBLE)) AS min_value, max(CAST(pos_mean_dpd AS DOUBLE)) AS max_value, avg(CAST(pos_mean_dpd AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 56 AS position, 'pos_max_dpd' AS column_name, count(pos_max_dpd) AS non_null_count, count(*) - count(pos_max_dpd) AS null_count, min(CAST(pos_max_dpd AS DOUBLE)) AS min_value, max(CAST(pos_max_dpd AS DOUBLE)) AS max_value, avg(CAST(pos_max_dpd AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 57 AS position, 'pos_mean_dpd_def' AS column_name, count(pos_mean_dpd_def) AS non_null_count, count(*) - count(pos_mean_dpd_def) AS null_count, min(CAST(pos_mean_dpd_def AS DOUBLE)) AS min_value, max(CAST(pos_mean_dpd_def AS DOUBLE)) AS max_value, avg(CAST(pos_mean_dpd_def AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 58 AS position, 'pos_total_count' AS column_name, count(pos_total_count) AS non_null_count, count(*) - count(pos_total_count) AS null_count, min(CAST(pos_total_count AS DOUBLE)) AS min_value, max(CAST(pos_total_count AS DOUBLE)) AS max_value, avg(CAST(pos_total_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 59 AS position, 'cc_mean_dpd' AS column_name, count(cc_mean_dpd) AS non_null_count, count(*) - count(cc_mean_dpd) AS null_count, min(CAST(cc_mean_dpd AS DOUBLE)) AS min_value, max(CAST(cc_mean_dpd AS DOUBLE)) AS max_value, avg(CAST(cc_mean_dpd AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 60 AS position, 'cc_max_dpd' AS column_name, count(cc_max_dpd) AS non_null_count, count(*) - count(cc_max_dpd) AS null_count, min(CAST(cc_max_dpd AS DOUBLE)) AS min_value, max(CAST(cc_max_dpd AS DOUBLE)) AS max_value, avg(CAST(cc_max_dpd AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 61 AS position, 'cc_mean_dpd_def' AS column_name, count(cc_mean_dpd_def) AS non_null_count, count(*) - count(cc_mean_dpd_def) AS null_count, min(CAST(cc_mean_dpd_def AS DOUBLE)) AS min_value, max(CAST(cc_mean_dpd_def AS DOUBLE)) AS max_value, avg(CAST(cc_mean_dpd_def AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 62 AS position, 'cc_mean_utilization' AS column_name, count(cc_mean_utilization) AS non_null_count, count(*) - count(cc_mean_utilization) AS null_count, min(CAST(cc_mean_utilization AS DOUBLE)) AS min_value, max(CAST(cc_mean_utilization AS DOUBLE)) AS max_value, avg(CAST(cc_mean_utilization AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 63 AS position, 'cc_max_utilization' AS column_name, count(cc_max_utilization) AS non_null_count, count(*) - count(cc_max_utilization) AS null_count, min(CAST(cc_max_utilization AS DOUBLE)) AS min_value, max(CAST(cc_max_utilization AS DOUBLE)) AS max_value, avg(CAST(cc_max_utilization AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 64 AS position, 'cc_mean_payment' AS column_name, count(cc_mean_payment) AS non_null_count, count(*) - count(cc_mean_payment) AS null_count, min(CAST(cc_mean_payment AS DOUBLE)) AS min_value, max(CAST(cc_mean_payment AS DOUBLE)) AS max_value, avg(CAST(cc_mean_payment AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 65 AS position, 'cc_mean_min_payment' AS column_name, count(cc_mean_min_payment) AS non_null_count, count(*) - count(cc_mean_min_payment) AS null_count, min(CAST(cc_mean_min_payment AS DOUBLE)) AS min_value, max(CAST(cc_mean_min_payment AS DOUBLE)) AS max_value, avg(CAST(cc_mean_min_payment AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 66 AS position, 'cc_mean_drawings_amt' AS column_name, count(cc_mean_drawings_amt) AS non_null_count, count(*) - count(cc_mean_drawings_amt) AS null_count, min(CAST(cc_mean_drawings_amt AS DOUBLE)) AS min_value, max(CAST(cc_mean_drawings_amt AS DOUBLE)) AS max_value, avg(CAST(cc_mean_drawings_amt AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 67 AS position, 'cc_mean_drawings_count' AS column_name, count(cc_mean_drawings_count) AS non_null_count, count(*) - count(cc_mean_drawings_count) AS null_count, min(CAST(cc_mean_drawings_count AS DOUBLE)) AS min_value, max(CAST(cc_mean_drawings_count AS DOUBLE)) AS max_value, avg(CAST(cc_mean_drawings_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 68 AS position, 'cc_active_count' AS column_name, count(cc_active_count) AS non_null_count, count(*) - count(cc_active_count) AS null_count, min(CAST(cc_active_count AS DOUBLE)) AS min_value, max(CAST(cc_active_count AS DOUBLE)) AS max_value, avg(CAST(cc_active_count AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 69 AS position, 'cc_total_months' AS column_name, count(cc_total_months) AS non_null_count, count(*) - count(cc_total_months) AS null_count, min(CAST(cc_total_months AS DOUBLE)) AS min_value, max(CAST(cc_total_months AS DOUBLE)) AS max_value, avg(CAST(cc_total_months AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 70 AS position, 'code_gender_index' AS column_name, count(code_gender_index) AS non_null_count, count(*) - count(code_gender_index) AS null_count, min(CAST(code_gender_index AS DOUBLE)) AS min_value, max(CAST(code_gender_index AS DOUBLE)) AS max_value, avg(CAST(code_gender_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 71 AS position, 'flag_own_car_index' AS column_name, count(flag_own_car_index) AS non_null_count, count(*) - count(flag_own_car_index) AS null_count, min(CAST(flag_own_car_index AS DOUBLE)) AS min_value, max(CAST(flag_own_car_index AS DOUBLE)) AS max_value, avg(CAST(flag_own_car_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 72 AS position, 'flag_own_realty_index' AS column_name, count(flag_own_realty_index) AS non_null_count, count(*) - count(flag_own_realty_index) AS null_count, min(CAST(flag_own_realty_index AS DOUBLE)) AS min_value, max(CAST(flag_own_realty_index AS DOUBLE)) AS max_value, avg(CAST(flag_own_realty_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 73 AS position, 'name_contract_type_index' AS column_name, count(name_contract_type_index) AS non_null_count, count(*) - count(name_contract_type_index) AS null_count, min(CAST(name_contract_type_index AS DOUBLE)) AS min_value, max(CAST(name_contract_type_index AS DOUBLE)) AS max_value, avg(CAST(name_contract_type_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 74 AS position, 'name_income_type_index' AS column_name, count(name_income_type_index) AS non_null_count, count(*) - count(name_income_type_index) AS null_count, min(CAST(name_income_type_index AS DOUBLE)) AS min_value, max(CAST(name_income_type_index AS DOUBLE)) AS max_value, avg(CAST(name_income_type_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 75 AS position, 'name_education_type_index' AS column_name, count(name_education_type_index) AS non_null_count, count(*) - count(name_education_type_index) AS null_count, min(CAST(name_education_type_index AS DOUBLE)) AS min_value, max(CAST(name_education_type_index AS DOUBLE)) AS max_value, avg(CAST(name_education_type_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 76 AS position, 'name_family_status_index' AS column_name, count(name_family_status_index) AS non_null_count, count(*) - count(name_family_status_index) AS null_count, min(CAST(name_family_status_index AS DOUBLE)) AS min_value, max(CAST(name_family_status_index AS DOUBLE)) AS max_value, avg(CAST(name_family_status_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 77 AS position, 'name_housing_type_index' AS column_name, count(name_housing_type_index) AS non_null_count, count(*) - count(name_housing_type_index) AS null_count, min(CAST(name_housing_type_index AS DOUBLE)) AS min_value, max(CAST(name_housing_type_index AS DOUBLE)) AS max_value, avg(CAST(name_housing_type_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 78 AS position, 'occupation_type_index' AS column_name, count(occupation_type_index) AS non_null_count, count(*) - count(occupation_type_index) AS null_count, min(CAST(occupation_type_index AS DOUBLE)) AS min_value, max(CAST(occupation_type_index AS DOUBLE)) AS max_value, avg(CAST(occupation_type_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 79 AS position, 'organization_type_index' AS column_name, count(organization_type_index) AS non_null_count, count(*) - count(organization_type_index) AS null_count, min(CAST(organization_type_index AS DOUBLE)) AS min_value, max(CAST(organization_type_index AS DOUBLE)) AS max_value, avg(CAST(organization_type_index AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 80 AS position, 'age_years' AS column_name, count(age_years) AS non_null_count, count(*) - count(age_years) AS null_count, min(CAST(age_years AS DOUBLE)) AS min_value, max(CAST(age_years AS DOUBLE)) AS max_value, avg(CAST(age_years AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 81 AS position, 'employment_years' AS column_name, count(employment_years) AS non_null_count, count(*) - count(employment_years) AS null_count, min(CAST(employment_years AS DOUBLE)) AS min_value, max(CAST(employment_years AS DOUBLE)) AS max_value, avg(CAST(employment_years AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 82 AS position, 'is_unemployed' AS column_name, count(is_unemployed) AS non_null_count, count(*) - count(is_unemployed) AS null_count, min(CAST(is_unemployed AS DOUBLE)) AS min_value, max(CAST(is_unemployed AS DOUBLE)) AS max_value, avg(CAST(is_unemployed AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 83 AS position, 'credit_to_income_ratio' AS column_name, count(credit_to_income_ratio) AS non_null_count, count(*) - count(credit_to_income_ratio) AS null_count, min(CAST(credit_to_income_ratio AS DOUBLE)) AS min_value, max(CAST(credit_to_income_ratio AS DOUBLE)) AS max_value, avg(CAST(credit_to_income_ratio AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 84 AS position, 'annuity_to_income_ratio' AS column_name, count(annuity_to_income_ratio) AS non_null_count, count(*) - count(annuity_to_income_ratio) AS null_count, min(CAST(annuity_to_income_ratio AS DOUBLE)) AS min_value, max(CAST(annuity_to_income_ratio AS DOUBLE)) AS max_value, avg(CAST(annuity_to_income_ratio AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 85 AS position, 'credit_to_goods_ratio' AS column_name, count(credit_to_goods_ratio) AS non_null_count, count(*) - count(credit_to_goods_ratio) AS null_count, min(CAST(credit_to_goods_ratio AS DOUBLE)) AS min_value, max(CAST(credit_to_goods_ratio AS DOUBLE)) AS max_value, avg(CAST(credit_to_goods_ratio AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 86 AS position, 'prev_app_refusal_rate' AS column_name, count(prev_app_refusal_rate) AS non_null_count, count(*) - count(prev_app_refusal_rate) AS null_count, min(CAST(prev_app_refusal_rate AS DOUBLE)) AS min_value, max(CAST(prev_app_refusal_rate AS DOUBLE)) AS max_value, avg(CAST(prev_app_refusal_rate AS DOUBLE)) AS mean_value FROM ft
UNION ALL
SELECT 87 AS position, 'bureau_debt_to_credit_ratio' AS column_name, count(bureau_debt_to_credit_ratio) AS non_null_count, count(*) - count(bureau_debt_to_credit_ratio) AS null_count, min(CAST(bureau_debt_to_credit_ratio AS DOUBLE)) AS min_value, max(CAST(bureau_debt_to_credit_ratio AS DOUBLE)) AS max_value, avg(CAST(bureau_debt_to_credit_ratio AS DOUBLE)) AS mean_value FROM ft
