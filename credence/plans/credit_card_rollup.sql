-- Per client: card lateness, utilization, payments and drawings over card-months.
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
