-- Per client: mean and worst payment delay, mean shortfall and instalment, payment records.
SELECT
    SK_ID_CURR,
    avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS inst_mean_delay_days,
    max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS inst_max_delay_days,
    avg(AMT_INSTALMENT - AMT_PAYMENT) AS inst_mean_shortfall,
    avg(AMT_INSTALMENT) AS inst_mean_instalment_amt,
    count(SK_ID_PREV) AS inst_total_count
FROM installments_payments
GROUP BY SK_ID_CURR
