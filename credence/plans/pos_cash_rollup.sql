-- Per client: contract lengths, remaining instalments, loan-month statuses and days past due.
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
