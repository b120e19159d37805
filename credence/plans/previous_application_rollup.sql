-- Per client: earlier applications by outcome and mean amounts asked for and granted.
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
