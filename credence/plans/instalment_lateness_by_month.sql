-- Per 30-day period of the due date: payment records, unpaid, late, and the mean delay.
SELECT
    CAST(floor(DAYS_INSTALMENT / 30) AS INTEGER) AS instalment_month,
    count(*) AS payment_records,
    count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL) AS unpaid_records,
    count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0) AS late_records,
    avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS mean_delay_days
FROM installments_payments
WHERE DAYS_INSTALMENT IS NOT NULL
GROUP BY CAST(floor(DAYS_INSTALMENT / 30) AS INTEGER)
