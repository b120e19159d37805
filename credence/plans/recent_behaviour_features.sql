-- Per applicant and window of 3, 6 and 12 months before the application: payments, loans, cards and bureau lateness.
WITH windows AS (SELECT unnest([3, 6, 12]) AS w),
payments AS (
    SELECT SK_ID_CURR, w, count(*) AS payment_count,
        count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0) AS late_payment_count,
        avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS mean_payment_delay_days
    FROM installments_payments JOIN windows ON DAYS_INSTALMENT >= -30 * w AND DAYS_INSTALMENT < 0
    GROUP BY SK_ID_CURR, w
),
loans AS (
    SELECT SK_ID_CURR, w, max(SK_DPD) AS loan_max_dpd
    FROM pos_cash_balance JOIN windows ON MONTHS_BALANCE >= -w AND MONTHS_BALANCE < 0
    GROUP BY SK_ID_CURR, w
),
cards AS (
    SELECT SK_ID_CURR, w,
        avg(CASE WHEN AMT_CREDIT_LIMIT_ACTUAL > 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END) AS card_mean_utilization
    FROM credit_card_balance JOIN windows ON MONTHS_BALANCE >= -w AND MONTHS_BALANCE < 0
    GROUP BY SK_ID_CURR, w
),
credits AS (
    SELECT b.SK_ID_CURR, w, count(*) AS bureau_late_months
    FROM bureau b
    JOIN bureau_balance m ON m.SK_ID_BUREAU = b.SK_ID_BUREAU AND m.STATUS IN ('1', '2', '3', '4', '5')
    JOIN windows ON m.MONTHS_BALANCE >= -w AND m.MONTHS_BALANCE < 0
    GROUP BY b.SK_ID_CURR, w
)
SELECT a.SK_ID_CURR, windows.w AS window_months,
    coalesce(payment_count, 0) AS payment_count,
    coalesce(late_payment_count, 0) AS late_payment_count,
    mean_payment_delay_days, loan_max_dpd, card_mean_utilization,
    coalesce(bureau_late_months, 0) AS bureau_late_months
FROM application a CROSS JOIN windows
LEFT JOIN payments p ON p.SK_ID_CURR = a.SK_ID_CURR AND p.w = windows.w
LEFT JOIN loans l ON l.SK_ID_CURR = a.SK_ID_CURR AND l.w = windows.w
LEFT JOIN cards c ON c.SK_ID_CURR = a.SK_ID_CURR AND c.w = windows.w
LEFT JOIN credits b ON b.SK_ID_CURR = a.SK_ID_CURR AND b.w = windows.w
