-- Each payment record with its delay in days and its unpaid amount.
SELECT
    SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
    DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS payment_delay_days,
    AMT_INSTALMENT - AMT_PAYMENT AS payment_shortfall
FROM installments_payments
