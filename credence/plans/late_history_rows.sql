-- Per history table: all rows and rows dated after the application.
SELECT 'bureau' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE DAYS_CREDIT_UPDATE > 0) AS late_rows FROM bureau
UNION ALL
SELECT 'previous_application' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE DAYS_DECISION > 0) AS late_rows FROM previous_application
UNION ALL
SELECT 'installments_payments' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > 0 OR DAYS_INSTALMENT > 0) AS late_rows FROM installments_payments
UNION ALL
SELECT 'pos_cash_balance' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE MONTHS_BALANCE > 0) AS late_rows FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE MONTHS_BALANCE > 0) AS late_rows FROM credit_card_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE MONTHS_BALANCE > 0) AS late_rows FROM bureau_balance
