-- Rows and contract column counts of the seven catalog tables.
SELECT 'application' AS table_name, count(*) AS row_count, 35 AS column_count FROM application
UNION ALL SELECT 'bureau', count(*), 17 FROM bureau
UNION ALL SELECT 'bureau_balance', count(*), 3 FROM bureau_balance
UNION ALL SELECT 'previous_application', count(*), 19 FROM previous_application
UNION ALL SELECT 'installments_payments', count(*), 8 FROM installments_payments
UNION ALL SELECT 'pos_cash_balance', count(*), 8 FROM pos_cash_balance
UNION ALL SELECT 'credit_card_balance', count(*), 16 FROM credit_card_balance
