-- Per table: all rows, distinct rows and rows that exactly repeat another.
SELECT 'application' AS table_name, (SELECT count(*) FROM application) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM application)) AS distinct_rows, (SELECT count(*) FROM application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application)) AS repeated_rows
UNION ALL
SELECT 'bureau' AS table_name, (SELECT count(*) FROM bureau) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS distinct_rows, (SELECT count(*) FROM bureau) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS repeated_rows
UNION ALL
SELECT 'bureau_balance' AS table_name, (SELECT count(*) FROM bureau_balance) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS distinct_rows, (SELECT count(*) FROM bureau_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS repeated_rows
UNION ALL
SELECT 'previous_application' AS table_name, (SELECT count(*) FROM previous_application) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS distinct_rows, (SELECT count(*) FROM previous_application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS repeated_rows
UNION ALL
SELECT 'installments_payments' AS table_name, (SELECT count(*) FROM installments_payments) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS distinct_rows, (SELECT count(*) FROM installments_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS repeated_rows
UNION ALL
SELECT 'pos_cash_balance' AS table_name, (SELECT count(*) FROM pos_cash_balance) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS distinct_rows, (SELECT count(*) FROM pos_cash_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS repeated_rows
UNION ALL
SELECT 'credit_card_balance' AS table_name, (SELECT count(*) FROM credit_card_balance) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS distinct_rows, (SELECT count(*) FROM credit_card_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS repeated_rows
