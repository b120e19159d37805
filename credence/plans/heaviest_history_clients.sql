-- Per client-keyed history table: the ten clients with most rows and their share of all rows.
SELECT * FROM (
    WITH c AS (SELECT SK_ID_CURR, count(*) AS row_count FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
    r AS (SELECT SK_ID_CURR, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, SK_ID_CURR ASC) AS INTEGER) AS rank FROM c)
    SELECT 'bureau' AS table_name, rank, SK_ID_CURR, row_count, row_count / (SELECT count(*) FROM bureau) AS share FROM r WHERE rank <= 10
)
UNION ALL
SELECT * FROM (
    WITH c AS (SELECT SK_ID_CURR, count(*) AS row_count FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
    r AS (SELECT SK_ID_CURR, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, SK_ID_CURR ASC) AS INTEGER) AS rank FROM c)
    SELECT 'previous_application' AS table_name, rank, SK_ID_CURR, row_count, row_count / (SELECT count(*) FROM previous_application) AS share FROM r WHERE rank <= 10
)
UNION ALL
SELECT * FROM (
    WITH c AS (SELECT SK_ID_CURR, count(*) AS row_count FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
    r AS (SELECT SK_ID_CURR, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, SK_ID_CURR ASC) AS INTEGER) AS rank FROM c)
    SELECT 'installments_payments' AS table_name, rank, SK_ID_CURR, row_count, row_count / (SELECT count(*) FROM installments_payments) AS share FROM r WHERE rank <= 10
)
UNION ALL
SELECT * FROM (
    WITH c AS (SELECT SK_ID_CURR, count(*) AS row_count FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
    r AS (SELECT SK_ID_CURR, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, SK_ID_CURR ASC) AS INTEGER) AS rank FROM c)
    SELECT 'pos_cash_balance' AS table_name, rank, SK_ID_CURR, row_count, row_count / (SELECT count(*) FROM pos_cash_balance) AS share FROM r WHERE rank <= 10
)
UNION ALL
SELECT * FROM (
    WITH c AS (SELECT SK_ID_CURR, count(*) AS row_count FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
    r AS (SELECT SK_ID_CURR, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, SK_ID_CURR ASC) AS INTEGER) AS rank FROM c)
    SELECT 'credit_card_balance' AS table_name, rank, SK_ID_CURR, row_count, row_count / (SELECT count(*) FROM credit_card_balance) AS share FROM r WHERE rank <= 10
)
