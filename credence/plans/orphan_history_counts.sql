-- Per history table: all rows, rows with a NULL key and rows whose key has no parent.
SELECT 'bureau' AS table_name, count(*) AS total_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM application a WHERE a.SK_ID_CURR = h.SK_ID_CURR)) AS unknown_key_rows
FROM bureau h
UNION ALL
SELECT 'previous_application' AS table_name, count(*) AS total_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM application a WHERE a.SK_ID_CURR = h.SK_ID_CURR)) AS unknown_key_rows
FROM previous_application h
UNION ALL
SELECT 'installments_payments' AS table_name, count(*) AS total_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM application a WHERE a.SK_ID_CURR = h.SK_ID_CURR)) AS unknown_key_rows
FROM installments_payments h
UNION ALL
SELECT 'pos_cash_balance' AS table_name, count(*) AS total_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM application a WHERE a.SK_ID_CURR = h.SK_ID_CURR)) AS unknown_key_rows
FROM pos_cash_balance h
UNION ALL
SELECT 'credit_card_balance' AS table_name, count(*) AS total_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE h.SK_ID_CURR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM application a WHERE a.SK_ID_CURR = h.SK_ID_CURR)) AS unknown_key_rows
FROM credit_card_balance h
UNION ALL
SELECT 'bureau_balance' AS table_name, count(*) AS total_rows,
    count(*) FILTER (WHERE h.SK_ID_BUREAU IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE h.SK_ID_BUREAU IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bureau b WHERE b.SK_ID_BUREAU = h.SK_ID_BUREAU)) AS unknown_key_rows
FROM bureau_balance h
