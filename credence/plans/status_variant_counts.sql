-- Stored status spellings with row counts and whether an exact-match rollup counts them.
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, CREDIT_ACTIVE AS value, count(*) AS row_count, coalesce(CREDIT_ACTIVE IN ('Active', 'Closed', 'Bad debt'), false) AS matched FROM bureau GROUP BY CREDIT_ACTIVE
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, STATUS AS value, count(*) AS row_count, coalesce(STATUS IN ('1', '2', '3', '4', '5'), false) AS matched FROM bureau_balance GROUP BY STATUS
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, count(*) AS row_count, coalesce(NAME_CONTRACT_STATUS IN ('Approved', 'Refused', 'Canceled'), false) AS matched FROM previous_application GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, count(*) AS row_count, coalesce(NAME_CONTRACT_STATUS IN ('Active', 'Completed'), false) AS matched FROM pos_cash_balance GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, count(*) AS row_count, coalesce(NAME_CONTRACT_STATUS IN ('Active'), false) AS matched FROM credit_card_balance GROUP BY NAME_CONTRACT_STATUS
