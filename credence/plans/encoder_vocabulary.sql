-- Vocabulary of the ten category columns: value counts and indices by descending count, ties by value.
WITH cells AS (
    SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value FROM application
    UNION ALL SELECT 'FLAG_OWN_CAR', FLAG_OWN_CAR FROM application
    UNION ALL SELECT 'FLAG_OWN_REALTY', FLAG_OWN_REALTY FROM application
    UNION ALL SELECT 'NAME_CONTRACT_TYPE', NAME_CONTRACT_TYPE FROM application
    UNION ALL SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM application
    UNION ALL SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM application
    UNION ALL SELECT 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM application
    UNION ALL SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM application
    UNION ALL SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM application
    UNION ALL SELECT 'ORGANIZATION_TYPE', ORGANIZATION_TYPE FROM application
),
counts AS (
    SELECT column_name, value, count(*) AS value_count FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT
    column_name, value, value_count,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value ASC) - 1 AS INTEGER) AS value_index
FROM counts
