-- Default rate per stored value (NULL included) of each encoded category column.
SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY CODE_GENDER
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY FLAG_OWN_CAR
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY FLAG_OWN_REALTY
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY NAME_INCOME_TYPE
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY NAME_EDUCATION_TYPE
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY NAME_FAMILY_STATUS
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY NAME_HOUSING_TYPE
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY OCCUPATION_TYPE
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS value, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults, (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate FROM application GROUP BY ORGANIZATION_TYPE
