-- The ten category columns as vocabulary indices fitted on the same rows; NULL and unseen get k.
WITH vocab AS (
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
),
sizes AS (
    SELECT column_name, count(*) AS k FROM vocab GROUP BY column_name
)
SELECT
    a.SK_ID_CURR,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'CODE_GENDER' AND v.value = a.CODE_GENDER), (SELECT s.k FROM sizes s WHERE s.column_name = 'CODE_GENDER'), 0) AS DOUBLE) AS code_gender_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'FLAG_OWN_CAR' AND v.value = a.FLAG_OWN_CAR), (SELECT s.k FROM sizes s WHERE s.column_name = 'FLAG_OWN_CAR'), 0) AS DOUBLE) AS flag_own_car_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'FLAG_OWN_REALTY' AND v.value = a.FLAG_OWN_REALTY), (SELECT s.k FROM sizes s WHERE s.column_name = 'FLAG_OWN_REALTY'), 0) AS DOUBLE) AS flag_own_realty_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_CONTRACT_TYPE' AND v.value = a.NAME_CONTRACT_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_CONTRACT_TYPE'), 0) AS DOUBLE) AS name_contract_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_INCOME_TYPE' AND v.value = a.NAME_INCOME_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_INCOME_TYPE'), 0) AS DOUBLE) AS name_income_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_EDUCATION_TYPE' AND v.value = a.NAME_EDUCATION_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_EDUCATION_TYPE'), 0) AS DOUBLE) AS name_education_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_FAMILY_STATUS' AND v.value = a.NAME_FAMILY_STATUS), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_FAMILY_STATUS'), 0) AS DOUBLE) AS name_family_status_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'NAME_HOUSING_TYPE' AND v.value = a.NAME_HOUSING_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'NAME_HOUSING_TYPE'), 0) AS DOUBLE) AS name_housing_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'OCCUPATION_TYPE' AND v.value = a.OCCUPATION_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'OCCUPATION_TYPE'), 0) AS DOUBLE) AS occupation_type_index,
    CAST(coalesce((SELECT v.value_index FROM vocab v WHERE v.column_name = 'ORGANIZATION_TYPE' AND v.value = a.ORGANIZATION_TYPE), (SELECT s.k FROM sizes s WHERE s.column_name = 'ORGANIZATION_TYPE'), 0) AS DOUBLE) AS organization_type_index
FROM application a
