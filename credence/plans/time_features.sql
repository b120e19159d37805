-- Age and years employed from day offsets, and the not-employed flag.
SELECT
    SK_ID_CURR,
    abs(DAYS_BIRTH / 365) AS age_years,
    abs(DAYS_EMPLOYED / 365) AS employment_years,
    CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS is_unemployed
FROM application
