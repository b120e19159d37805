-- Every bureau row with its credit's monthly rollup; NULLs for credits without months.
WITH bb AS (
    SELECT
        SK_ID_BUREAU,
        count(MONTHS_BALANCE) AS bb_months_count,
        count(*) FILTER (WHERE STATUS IN ('1', '2', '3', '4', '5')) AS bb_dpd_count,
        count(*) FILTER (WHERE STATUS IN ('3', '4', '5')) AS bb_severe_dpd_count,
        max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) END) AS bb_max_dpd_status
    FROM bureau_balance
    GROUP BY SK_ID_BUREAU
)
SELECT b.*, bb.bb_months_count, bb.bb_dpd_count, bb.bb_severe_dpd_count, bb.bb_max_dpd_status
FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
