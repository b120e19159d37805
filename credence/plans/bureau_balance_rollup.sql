-- Per bureau credit: monthly records, late months, severely late months and the worst lateness band.
SELECT
    SK_ID_BUREAU,
    count(MONTHS_BALANCE) AS bb_months_count,
    count(*) FILTER (WHERE STATUS IN ('1', '2', '3', '4', '5')) AS bb_dpd_count,
    count(*) FILTER (WHERE STATUS IN ('3', '4', '5')) AS bb_severe_dpd_count,
    max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) END) AS bb_max_dpd_status
FROM bureau_balance
GROUP BY SK_ID_BUREAU
