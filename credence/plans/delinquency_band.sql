-- Each bureau month with its lateness band 1-5, NULL when the month is not late.
SELECT
    SK_ID_BUREAU, MONTHS_BALANCE, STATUS,
    CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) END AS dpd_band
FROM bureau_balance
