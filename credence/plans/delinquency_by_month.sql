-- Per month offset: credit-months, late and severely late months and the late share.
SELECT
    MONTHS_BALANCE,
    count(*) AS credit_months,
    count(*) FILTER (WHERE STATUS IN ('1', '2', '3', '4', '5')) AS late_months,
    count(*) FILTER (WHERE STATUS IN ('3', '4', '5')) AS severe_months,
    (count(*) FILTER (WHERE STATUS IN ('1', '2', '3', '4', '5'))) / count(*) AS late_share
FROM bureau_balance
WHERE MONTHS_BALANCE IS NOT NULL
GROUP BY MONTHS_BALANCE
