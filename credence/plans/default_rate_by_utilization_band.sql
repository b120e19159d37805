-- Default rate of applicants by the highest card utilization they reached in any card-month.
WITH cards AS (
    SELECT SK_ID_CURR,
        max(CASE WHEN AMT_CREDIT_LIMIT_ACTUAL > 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END) AS u
    FROM credit_card_balance
    GROUP BY SK_ID_CURR
),
banded AS (
    SELECT a.TARGET,
        CASE WHEN c.u IS NULL THEN 'no usable card limit'
             WHEN c.u < 0.3 THEN 'under 30%'
             WHEN c.u < 0.7 THEN '30% to 70%'
             WHEN c.u <= 1.0 THEN '70% to 100%'
             ELSE 'over the limit' END AS utilization_band
    FROM application a LEFT JOIN cards c ON a.SK_ID_CURR = c.SK_ID_CURR
)
SELECT utilization_band, count(*) AS clients, count(*) FILTER (WHERE TARGET = 1) AS defaults,
    (count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate
FROM banded
GROUP BY utilization_band
