-- Per loan type and month on book: loans still observed and not yet late, those first late, share ever late.
WITH loans AS (
    SELECT SK_ID_PREV, min(MONTHS_BALANCE) AS first, max(MONTHS_BALANCE) AS last,
        min(MONTHS_BALANCE) FILTER (WHERE SK_DPD > 30) AS late
    FROM pos_cash_balance WHERE MONTHS_BALANCE IS NOT NULL GROUP BY SK_ID_PREV
),
typed AS (
    SELECT p.NAME_CONTRACT_TYPE, coalesce(l.late, l.last) - l.first AS ended, l.late IS NOT NULL AS is_late
    FROM loans l LEFT JOIN previous_application p ON p.SK_ID_PREV = l.SK_ID_PREV
),
months AS (
    SELECT NAME_CONTRACT_TYPE, CAST(unnest(range(max(ended) + 1)) AS INTEGER) AS month_on_book
    FROM typed GROUP BY NAME_CONTRACT_TYPE
),
counted AS (
    SELECT m.NAME_CONTRACT_TYPE, m.month_on_book, count(*) AS at_risk,
        count(*) FILTER (WHERE t.is_late AND t.ended = m.month_on_book) AS first_late
    FROM months m JOIN typed t
        ON t.NAME_CONTRACT_TYPE IS NOT DISTINCT FROM m.NAME_CONTRACT_TYPE AND t.ended >= m.month_on_book
    GROUP BY m.NAME_CONTRACT_TYPE, m.month_on_book
)
SELECT c.NAME_CONTRACT_TYPE, c.month_on_book, c.at_risk, c.first_late,
    1 - (SELECT product(1 - b.first_late / b.at_risk) FROM counted b
         WHERE b.NAME_CONTRACT_TYPE IS NOT DISTINCT FROM c.NAME_CONTRACT_TYPE
             AND b.month_on_book <= c.month_on_book) AS late_share
FROM counted c
