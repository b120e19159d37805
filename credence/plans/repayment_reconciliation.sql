-- Per earlier contract: instalments, those open and late, and amounts due, paid and open.
WITH instalments AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER,
        coalesce(max(AMT_INSTALMENT), 0) AS due,
        coalesce(sum(AMT_PAYMENT), 0) AS paid,
        coalesce(max(DAYS_ENTRY_PAYMENT) > min(DAYS_INSTALMENT), false) AS late
    FROM (SELECT DISTINCT * FROM installments_payments)
    GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER
),
opened AS (SELECT *, greatest(round(due - paid, 2), 0) AS open FROM instalments)
SELECT o.SK_ID_PREV, any_value(p.SK_ID_CURR) AS SK_ID_CURR,
    count(*) AS instalment_count,
    count(*) FILTER (WHERE open > 0) AS open_count,
    count(*) FILTER (WHERE late) AS late_count,
    sum(due) AS amount_due, sum(paid) AS amount_paid, sum(open) AS amount_open
FROM opened o LEFT JOIN previous_application p ON p.SK_ID_PREV = o.SK_ID_PREV
GROUP BY o.SK_ID_PREV
