-- Moves of bureau credits between lateness bands from one month to the next, and their share by starting band.
WITH bands AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE,
        max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) ELSE 0 END) AS band
    FROM bureau_balance WHERE MONTHS_BALANCE IS NOT NULL GROUP BY SK_ID_BUREAU, MONTHS_BALANCE
),
moves AS (
    SELECT a.band AS from_band, b.band AS to_band, count(*) AS moves
    FROM bands a JOIN bands b ON b.SK_ID_BUREAU = a.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
    GROUP BY a.band, b.band
)
SELECT from_band, to_band, moves, moves / sum(moves) OVER (PARTITION BY from_band) AS share FROM moves
