-- Consecutive bar dates at least 5 days apart; weekdays inclusive minus 2, floored at 0.
WITH d AS (
  SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM (SELECT DISTINCT ticker, date FROM {normalized_bars})
)
SELECT ticker, prev AS gap_start, date AS gap_end, CAST(date - prev AS INTEGER) AS calendar_days,
       CAST(greatest(0, (SELECT count(*) FROM range(prev, date + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
                         WHERE isodow(x) <= 5) - 2) AS INTEGER) AS business_days
FROM d WHERE prev IS NOT NULL AND date - prev >= 5
