-- Month spacing of consecutive distinct period ends per (ticker, field).
WITH p AS (SELECT DISTINCT ticker, field, period_end FROM fundamental_revisions),
g AS (SELECT ticker, field, period_end,
             12 * (year(period_end) - year(lag(period_end) OVER w))
             + (month(period_end) - month(lag(period_end) OVER w)) AS gap
      FROM p WINDOW w AS (PARTITION BY ticker, field ORDER BY period_end))
SELECT ticker, field, CAST(count(*) AS BIGINT) AS n_periods,
       CAST(count_if(gap < 3) AS BIGINT) AS n_early, CAST(count_if(gap = 3) AS BIGINT) AS n_on_time,
       CAST(count_if(gap > 3) AS BIGINT) AS n_late, CAST(max(gap) AS INTEGER) AS max_gap_months
FROM g GROUP BY ticker, field
