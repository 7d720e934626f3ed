-- Keys delivered more than once, with distinct value tuples (NULLs equal).
WITH r AS (
  SELECT upper(trim(symbol)) AS ticker, CAST(bar_time AS DATE) AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, received_at
  FROM daily_bars
)
SELECT ticker, date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (open, high, low, close, volume)) AS BIGINT) AS n_versions,
       count(DISTINCT (open, high, low, close, volume)) > 1 AS restated,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM r GROUP BY ticker, date HAVING count(*) > 1
