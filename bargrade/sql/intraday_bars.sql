-- One-minute bars of distinct trade prints per ticker, with the session of the minute (UTC).
WITH d AS (SELECT DISTINCT ON (seq) * FROM quote_ticks),
-- Some NaN encodings escape DuckDB's isnan; a NaN is the value that is neither finite nor infinite.
p AS (SELECT * FROM d WHERE (isfinite(last) OR isinf(last)) AND size > 0
                        AND coalesce(condition, '') <> 'cancel'),
m AS (
  SELECT ticker, date_trunc('minute', event_time) AS minute, arg_min(last, (event_time, seq)) AS open,
         max(last) AS high, min(last) AS low, arg_max(last, (event_time, seq)) AS close,
         sum(size) AS volume, count(*) AS n_prints
  FROM p GROUP BY ticker, date_trunc('minute', event_time)
)
SELECT ticker, minute,
       CASE WHEN hour(minute) * 60 + minute(minute) >= 540 AND hour(minute) * 60 + minute(minute) < 870 THEN 'pre'
            WHEN hour(minute) * 60 + minute(minute) >= 870 AND hour(minute) * 60 + minute(minute) < 1260 THEN 'regular'
            WHEN hour(minute) * 60 + minute(minute) >= 1260 OR hour(minute) * 60 + minute(minute) < 60 THEN 'post'
            ELSE 'closed' END AS session,
       open, high, low, close, volume, CAST(n_prints AS BIGINT) AS n_prints
FROM m
