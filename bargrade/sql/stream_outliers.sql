-- Rolling robust z of mid-quote log returns per ticker over on-time usable ticks in (event_time, seq)
-- order; a tick is late when its event time is more than five minutes before the latest event time
-- of all ticks with a smaller seq.
WITH d AS (SELECT DISTINCT ON (seq) * FROM quote_ticks),
l AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM d),
u AS (SELECT seq, ticker, event_time, (bid + ask) / 2 AS mid FROM l
      WHERE NOT coalesce(event_time < prior_max - INTERVAL 5 MINUTE, false)
        AND bid IS NOT NULL AND ask IS NOT NULL AND bid <= ask),
r AS (SELECT *, ln(mid / lag(mid) OVER (PARTITION BY ticker ORDER BY event_time, seq)) AS ret FROM u),
w AS (SELECT *, list_filter(list(ret) OVER (PARTITION BY ticker ORDER BY event_time, seq
                ROWS BETWEEN 62 PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) AS win FROM r),
md AS (SELECT *, list_median(win) AS m FROM w),
mz AS (SELECT *, list_median(list_transform(win, lambda x: abs(x - m))) AS mad FROM md),
sc AS (SELECT *, CASE WHEN len(win) < 20 OR mad IS NULL OR mad = 0 OR isnan(mad) THEN 0.0
                      ELSE (win[len(win)] - m) / (1.4826 * mad) END AS z0 FROM mz)
SELECT seq, ticker, event_time, mid, ret, CASE WHEN isnan(z0) THEN 0.0 ELSE z0 END AS modified_z,
       abs(CASE WHEN isnan(z0) THEN 0.0 ELSE z0 END) > 3.5 AS is_outlier
FROM sc
