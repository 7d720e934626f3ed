-- Each distinct tick routed late, alert (invalid before outlier) or clean.
WITH d AS (SELECT DISTINCT ON (seq) * FROM quote_ticks),
l AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM d),
j AS (
  SELECT l.seq, l.ticker, l.event_time, coalesce(l.event_time < l.prior_max - INTERVAL 5 MINUTE, false) AS late,
         v.valid, coalesce(o.is_outlier, false) AS outlier
  FROM l JOIN {stream_validate} v ON v.seq = l.seq LEFT JOIN {stream_outliers} o ON o.seq = l.seq
)
SELECT seq, ticker, event_time,
       CASE WHEN late THEN 'late' WHEN NOT valid OR outlier THEN 'alert' ELSE 'clean' END AS route,
       CASE WHEN late THEN 'late' WHEN NOT valid THEN 'invalid' WHEN outlier THEN 'outlier' END AS reason
FROM j
