-- Every weekday of each ticker's adjusted span, with the bar's values when present.
SELECT ticker, date, open, high, low, close, volume, present FROM (
  WITH adj AS (SELECT * FROM {adjusted_bars}),
  span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM adj GROUP BY ticker),
  days AS (SELECT span.ticker, CAST(x AS DATE) AS date
           FROM span, LATERAL (SELECT * FROM range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)) r
           WHERE isodow(x) <= 5)
  SELECT days.ticker, days.date, adj.open, adj.high, adj.low, adj.close, adj.volume,
         adj.date IS NOT NULL AS present
  FROM days LEFT JOIN adj USING (ticker, date)
)
