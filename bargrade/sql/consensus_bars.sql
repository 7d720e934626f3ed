-- Per field the first value in order of trust, or the median where any vendor departs from it.
WITH cells AS (
  UNPIVOT (SELECT feed, ticker, date, open, high, low, close, volume FROM {feeds})
  ON open, high, low, close, volume INTO NAME field VALUE v
), first_value AS (
  SELECT ticker, date, field, arg_min(v, feed) AS t FROM cells GROUP BY ALL
), f AS (
  SELECT ticker, date, field, any_value(t) AS t, median(v) AS m,
         bool_or(CASE WHEN t = 0 THEN v <> 0 ELSE abs(v - t) / abs(t) > CASE field WHEN 'volume' THEN 0.05 ELSE 0.005 END + 1e-9 END) AS flagged
  FROM cells JOIN first_value USING (ticker, date, field) GROUP BY ALL
), c AS (SELECT *, CASE WHEN flagged THEN m ELSE t END AS chosen FROM f),
k AS (SELECT ticker, date, CAST(count(*) AS INT) AS n_sources FROM {feeds} GROUP BY ALL)
SELECT k.ticker, k.date,
       max(chosen) FILTER (field = 'open') AS open, max(chosen) FILTER (field = 'high') AS high,
       max(chosen) FILTER (field = 'low') AS low, max(chosen) FILTER (field = 'close') AS close,
       max(chosen) FILTER (field = 'volume') AS volume, n_sources,
       list_filter(['open', 'high', 'low', 'close', 'volume'],
                   lambda x: list_contains(coalesce(list(field) FILTER (flagged), []), x)) AS flagged_fields
FROM k LEFT JOIN c ON c.ticker = k.ticker AND c.date = k.date GROUP BY k.ticker, k.date, n_sources
