-- 40 equal bins of finite log returns per ticker; a value goes to the last bin whose lower edge
-- it reaches, so the last bin holds the maximum.
WITH x AS (SELECT ticker, log_return AS x FROM {clean_series} WHERE isfinite(log_return)),
e AS (
  SELECT ticker, count(*) AS n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM x GROUP BY ticker
),
w AS (SELECT ticker, n, lo, (hi - lo) / 40 AS w FROM e),
b AS (
  SELECT x.ticker, 1 + len(list_filter(range(1, 40), lambda j: w.lo + j * w.w <= x.x)) AS bin
  FROM x JOIN w USING (ticker)
),
c AS (SELECT ticker, bin, count(*) AS cnt FROM b GROUP BY ticker, bin),
g AS (SELECT w.*, CAST(i AS INT) AS bin FROM w, range(1, 41) r(i))
SELECT g.ticker, g.bin, g.lo + (g.bin - 1) * g.w AS lo_edge, g.lo + g.bin * g.w AS hi_edge,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count, coalesce(c.cnt, 0) / (g.n * g.w) AS density
FROM g LEFT JOIN c USING (ticker, bin)
