-- Whole-series median and unscaled MAD of each ticker's non-null log returns.
WITH x AS (SELECT ticker, log_return AS x FROM {clean_series}),
t AS (SELECT DISTINCT ticker FROM x),
m AS (SELECT ticker, count(*) AS n, median(x) AS med FROM x WHERE x IS NOT NULL GROUP BY ticker),
d AS (SELECT x.ticker, median(abs(x.x - m.med)) AS mad FROM x JOIN m USING (ticker)
      WHERE x.x IS NOT NULL GROUP BY x.ticker)
SELECT t.ticker, CAST(coalesce(m.n, 0) AS BIGINT) AS n, coalesce(m.med, 0.0) AS median_return,
       coalesce(d.mad, 0.0) AS mad
FROM t LEFT JOIN m USING (ticker) LEFT JOIN d USING (ticker)
