-- Descriptive statistics of the finite values of five clean-series measures.
WITH c AS (SELECT * FROM {clean_series}),
l AS (
  SELECT ticker, 'close' AS measure, close AS v FROM c
  UNION ALL SELECT ticker, 'simple_return', simple_return FROM c
  UNION ALL SELECT ticker, 'log_return', log_return FROM c
  UNION ALL SELECT ticker, 'realized_vol_20d', realized_vol_20d FROM c
  UNION ALL SELECT ticker, 'realized_vol_60d', realized_vol_60d FROM c
)
SELECT ticker, measure, CAST(count(*) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l WHERE isfinite(v) GROUP BY ticker, measure
