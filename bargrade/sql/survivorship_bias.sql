-- Average yearly equity returns with and without the tickers that were delisted later.
WITH y AS (SELECT ticker, CAST(year(date) AS INT) AS year, arg_max_null(close, date) AS close FROM {clean_series} GROUP BY ALL),
r AS (
  SELECT y.year, i.delisted_on IS NULL AS survives, y.close / p.close - 1 AS ret
  FROM y JOIN y p ON p.ticker = y.ticker AND p.year = y.year - 1
  JOIN instruments i ON upper(trim(i.ticker)) = y.ticker AND i.asset_class = 'equity'
  WHERE p.close > 0 AND y.close IS NOT NULL
)
SELECT year, count(*) AS n_all, count(*) FILTER (survives) AS n_survivors, avg(ret) AS mean_return_all,
       avg(ret) FILTER (survives) AS mean_return_survivors, avg(ret) FILTER (survives) - avg(ret) AS bias
FROM r GROUP BY year
