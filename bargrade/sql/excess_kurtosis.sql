-- Bias-corrected excess kurtosis of finite log returns, from the central moments.
WITH x AS (SELECT ticker, CASE WHEN isfinite(log_return) THEN log_return END AS x FROM {clean_series}),
mu AS (SELECT ticker, count(x) AS n, avg(x) AS mu FROM x GROUP BY ticker),
mo AS (
  SELECT x.ticker, mu.n, sum(power(x.x - mu.mu, 2)) / mu.n AS m2, sum(power(x.x - mu.mu, 4)) / mu.n AS m4
  FROM x JOIN mu USING (ticker) GROUP BY x.ticker, mu.n
)
SELECT ticker, CAST(n AS BIGINT) AS n,
       CASE WHEN n > 3 AND m2 > 0
            THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM mo
