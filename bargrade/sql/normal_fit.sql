-- Normal density from the mean and sample deviation of finite log returns at 200 even points.
WITH x AS (SELECT ticker, log_return AS x FROM {clean_series} WHERE isfinite(log_return)),
m AS (SELECT ticker, count(*) AS n, avg(x) AS mu, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi
      FROM x GROUP BY ticker),
g AS (SELECT m.*, k, lo + k * (hi - lo) / 199 AS xk FROM m, range(0, 200) r(k) WHERE n > 1 AND sd > 0)
SELECT ticker, CAST(k AS INT) AS k, xk AS x,
       exp(-((xk - mu) ^ 2) / (2 * sd * sd)) / (sd * sqrt(2 * pi())) AS density
FROM g
