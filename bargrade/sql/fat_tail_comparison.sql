-- Histogram bins beside the normal density at each bin's midpoint and the excess kurtosis.
WITH h AS (SELECT * FROM {return_histogram}),
x AS (SELECT ticker, log_return AS x FROM {clean_series} WHERE isfinite(log_return)),
m AS (SELECT ticker, count(*) AS n, avg(x) AS mu, stddev_samp(x) AS sd FROM x GROUP BY ticker),
k AS (SELECT ticker, kurtosis FROM {excess_kurtosis})
SELECT h.ticker, h.bin, h.count, h.density,
       CASE WHEN m.n > 1 AND m.sd > 0
            THEN exp(-(((h.lo_edge + h.hi_edge) / 2 - m.mu) ^ 2) / (2 * m.sd * m.sd)) / (m.sd * sqrt(2 * pi())) END
         AS normal_density,
       k.kurtosis
FROM h JOIN m USING (ticker) LEFT JOIN k USING (ticker)
