-- Whole-series robust z per row from the ticker's median and scaled MAD.
WITH c AS (SELECT ticker, date, log_return FROM {clean_series}),
m AS (SELECT ticker, median(log_return) AS med FROM c WHERE log_return IS NOT NULL GROUP BY ticker),
d AS (SELECT c.ticker, median(abs(c.log_return - m.med)) AS mad FROM c JOIN m USING (ticker)
      WHERE c.log_return IS NOT NULL GROUP BY c.ticker),
j AS (SELECT c.*, m.med, coalesce(d.mad, 0.0) AS mad FROM c LEFT JOIN m USING (ticker) LEFT JOIN d USING (ticker))
SELECT ticker, date, log_return,
       CASE WHEN mad = 0 OR isnan(mad) THEN 0.0
            WHEN log_return IS NULL OR isnan((log_return - med) / (1.4826 * mad)) THEN NULL
            ELSE (log_return - med) / (1.4826 * mad) END AS z
FROM j
