-- Validation of the normalised bars, fill and outlier counts of the clean series, and grades.
WITH v AS (
  SELECT ticker, count(*) AS n_rows,
         count_if(coalesce(low > open, false)) + count_if(coalesce(low > close, false))
         + count_if(coalesce(open > high, false)) + count_if(coalesce(close > high, false))
         + count_if(coalesce(volume < 0, false)) + count_if(close IS NULL) + count_if(volume IS NULL)
         + count_if(coalesce(close = 0, false)) AS n_violations
  FROM {normalized_bars} GROUP BY ticker
), s AS (
  SELECT ticker, count(*) AS n_aligned, count_if(any_null) AS n_filled_rows,
         count_if(is_outlier) AS n_outliers, count(log_return) AS n_returns
  FROM {clean_series} GROUP BY ticker
), c AS (
  SELECT v.ticker, v.n_rows, v.n_violations, coalesce(s.n_filled_rows, 0) AS n_filled_rows,
         coalesce(s.n_outliers, 0) AS n_outliers,
         least(1.0, greatest(0.0, CASE WHEN n_rows > 0 THEN greatest(0.0, (n_rows - n_violations) / n_rows) ELSE 1.0 END)) AS validity,
         least(1.0, greatest(0.0, 1 - coalesce(s.n_filled_rows, 0) / greatest(1, coalesce(s.n_aligned, 0)))) AS completeness,
         least(1.0, greatest(0.0, 1 - coalesce(s.n_outliers, 0) / greatest(1, coalesce(s.n_returns, 0)))) AS outlier_score
  FROM v LEFT JOIN s USING (ticker)
), o AS (SELECT *, validity * completeness * outlier_score AS overall FROM c)
SELECT ticker, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_violations AS BIGINT) AS n_violations,
       CAST(n_filled_rows AS BIGINT) AS n_filled_rows, CAST(n_outliers AS BIGINT) AS n_outliers,
       validity, completeness, outlier_score, overall,
       CASE WHEN overall >= 0.99 THEN 'A' WHEN overall >= 0.95 THEN 'B' WHEN overall >= 0.90 THEN 'C' ELSE 'F' END AS grade,
       CASE WHEN overall >= 0.95 THEN 'HEALTHY' WHEN overall >= 0.90 THEN 'WARNING' ELSE 'ALERT - DO NOT USE' END AS status
FROM o
