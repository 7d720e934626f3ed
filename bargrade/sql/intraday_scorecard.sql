-- The daily quality method on each ticker-day of regular-session minute bars: a 390-minute grid
-- from 14:30 UTC, close carried forward within the day, minute log returns, rolling robust
-- outliers (63 rows, at least 20 values, |z| > 3.5) and the product of the three components.
WITH b AS (SELECT ticker, CAST(minute AS DATE) AS date, minute, open, high, low, close
           FROM {intraday_bars} WHERE session = 'regular'),
days AS (
  SELECT ticker, date, count(*) AS n_bars,
         count_if(coalesce(low <= least(open, close) AND greatest(open, close) <= high, false)) AS n_valid
  FROM b GROUP BY ticker, date
),
grid AS (SELECT ticker, date, CAST(date AS TIMESTAMPTZ) + INTERVAL 870 MINUTE + to_minutes(k) AS minute
         FROM days, range(0, 390) r(k)),
al AS (SELECT g.ticker, g.date, g.minute, b.close, b.minute IS NULL AS missing
       FROM grid g LEFT JOIN b ON b.ticker = g.ticker AND b.minute = g.minute),
fl AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker, date ORDER BY minute
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM al),
rt AS (
  SELECT *, CASE WHEN c IS NULL OR p IS NULL THEN NULL WHEN p <> 0 THEN c / p
                 WHEN c > 0 THEN 'inf'::DOUBLE WHEN c < 0 THEN '-inf'::DOUBLE END AS ratio
  FROM (SELECT *, lag(c) OVER (PARTITION BY ticker, date ORDER BY minute) AS p FROM fl)
),
lr AS (SELECT *, CASE WHEN ratio IS NULL THEN NULL WHEN ratio = 0 THEN '-inf'::DOUBLE
                      WHEN ratio = 'inf'::DOUBLE THEN 'inf'::DOUBLE WHEN ratio > 0 THEN ln(ratio) END AS log_return
       FROM rt),
w AS (SELECT *, list_filter(list(log_return) OVER (PARTITION BY ticker, date ORDER BY minute
                ROWS BETWEEN 62 PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) AS win FROM lr),
md AS (SELECT *, list_median(win) AS m FROM w),
mz AS (SELECT *, list_median(list_transform(win, lambda x: abs(x - m))) AS mad FROM md),
sc AS (SELECT *, CASE WHEN len(win) < 20 OR mad IS NULL OR mad = 0 OR isnan(mad) THEN 0.0
                      ELSE (win[len(win)] - m) / (1.4826 * mad) END AS z0 FROM mz),
per_day AS (
  SELECT ticker, date, count_if(missing) AS n_filled,
         count_if(abs(CASE WHEN isnan(z0) THEN 0.0 ELSE z0 END) > 3.5) AS n_outliers,
         count(log_return) AS n_returns
  FROM sc GROUP BY ticker, date
),
s AS (
  SELECT d.ticker, d.date, d.n_bars, p.n_filled, p.n_outliers, d.n_valid / d.n_bars AS validity,
         1 - p.n_filled / 390.0 AS completeness, 1 - p.n_outliers / greatest(p.n_returns, 1) AS outlier_score
  FROM days d JOIN per_day p USING (ticker, date)
)
SELECT ticker, date, CAST(n_bars AS BIGINT) AS n_bars, CAST(n_filled AS BIGINT) AS n_filled,
       CAST(n_outliers AS BIGINT) AS n_outliers, validity, completeness, outlier_score,
       validity * completeness * outlier_score AS overall,
       CASE WHEN validity * completeness * outlier_score >= 0.99 THEN 'A'
            WHEN validity * completeness * outlier_score >= 0.95 THEN 'B'
            WHEN validity * completeness * outlier_score >= 0.90 THEN 'C' ELSE 'F' END AS grade
FROM s
