-- Whether each listed ticker's data may be used on 2024-12-31, scored over the two years before.
WITH q AS (SELECT split_part(ticker, chr(31), 1) AS ticker, overall FROM {period_scorecard}
           WHERE split_part(ticker, chr(31), 2) = '2Y'),
l AS (SELECT ticker, arg_max(is_outlier, date) AS outlier_now FROM {two_year_series} GROUP BY ticker),
b AS (SELECT ticker, max(date) AS last_bar FROM {normalized_bars} WHERE date <= DATE '2024-12-31' GROUP BY ticker),
i AS (
  SELECT upper(trim(ticker)) AS ticker, exchange, delisted_on,
         (SELECT max(CAST(x AS DATE)) FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(x)
          WHERE isodow(x) <= 5 AND NOT EXISTS (SELECT 1 FROM exchange_holidays h
                                               WHERE h.exchange = instruments.exchange AND h.holiday_date = CAST(x AS DATE))) AS expected_bar
  FROM instruments
)
SELECT i.ticker, exchange, last_bar, expected_bar, overall, outlier_now,
       CASE WHEN delisted_on <= DATE '2024-12-31' THEN 'delisted' WHEN overall IS NULL THEN 'no_data'
            WHEN last_bar < expected_bar THEN 'stale' WHEN overall < 0.90 THEN 'bad_quality'
            WHEN outlier_now THEN 'outlier' ELSE 'pass' END AS verdict
FROM i LEFT JOIN b USING (ticker) LEFT JOIN q USING (ticker) LEFT JOIN l USING (ticker)
