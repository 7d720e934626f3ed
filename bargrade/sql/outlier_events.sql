-- Rolling outliers of all tickers ranked by |z| descending, then ticker and date.
SELECT CAST(row_number() OVER (ORDER BY abs(modified_z) DESC, ticker, date) AS BIGINT) AS rank,
       ticker, date, log_return, modified_z, abs(modified_z) > 5 AS severe
FROM {clean_series} WHERE is_outlier
