-- Trailing 63-row robust z-score of each log return, and the flag.
SELECT ticker, date, log_return, modified_z, is_outlier FROM {clean_series}
