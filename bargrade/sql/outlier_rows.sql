-- Rows of the clean series flagged as rolling outliers.
SELECT ticker, date, log_return, modified_z FROM {clean_series} WHERE is_outlier
