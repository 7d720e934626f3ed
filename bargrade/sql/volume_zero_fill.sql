-- Aligned volume with missing values set to 0, and whether it was missing.
SELECT ticker, date, coalesce(o_volume, 0.0) AS volume, o_volume IS NULL AS was_null FROM {clean_series}
