-- Aligned cells that were missing or changed by the fill, with old and new values.
SELECT ticker, date, column_name, original_value, new_value FROM {fill_audit}
