-- Written as CSV and read back, the fill audit is unchanged.
SELECT ticker, date, column_name, original_value, new_value FROM {fill_audit}
