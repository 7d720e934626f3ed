-- Written as CSV and read back, the clean bars are unchanged.
SELECT * FROM {clean_bars}
