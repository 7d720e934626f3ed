-- Prices carried forward per column on the aligned weekdays; missing volume set to 0.
SELECT ticker, date, open, high, low, close, volume FROM {clean_series}
