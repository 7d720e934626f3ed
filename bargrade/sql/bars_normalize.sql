-- Latest-received row per (ticker, date), NaN read as NULL.
SELECT ticker, date, open, high, low, close, volume FROM {normalized_bars}
