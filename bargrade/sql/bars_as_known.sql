-- Normalised bars from the rows received by the end of 2024-06-30 UTC, with received_at.
SELECT ticker, date, open, high, low, close, volume, received_at FROM {normalized_bars_known}
