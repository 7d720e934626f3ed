-- Normalised bars of the two years ending 2024-12-31.
SELECT ticker, date, open, high, low, close, volume, '2y' AS period
FROM {normalized_bars}
WHERE date > CAST(DATE '2024-12-31' - INTERVAL 24 MONTH AS DATE) AND date <= DATE '2024-12-31'
