-- Normalised bars with their position by date within the ticker.
SELECT ticker, date, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS BIGINT) AS pos,
       open, high, low, close, volume
FROM {normalized_bars}
