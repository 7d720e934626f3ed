-- Distinct ticks (one per seq) with their position by seq within the ticker.
WITH d AS (SELECT DISTINCT ON (seq) * FROM quote_ticks)
SELECT seq, CAST(row_number() OVER (PARTITION BY ticker ORDER BY seq) AS BIGINT) AS pos, ticker, event_time,
       bid, ask, last, size, venue, condition
FROM d
