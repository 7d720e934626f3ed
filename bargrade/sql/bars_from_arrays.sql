-- One bar per element of uploads whose six arrays have equal lengths, numbered by date, then index.
WITH b AS (
  SELECT * FROM bar_batches
  WHERE len(dates) = len(opens) AND len(dates) = len(highs) AND len(dates) = len(lows)
    AND len(dates) = len(closes) AND len(dates) = len(volumes)
),
e AS (SELECT *, unnest(generate_series(1, len(dates))) AS i FROM b),
r AS (
  SELECT batch_id, ticker, i, CAST(left(dates[i], 10) AS DATE) AS date, opens[i] AS open, highs[i] AS high,
         lows[i] AS low, closes[i] AS close, volumes[i] AS volume
  FROM e
)
SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY date NULLS FIRST, i) AS INT) AS pos,
       ticker, date, open, high, low, close, volume
FROM r
