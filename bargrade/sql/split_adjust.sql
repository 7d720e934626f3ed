-- Prices divided, volume multiplied, by the product of ratios of later valid splits.
WITH s AS (
  SELECT DISTINCT upper(trim(ticker)) AS ticker, ex_date, ratio FROM split_events
  WHERE ratio IS NOT NULL AND NOT isnan(ratio) AND ratio > 0
), b AS (SELECT * FROM {normalized_bars}), f AS (
  SELECT b.ticker, b.date, coalesce(product(s.ratio), 1.0) AS split_factor
  FROM b LEFT JOIN s ON s.ticker = b.ticker AND s.ex_date > b.date
  GROUP BY b.ticker, b.date
)
SELECT b.ticker, b.date, b.open / split_factor AS open, b.high / split_factor AS high,
       b.low / split_factor AS low, b.close / split_factor AS close, b.volume * split_factor AS volume,
       split_factor
FROM b JOIN f USING (ticker, date)
