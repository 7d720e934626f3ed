-- Futures bars multiplied by the product of new/old price ratios of later valid rolls of the root.
WITH b AS (SELECT * FROM {normalized_bars} WHERE ticker LIKE '%1!'),
r AS (SELECT DISTINCT * FROM contract_rolls),
v AS (SELECT root, roll_date, new_price / old_price AS ratio FROM r
      WHERE coalesce(old_price > 0 AND new_price > 0, false)),
f AS (
  SELECT b.ticker, b.date, coalesce(product(v.ratio), 1.0) AS roll_factor
  FROM b LEFT JOIN v ON v.root = left(b.ticker, length(b.ticker) - 2) AND v.roll_date > b.date
  GROUP BY b.ticker, b.date
)
SELECT b.ticker, b.date, b.open * roll_factor AS open, b.high * roll_factor AS high,
       b.low * roll_factor AS low, b.close * roll_factor AS close, b.volume, roll_factor
FROM b JOIN f USING (ticker, date)
