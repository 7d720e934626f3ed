-- Clean prices in US dollars at the latest rate known on each day.
WITH r AS (SELECT from_ccy AS currency, rate_date, rate FROM {fx_cross_rates} WHERE to_ccy = 'USD'),
c AS (SELECT s.*, i.currency FROM {clean_series} s LEFT JOIN instruments i ON upper(trim(i.ticker)) = s.ticker),
x AS (
  SELECT c.ticker, c.date, c.currency, CASE WHEN c.currency = 'USD' THEN 1.0::DOUBLE ELSE r.rate END AS fx_rate,
         CASE WHEN c.currency = 'USD' THEN c.date ELSE r.rate_date END AS fx_date, open, high, low, close, volume
  FROM c ASOF LEFT JOIN r ON r.currency = c.currency AND r.rate_date <= c.date
), p AS (SELECT * REPLACE (open * fx_rate AS open, high * fx_rate AS high, low * fx_rate AS low, close * fx_rate AS close) FROM x),
l AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM p)
SELECT * EXCLUDE (prev),
       CASE WHEN prev = 0 THEN CASE WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE END
            WHEN close = 0 THEN '-inf'::DOUBLE WHEN close / prev > 0 THEN ln(close / prev) END AS log_return
FROM l
