-- Direct rates both ways from usable quotes, else two legs through USD, then EUR, then the
-- alphabetically first common currency.
WITH g AS (SELECT rate_date, base_ccy, quote_ccy, count(*) AS n, count(rate) AS nn, min(rate) AS lo, max(rate) AS hi
           FROM fx_rates GROUP BY rate_date, base_ccy, quote_ccy),
u AS (SELECT rate_date, base_ccy, quote_ccy, lo AS rate FROM g WHERE n = nn AND lo = hi AND lo > 0 AND isfinite(lo)),
e AS (SELECT rate_date, base_ccy AS a, quote_ccy AS b, rate, 0 AS inv FROM u
      UNION ALL SELECT rate_date, quote_ccy, base_ccy, 1 / rate, 1 FROM u),
-- A quote in the asked direction wins over the inverse of the opposite quote.
d AS (SELECT rate_date, a, b, arg_min(rate, inv) AS rate FROM e WHERE a <> b GROUP BY rate_date, a, b),
x AS (SELECT d1.rate_date, d1.a AS from_ccy, d2.b AS to_ccy, d1.b AS via, d1.rate * d2.rate AS rate
      FROM d d1 JOIN d d2 ON d1.rate_date = d2.rate_date AND d1.b = d2.a WHERE d1.a <> d2.b),
best AS (
  SELECT rate_date, from_ccy, to_ccy,
         arg_min(struct_pack(rate := rate, via := via),
                 (CASE via WHEN 'USD' THEN 0 WHEN 'EUR' THEN 1 ELSE 2 END, via)) AS b
  FROM x GROUP BY rate_date, from_ccy, to_ccy
)
SELECT rate_date, a AS from_ccy, b AS to_ccy, rate, CAST(NULL AS VARCHAR) AS via FROM d
UNION ALL
SELECT rate_date, from_ccy, to_ccy, b.rate, b.via FROM best
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.rate_date = best.rate_date AND d.a = best.from_ccy AND d.b = best.to_ccy)
