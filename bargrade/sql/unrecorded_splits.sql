-- Lasting jumps between consecutive bars near a split ratio, without a valid split between them.
WITH f AS (SELECT * FROM {feeds}),
b AS (SELECT ticker, date, open, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
      FROM f WHERE feed = 'a' AND isodow(date) < 6 AND open > 0 AND close > 0),
p AS (
  SELECT y.ticker, x.date AS before_date, y.date AS after_date, x.close / y.open AS observed,
         (SELECT median(close) FROM b WHERE b.ticker = y.ticker AND b.n BETWEEN y.n - 5 AND y.n - 1)
         / (SELECT median(close) FROM b WHERE b.ticker = y.ticker AND b.n BETWEEN y.n AND y.n + 4) AS level
  FROM b x JOIN b y ON x.ticker = y.ticker AND y.n = x.n + 1
  WHERE abs(ln(x.close / y.open)) > 0.3
), r AS (
  SELECT p.*, ratio FROM p, (SELECT unnest([1.5, 2, 3, 4, 5, 10, 20])::DOUBLE AS v), LATERAL (SELECT unnest([v, 1 / v]) AS ratio)
  WHERE abs(ln(observed / ratio)) <= 0.1 AND abs(ln(level / ratio)) <= 0.2
), s AS (SELECT upper(trim(ticker)) AS ticker, ex_date, coalesce(ratio > 0 AND NOT isnan(ratio), false) AS valid FROM split_events)
SELECT ticker, before_date, after_date, observed, ratio, level,
       (SELECT count(*) FROM f x JOIN f y USING (feed, ticker)
        WHERE feed <> 'a' AND x.ticker = r.ticker AND x.date = before_date AND y.date = after_date
          AND CASE WHEN x.close > 0 AND y.close > 0 THEN abs(ln(x.close / y.close / ratio)) <= 0.1 END) AS n_confirming,
       EXISTS (SELECT 1 FROM s WHERE s.ticker = r.ticker AND ex_date > before_date AND ex_date <= after_date) AS unusable_event
FROM r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = r.ticker AND valid AND ex_date > before_date AND ex_date <= after_date)
