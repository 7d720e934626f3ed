-- The price jump around each split in each feed, against the ratio of all splits between the two bars.
WITH b AS (SELECT CASE feed WHEN 'a' THEN 'daily_bars' WHEN 'b' THEN 'vendor_bars' ELSE 'backup_bars' END AS feed,
                  ticker, date, open, close FROM {feeds}),
s AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, ex_date, ratio FROM split_events WHERE ratio > 0 AND NOT isnan(ratio)),
e AS (
  SELECT k.feed, s.ticker, s.ex_date, s.ratio,
         (SELECT max(date) FROM b WHERE b.feed = k.feed AND b.ticker = s.ticker AND date < ex_date AND close > 0) AS before_date,
         (SELECT min(date) FROM b WHERE b.feed = k.feed AND b.ticker = s.ticker AND date >= ex_date AND open > 0) AS after_date
  FROM s JOIN (SELECT DISTINCT feed, ticker FROM b) k USING (ticker)
), p AS (
  SELECT e.feed, e.ticker, e.ex_date, e.ratio, e.before_date, x.close AS before_close, e.after_date, y.open AS after_open,
         (SELECT product(o.ratio) FROM s o WHERE o.ticker = e.ticker AND o.ex_date > e.before_date AND o.ex_date <= e.after_date) AS expected
  FROM e LEFT JOIN b x ON x.feed = e.feed AND x.ticker = e.ticker AND x.date = before_date
         LEFT JOIN b y ON y.feed = e.feed AND y.ticker = e.ticker AND y.date = after_date
)
SELECT *, before_close / after_open AS observed,
       CASE WHEN expected IS NULL OR expected = 1 THEN 'unclear'
            WHEN abs(ln(before_close / after_open / expected)) < abs(ln(before_close / after_open)) THEN 'in_prices'
            ELSE 'not_in_prices' END AS verdict
FROM p
