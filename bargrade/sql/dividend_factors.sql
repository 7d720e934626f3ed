-- Per anchor bar (the last split-adjusted bar before an ex-date): its dividends' total and factor.
WITH s AS (
  SELECT DISTINCT upper(trim(ticker)) AS ticker, ex_date, ratio FROM split_events
  WHERE ratio IS NOT NULL AND NOT isnan(ratio) AND ratio > 0
), b AS (SELECT * FROM {normalized_bars}),
sa AS (
  SELECT b.ticker, b.date, b.close / coalesce(product(s.ratio), 1.0) AS close
  FROM b LEFT JOIN s ON s.ticker = b.ticker AND s.ex_date > b.date
  GROUP BY b.ticker, b.date, b.close
),
dv AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, ex_date, amount FROM dividend_events
       WHERE amount IS NOT NULL AND NOT isnan(amount)),
an AS (SELECT dv.*, (SELECT max(date) FROM sa WHERE sa.ticker = dv.ticker AND sa.date < dv.ex_date) AS anchor_date
       FROM dv),
g AS (
  SELECT an.ticker, an.anchor_date, sa.close AS anchor_close, sum(an.amount) AS total_amount, count(*) AS n
  FROM an JOIN sa ON sa.ticker = an.ticker AND sa.date = an.anchor_date
  GROUP BY an.ticker, an.anchor_date, sa.close
),
v AS (SELECT *, coalesce(anchor_close > 0 AND total_amount < anchor_close, false) AS valid FROM g)
SELECT ticker, anchor_date, anchor_close, total_amount, CAST(n AS BIGINT) AS n_dividends,
       CASE WHEN valid THEN 1 - total_amount / anchor_close END AS factor, valid
FROM v
