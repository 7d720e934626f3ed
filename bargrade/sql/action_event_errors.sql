-- Distinct corporate-action events that cannot be applied or arrived more than once, with the
-- first reason that applies.
WITH b AS (SELECT * FROM {normalized_bars}),
ev AS (
  SELECT kind, ticker, ex_date, value, count(*) AS n_copies FROM (
    SELECT 'split' AS kind, upper(trim(ticker)) AS ticker, ex_date,
           CASE WHEN isfinite(ratio) OR isinf(ratio) THEN ratio END AS value FROM split_events
    UNION ALL
    SELECT 'dividend', upper(trim(ticker)), ex_date,
           CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END FROM dividend_events
  ) GROUP BY kind, ticker, ex_date, value
),
s AS (SELECT DISTINCT ticker, ex_date, value AS ratio FROM ev WHERE kind = 'split' AND value > 0),
sa AS (
  SELECT b.ticker, b.date, b.close / coalesce(product(s.ratio), 1.0) AS close
  FROM b LEFT JOIN s ON s.ticker = b.ticker AND s.ex_date > b.date GROUP BY b.ticker, b.date, b.close
),
an AS (SELECT ev.*, (SELECT max(date) FROM b WHERE b.ticker = ev.ticker AND b.date < ev.ex_date) AS anchor_date
       FROM ev),
tot AS (SELECT ticker, anchor_date, sum(value) AS total FROM an
        WHERE kind = 'dividend' AND value IS NOT NULL AND anchor_date IS NOT NULL GROUP BY ticker, anchor_date),
j AS (
  SELECT an.*, sa.close AS anchor_close, tot.total FROM an
  LEFT JOIN sa ON sa.ticker = an.ticker AND sa.date = an.anchor_date
  LEFT JOIN tot ON tot.ticker = an.ticker AND tot.anchor_date = an.anchor_date
),
r AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN kind = 'split' AND value <= 0 THEN 'nonpositive_ratio'
                 WHEN anchor_date IS NULL THEN 'no_prior_bar'
                 WHEN kind = 'dividend' AND anchor_close IS NULL THEN 'prior_close_missing'
                 WHEN kind = 'dividend' AND anchor_close <= 0 THEN 'prior_close_not_positive'
                 WHEN kind = 'dividend' AND total >= anchor_close THEN 'amount_not_below_close'
                 WHEN n_copies > 1 THEN 'repeated' END AS reason
  FROM j
)
SELECT kind, ticker, ex_date, value, CAST(n_copies AS BIGINT) AS n_copies, reason FROM r WHERE reason IS NOT NULL
