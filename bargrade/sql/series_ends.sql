-- When each ticker's bars stop by the end of 2024, and the first reason that applies.
WITH own AS (SELECT ticker, date FROM {feeds} WHERE feed = 'a' AND date <= DATE '2024-12-31'),
i AS (SELECT upper(trim(ticker)) AS ticker, asset_class, listed_on, delisted_on FROM instruments),
t AS (
  SELECT ticker,
         (SELECT max(asset_class) FROM i WHERE i.ticker = k.ticker) AS asset_class,
         (SELECT min(date) FROM own WHERE own.ticker = k.ticker) AS first_bar,
         (SELECT max(date) FROM own WHERE own.ticker = k.ticker) AS last_bar,
         (SELECT max(date) FROM {feeds} f WHERE f.ticker = k.ticker AND feed <> 'a' AND date <= DATE '2024-12-31') AS other_last_bar,
         (SELECT count(*) FROM own JOIN i USING (ticker)
          WHERE own.ticker = k.ticker AND (date < listed_on OR date > delisted_on)) AS n_outside,
         (SELECT max(delisted_on) FROM i WHERE i.ticker = k.ticker) AS delisted_on,
         (SELECT max(maturity_date) FROM coupon_terms c WHERE upper(trim(c.ticker)) = k.ticker) AS maturity_date
  FROM (SELECT ticker FROM own UNION SELECT ticker FROM i) k
)
SELECT ticker, asset_class, first_bar, last_bar, other_last_bar, n_outside,
       CASE WHEN last_bar IS NULL THEN 'no_bars'
            WHEN last_bar > DATE '2024-12-31' - 5 THEN 'current'
            WHEN delisted_on <= DATE '2024-12-31' AND last_bar > delisted_on - 5 THEN 'delisted'
            WHEN maturity_date <= DATE '2024-12-31' AND last_bar > maturity_date - 5 THEN 'matured'
            WHEN other_last_bar > last_bar THEN 'feed_lost'
            ELSE 'unexplained' END AS reason
FROM t
