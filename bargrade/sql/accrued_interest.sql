-- Accrued interest since the last coupon (or issue) per bond bar, and the dirty price.
WITH RECURSIVE bonds AS (
  SELECT upper(trim(ticker)) AS ticker, issue_date, maturity_date, annual_rate,
         CAST(12 / frequency AS INTEGER) AS step, upper(trim(day_count)) AS dc
  FROM coupon_terms WHERE annual_rate IS NOT NULL AND upper(trim(day_count)) IN ('30/360', 'ACT/365')
),
-- Coupon dates: maturity stepped back one period at a time, each step from the previous date.
cp(ticker, d) AS (
  SELECT ticker, maturity_date FROM bonds
  UNION ALL
  SELECT cp.ticker, CAST(cp.d - to_months(b.step) AS DATE) FROM cp JOIN bonds b USING (ticker)
  WHERE cp.d >= b.issue_date
),
coupons AS (SELECT cp.ticker, cp.d FROM cp JOIN bonds b USING (ticker) WHERE cp.d >= b.issue_date),
bars AS (
  SELECT nb.ticker, nb.date, nb.close, b.issue_date, b.annual_rate, b.dc
  FROM {normalized_bars} nb JOIN bonds b USING (ticker)
  WHERE b.issue_date <= nb.date AND nb.date < b.maturity_date
),
l AS (SELECT bars.*, coalesce((SELECT max(c.d) FROM coupons c WHERE c.ticker = bars.ticker AND c.d <= bars.date),
                              issue_date) AS last_coupon FROM bars),
y AS (SELECT *, least(day(last_coupon), 30) AS d1 FROM l),
z AS (SELECT *, CASE WHEN day(date) = 31 AND d1 = 30 THEN 30 ELSE day(date) END AS d2 FROM y),
f AS (
  SELECT *, CASE WHEN dc = '30/360'
                 THEN (360 * (year(date) - year(last_coupon)) + 30 * (month(date) - month(last_coupon)) + d2 - d1) / 360.0
                 ELSE (date - last_coupon) / 365.0 END AS yf
  FROM z
)
SELECT ticker, date, last_coupon, yf AS year_fraction, 100 * annual_rate * yf AS accrued,
       close + 100 * annual_rate * yf AS dirty_price
FROM f
