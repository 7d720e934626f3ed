-- Weekdays 2015-01-02..2024-12-31 per exchange, minus that exchange's holidays.
WITH e AS (SELECT exchange FROM exchange_holidays UNION SELECT exchange FROM instruments),
d AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2015-01-02', DATE '2025-01-01', INTERVAL 1 DAY) t(x)
      WHERE isodow(x) <= 5)
SELECT e.exchange, d.date FROM e, d
WHERE e.exchange IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM exchange_holidays h WHERE h.exchange = e.exchange AND h.holiday_date = d.date)
