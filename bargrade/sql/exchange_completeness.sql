-- Completeness of each listed ticker's bars against its exchange's trading days over its span.
WITH nb AS (SELECT ticker, date FROM {normalized_bars}),
t AS (SELECT i.ticker, i.exchange, min(nb.date) AS lo, max(nb.date) AS hi
      FROM instruments i JOIN nb ON nb.ticker = upper(trim(i.ticker)) GROUP BY i.ticker, i.exchange),
days AS (
  SELECT t.ticker, t.exchange, CAST(x AS DATE) AS d
  FROM t, LATERAL (SELECT * FROM range(t.lo, t.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x)) q
  WHERE isodow(x) <= 5
    AND NOT EXISTS (SELECT 1 FROM exchange_holidays h WHERE h.exchange = t.exchange AND h.holiday_date = CAST(x AS DATE))
),
e AS (SELECT days.ticker, count(*) AS expected, count(nb.date) AS n_present
      FROM days LEFT JOIN nb ON nb.ticker = days.ticker AND nb.date = days.d GROUP BY days.ticker),
o AS (SELECT nb.ticker, count(*) AS n_off FROM nb JOIN t ON t.ticker = nb.ticker
      WHERE NOT EXISTS (SELECT 1 FROM days WHERE days.ticker = nb.ticker AND days.d = nb.date)
      GROUP BY nb.ticker)
SELECT t.ticker, t.exchange, CAST(coalesce(e.expected, 0) AS BIGINT) AS expected,
       CAST(coalesce(e.n_present, 0) AS BIGINT) AS n_present,
       CAST(coalesce(e.expected, 0) - coalesce(e.n_present, 0) AS BIGINT) AS n_missing,
       CAST(coalesce(o.n_off, 0) AS BIGINT) AS n_off_calendar,
       CASE WHEN coalesce(e.expected, 0) = 0 THEN 1.0 ELSE e.n_present / e.expected END AS completeness
FROM t LEFT JOIN e USING (ticker) LEFT JOIN o USING (ticker)
