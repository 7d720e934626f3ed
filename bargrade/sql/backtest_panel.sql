-- Month-end prices and fundamentals as known then, with the next month's return of the clean series.
WITH raw AS (
  SELECT upper(trim(symbol)) AS ticker, CAST(bar_time AS DATE) AS date, last_day(CAST(bar_time AS DATE)) AS as_of, received_at,
         arg_max_null(CASE WHEN isnan(close) THEN NULL ELSE close END, (close IS NOT NULL AND NOT isnan(close), close)) AS close
  FROM daily_bars WHERE epoch(received_at) < epoch(last_day(CAST(bar_time AS DATE)) + INTERVAL 1 DAY) GROUP BY ALL
), k AS (SELECT ticker, as_of, date, arg_max_null(close, received_at) AS close FROM raw GROUP BY ALL),
p AS (SELECT ticker, as_of, max(date) AS price_date, arg_max(close, date) AS close FROM k WHERE close IS NOT NULL GROUP BY ALL),
f AS (
  SELECT ticker, as_of, max(value) FILTER (field = 'revenue') AS revenue, max(value) FILTER (field = 'net_income') AS net_income,
         max(value) FILTER (field = 'eps') AS eps, max(value) FILTER (field = 'shares_outstanding') AS shares_outstanding,
         max(value) FILTER (field = 'book_value') AS book_value
  FROM {point_in_time} GROUP BY ALL
), m AS (SELECT ticker, last_day(date) AS as_of, arg_max_null(close, date) AS close FROM {clean_series} GROUP BY ALL)
SELECT p.*, revenue, net_income, eps, shares_outstanding, book_value,
       CASE WHEN m.close <> 0 THEN n.close / m.close - 1 END AS next_return
FROM p LEFT JOIN f USING (ticker, as_of) LEFT JOIN m ON m.ticker = p.ticker AND m.as_of = p.as_of
LEFT JOIN m n ON n.ticker = p.ticker AND n.as_of = last_day(p.as_of + INTERVAL 1 DAY)
