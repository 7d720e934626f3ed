-- Aligned weekdays without a bar, labelled a holiday of the ticker's exchange or a feed failure.
SELECT c.ticker, c.date, i.exchange,
       CASE WHEN h.holiday_date IS NOT NULL THEN 'holiday' ELSE 'feed_failure' END AS label
FROM {clean_series} c
LEFT JOIN instruments i ON upper(trim(i.ticker)) = c.ticker
LEFT JOIN (SELECT DISTINCT exchange, holiday_date FROM exchange_holidays) h
  ON h.exchange = i.exchange AND h.holiday_date = c.date
WHERE NOT c.present
