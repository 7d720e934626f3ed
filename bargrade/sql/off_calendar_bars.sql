-- Normalised bars on a weekend or on a holiday of the ticker's exchange.
SELECT b.ticker, b.date, i.exchange,
       CASE WHEN isodow(b.date) > 5 THEN 'weekend' ELSE 'holiday' END AS reason, b.close
FROM {normalized_bars} b JOIN instruments i ON upper(trim(i.ticker)) = b.ticker
WHERE isodow(b.date) > 5
   OR EXISTS (SELECT 1 FROM exchange_holidays h WHERE h.exchange = i.exchange AND h.holiday_date = b.date)
