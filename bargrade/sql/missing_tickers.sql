-- Listed tickers with no raw bar at all.
SELECT upper(trim(i.ticker)) AS ticker, i.asset_class FROM instruments i
WHERE upper(trim(i.ticker)) NOT IN (SELECT DISTINCT upper(trim(symbol)) FROM daily_bars)
