-- Log return of the filled close against the previous aligned weekday.
SELECT ticker, date, close, log_return FROM {clean_series}
