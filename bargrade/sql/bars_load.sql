-- All tickers' normalised bars (the default request), without received_at.
SELECT ticker, date, open, high, low, close, volume FROM {normalized_bars}
