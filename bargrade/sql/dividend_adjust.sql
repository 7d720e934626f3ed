-- Split-adjusted bars times the product of later valid dividend factors.
SELECT ticker, date, open, high, low, close, volume, dividend_factor FROM {adjusted_bars}
