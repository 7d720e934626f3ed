-- Close, log return, 20-day volatility and flag per day, beside the ticker's outlier count and grade.
SELECT c.ticker, c.date, c.close, c.log_return, c.realized_vol_20d, c.is_outlier, s.n_outliers, s.grade
FROM {clean_series} c JOIN {scorecard} s USING (ticker)
