-- Adjusted, aligned, filled bars with returns, volatility and rolling robust scores.
SELECT ticker, date, open, high, low, close, volume, simple_return, log_return, realized_vol_20d,
       realized_vol_60d, modified_z, is_outlier, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS run_ts
FROM {clean_series}
