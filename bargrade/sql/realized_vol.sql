-- Annualised rolling deviation of log returns over full 20- and 60-row windows.
SELECT ticker, date, realized_vol_20d, realized_vol_60d FROM {clean_series}
