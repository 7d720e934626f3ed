-- The quality scorecard of each ticker over each look-back period ending 2024-12-31.
SELECT split_part(ticker, chr(31), 1) AS ticker, lower(split_part(ticker, chr(31), 2)) AS period,
       n_rows, overall, grade, status
FROM {period_scorecard}
