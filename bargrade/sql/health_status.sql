-- Health label of each ticker's overall score.
SELECT ticker, overall, status FROM {scorecard}
