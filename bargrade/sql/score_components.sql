-- One row per ticker and score component.
SELECT ticker, 'Validity' AS component, validity AS value FROM {scorecard}
UNION ALL SELECT ticker, 'Completeness', completeness FROM {scorecard}
UNION ALL SELECT ticker, 'Outlier Score', outlier_score FROM {scorecard}
