-- Tickers under 0.95 with the weakest component; ties go to validity, then completeness.
SELECT ticker, overall, CASE WHEN overall < 0.90 THEN 'alert' ELSE 'warning' END AS level,
       CASE WHEN validity <= completeness AND validity <= outlier_score THEN 'validity'
            WHEN completeness <= outlier_score THEN 'completeness' ELSE 'outlier_score' END AS weakest,
       least(validity, completeness, outlier_score) AS weakest_value
FROM {scorecard} WHERE overall < 0.95
