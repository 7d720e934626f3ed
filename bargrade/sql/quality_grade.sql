-- Clamped components, their product and the letter grade.
SELECT ticker, validity, completeness, outlier_score, overall, grade FROM {scorecard}
