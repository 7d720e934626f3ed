-- The scorecard of each vendor's bars, and the component with the widest spread between vendors.
WITH s AS (SELECT split_part(ticker, chr(31), 1) AS ticker, lower(split_part(ticker, chr(31), 2)) AS feed,
                  validity, completeness, outlier_score, overall, grade FROM {vendor_scorecard}),
w AS (
  SELECT ticker, count(*) AS n, max(validity) - min(validity) AS v, max(completeness) - min(completeness) AS c,
         max(outlier_score) - min(outlier_score) AS o,
       max(validity) FILTER (feed = 'a') AS validity_a, max(completeness) FILTER (feed = 'a') AS completeness_a, max(outlier_score) FILTER (feed = 'a') AS outlier_score_a,
       max(overall) FILTER (feed = 'a') AS overall_a, max(grade) FILTER (feed = 'a') AS grade_a, max(validity) FILTER (feed = 'b') AS validity_b,
       max(completeness) FILTER (feed = 'b') AS completeness_b, max(outlier_score) FILTER (feed = 'b') AS outlier_score_b, max(overall) FILTER (feed = 'b') AS overall_b,
       max(grade) FILTER (feed = 'b') AS grade_b, max(validity) FILTER (feed = 'c') AS validity_c, max(completeness) FILTER (feed = 'c') AS completeness_c,
       max(outlier_score) FILTER (feed = 'c') AS outlier_score_c, max(overall) FILTER (feed = 'c') AS overall_c, max(grade) FILTER (feed = 'c') AS grade_c
  FROM s GROUP BY ticker
), x AS (SELECT *, CASE WHEN n = 1 THEN NULL WHEN v > greatest(v, c, o) - 1e-12 THEN 'validity'
                        WHEN c > greatest(v, c, o) - 1e-12 THEN 'completeness' ELSE 'outlier_score' END AS widest_component FROM w)
SELECT * EXCLUDE (n, v, c, o, widest_component), widest_component,
       CASE widest_component WHEN 'validity' THEN v WHEN 'completeness' THEN c WHEN 'outlier_score' THEN o END AS widest_spread
FROM x
