-- Per key and field: both vendors' values, relative difference, flag, chosen value and decision.
SELECT ticker, date, field, value_1, value_2, rel_diff, flagged, chosen,
       CASE WHEN flagged THEN 'source1'
            WHEN value_1 IS NOT NULL AND value_2 IS NOT NULL THEN 'agree'
            WHEN value_1 IS NOT NULL THEN 'only_source1' ELSE 'only_source2' END AS decision
FROM {vendor_cells}
