-- One bar per key from the chosen values, with the number of flagged fields and the sources.
SELECT ticker, date,
       max(chosen) FILTER (WHERE field = 'open') AS open, max(chosen) FILTER (WHERE field = 'high') AS high,
       max(chosen) FILTER (WHERE field = 'low') AS low, max(chosen) FILTER (WHERE field = 'close') AS close,
       max(chosen) FILTER (WHERE field = 'volume') AS volume, CAST(count_if(flagged) AS INT) AS n_flagged,
       CASE WHEN bool_and(in1) AND bool_and(in2) THEN 'both' WHEN bool_and(in1) THEN 'source1' ELSE 'source2' END
         AS sources
FROM {vendor_cells} GROUP BY ticker, date
