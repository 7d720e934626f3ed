-- Clean rows that differ between the bars as first delivered and as last restated.
WITH o AS (SELECT * FROM {first_series}), c AS (SELECT * FROM {clean_series}),
r AS (SELECT upper(trim(symbol)) AS ticker, CAST(bar_time AS DATE) AS date FROM daily_bars
      GROUP BY 1, 2 HAVING count(DISTINCT received_at) > 1),
d AS (
  SELECT c.ticker, c.date, o.close AS original_close, c.close AS current_close,
         o.is_outlier AS original_is_outlier, c.is_outlier AS current_is_outlier,
         list_zip([o.open, o.high, o.low, o.close, o.volume], [c.open, c.high, c.low, c.close, c.volume]) AS pairs
  FROM o JOIN c USING (ticker, date)
)
SELECT ticker, date, r.ticker IS NOT NULL AS restated, original_close, current_close, original_is_outlier, current_is_outlier
FROM d LEFT JOIN r USING (ticker, date)
WHERE original_is_outlier <> current_is_outlier
   OR len(list_filter(pairs, lambda p: (p[1] IS NULL) <> (p[2] IS NULL)
                                       OR coalesce(abs(p[1] - p[2]) > 1e-9 * greatest(abs(p[1]), abs(p[2])), false))) > 0
