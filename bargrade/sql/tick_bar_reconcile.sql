-- Daily close and volume of regular-session prints beside the normalised daily bar.
WITH d AS (SELECT DISTINCT ON (seq) * FROM quote_ticks),
-- Some NaN encodings escape DuckDB's isnan; a NaN is the value that is neither finite nor infinite.
p AS (SELECT * FROM d WHERE (isfinite(last) OR isinf(last)) AND size > 0 AND coalesce(condition, '') <> 'cancel'
        AND hour(event_time) * 60 + minute(event_time) >= 870 AND hour(event_time) * 60 + minute(event_time) < 1260),
t AS (SELECT ticker, CAST(event_time AS DATE) AS date, arg_max(last, (event_time, seq)) AS tick_close,
             sum(size) AS tick_volume
      FROM p GROUP BY ticker, CAST(event_time AS DATE)),
b AS (SELECT ticker, date, close AS bar_close, volume AS bar_volume FROM {normalized_bars}),
j AS (SELECT t.ticker, t.date, tick_close, tick_volume, bar_close, bar_volume,
             CASE WHEN bar_close IS NOT NULL AND bar_close <> 0
                  THEN abs(tick_close - bar_close) / abs(bar_close) END AS close_diff
      FROM t JOIN b USING (ticker, date))
SELECT *, coalesce(close_diff > 0.005, false) AS flagged FROM j
