-- Final per-tick verdicts of the stream: one row per distinct seq.
WITH d AS (SELECT DISTINCT ON (seq) * FROM quote_ticks),
f AS (
  SELECT seq, ticker, event_time, coalesce(bid > ask, false) AS crossed, bid IS NULL OR ask IS NULL AS missing_quote,
         -- Some NaN encodings escape DuckDB's isnan; a NaN is neither finite nor infinite.
         NOT coalesce(isfinite(last) OR isinf(last), false) AS bad_last, coalesce(size <= 0, false) AS bad_size
  FROM d
)
SELECT *, NOT (crossed OR missing_quote OR bad_last OR bad_size) AS valid FROM f
