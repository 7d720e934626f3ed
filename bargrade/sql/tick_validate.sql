-- Tick checks over each ticker's whole series in seq order.
WITH d AS (SELECT DISTINCT ON (seq) seq, ticker, event_time, bid, ask FROM quote_ticks),
w AS (
  SELECT *, count(*) OVER (PARTITION BY ticker, event_time) > 1 AS dup_timestamp,
         max(event_time) OVER (PARTITION BY ticker ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         coalesce(lag(bid) OVER (PARTITION BY ticker ORDER BY seq) = bid
                  AND lag(ask) OVER (PARTITION BY ticker ORDER BY seq) = ask, false) AS same
  FROM d
),
r AS (
  SELECT *, last_value(CASE WHEN NOT same THEN event_time END IGNORE NULLS)
              OVER (PARTITION BY ticker ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM w
),
f AS (
  SELECT seq, ticker, event_time, dup_timestamp,
         coalesce(event_time < prior_max, false) AS out_of_sequence,
         coalesce(bid > ask, false) AS crossed,
         coalesce(bid IS NOT NULL AND ask IS NOT NULL AND same
                  AND hour(event_time) * 60 + minute(event_time) >= 870
                  AND hour(event_time) * 60 + minute(event_time) < 1260
                  AND event_time >= run_start + INTERVAL 60 SECOND, false) AS stale,
         bid IS NULL OR ask IS NULL AS missing_quote
  FROM r
)
SELECT *, NOT (dup_timestamp OR out_of_sequence OR crossed OR stale OR missing_quote) AS valid FROM f
