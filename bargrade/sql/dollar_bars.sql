-- Prints in time order, cut where the traded value passes a multiple of ten million.
WITH t AS (SELECT DISTINCT ON (seq) * FROM quote_ticks),
p AS (SELECT *, CAST(last * size AS DECIMAL(28, 4)) AS value FROM t
      WHERE isfinite(last) AND last > 0 AND size > 0 AND coalesce(condition, '') <> 'cancel'),
b AS (SELECT *, coalesce(sum(value) OVER (PARTITION BY ticker ORDER BY event_time, seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM p)
SELECT ticker, CAST(floor(before / 10000000) AS BIGINT) AS bar, min(event_time) AS start_time, max(event_time) AS end_time,
       arg_min(last, (event_time, seq)) AS open, max(last) AS high, min(last) AS low, arg_max(last, (event_time, seq)) AS close,
       sum(size) AS volume, CAST(sum(value) AS DOUBLE) AS traded_value, count(*) AS n_prints
FROM b GROUP BY ALL
