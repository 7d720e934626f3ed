-- Check counts per ticker; listed tickers without bars have zero counts and rate 1.0.
WITH f AS (
  SELECT ticker,
         coalesce(low > open, false) AS low_gt_open, coalesce(low > close, false) AS low_gt_close,
         coalesce(open > high, false) AS open_gt_high, coalesce(close > high, false) AS close_gt_high,
         coalesce(volume < 0, false) AS negative_volume, close IS NULL AS null_close,
         volume IS NULL AS null_volume, coalesce(close = 0, false) AS zero_close
  FROM {normalized_bars}
), c AS (
  SELECT ticker, count(*) AS n_rows,
         count_if(low_gt_open) AS low_gt_open, count_if(low_gt_close) AS low_gt_close,
         count_if(open_gt_high) AS open_gt_high, count_if(close_gt_high) AS close_gt_high,
         count_if(negative_volume) AS negative_volume, count_if(null_close) AS null_close,
         count_if(null_volume) AS null_volume, count_if(zero_close) AS zero_close
  FROM f GROUP BY ticker
), t AS (
  SELECT ticker FROM c UNION SELECT upper(trim(ticker)) FROM instruments
), j AS (
  SELECT t.ticker, coalesce(n_rows, 0) AS n_rows,
         coalesce(low_gt_open, 0) AS low_gt_open, coalesce(low_gt_close, 0) AS low_gt_close,
         coalesce(open_gt_high, 0) AS open_gt_high, coalesce(close_gt_high, 0) AS close_gt_high,
         coalesce(negative_volume, 0) AS negative_volume, coalesce(null_close, 0) AS null_close,
         coalesce(null_volume, 0) AS null_volume, coalesce(zero_close, 0) AS zero_close
  FROM t LEFT JOIN c USING (ticker)
)
SELECT ticker, CAST(n_rows AS BIGINT) AS n_rows, CAST(nv AS BIGINT) AS n_violations, nv = 0 AS valid,
       CASE WHEN n_rows > 0 THEN greatest(0.0, (n_rows - nv) / n_rows) ELSE 1.0 END AS validity_rate,
       CAST(low_gt_open AS BIGINT) AS low_gt_open, CAST(low_gt_close AS BIGINT) AS low_gt_close,
       CAST(open_gt_high AS BIGINT) AS open_gt_high, CAST(close_gt_high AS BIGINT) AS close_gt_high,
       CAST(negative_volume AS BIGINT) AS negative_volume, CAST(null_close AS BIGINT) AS null_close,
       CAST(null_volume AS BIGINT) AS null_volume, CAST(zero_close AS BIGINT) AS zero_close
FROM (SELECT *, low_gt_open + low_gt_close + open_gt_high + close_gt_high + negative_volume
                + null_close + null_volume + zero_close AS nv FROM j)
