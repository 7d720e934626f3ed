-- The eight structural checks per normalised bar; a comparison with NULL is false.
SELECT ticker, date, low_gt_open, low_gt_close, open_gt_high, close_gt_high, negative_volume,
       null_close, null_volume, zero_close,
       CAST(low_gt_open::INT + low_gt_close::INT + open_gt_high::INT + close_gt_high::INT
            + negative_volume::INT + null_close::INT + null_volume::INT + zero_close::INT AS INTEGER) AS n_failed
FROM (
  SELECT ticker, date,
         coalesce(low > open, false) AS low_gt_open, coalesce(low > close, false) AS low_gt_close,
         coalesce(open > high, false) AS open_gt_high, coalesce(close > high, false) AS close_gt_high,
         coalesce(volume < 0, false) AS negative_volume, close IS NULL AS null_close,
         volume IS NULL AS null_volume, coalesce(close = 0, false) AS zero_close
  FROM {normalized_bars}
)
