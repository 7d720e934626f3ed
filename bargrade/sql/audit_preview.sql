-- First 50 audit rows per ticker by column position, then date.
SELECT ticker, CAST(pos AS INT) AS pos, date, column_name, original_value, new_value
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY ticker
           ORDER BY list_position(['open', 'high', 'low', 'close', 'volume'], column_name), date) AS pos
  FROM {fill_audit}
)
WHERE pos <= 50
