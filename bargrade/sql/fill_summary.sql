-- Filled cells and rows of the aligned series per ticker, and completeness.
SELECT ticker, CAST(count(*) AS BIGINT) AS n_aligned,
       CAST(sum(n_null) + count_if(NOT present AND false) AS BIGINT) AS n_values_filled,
       CAST(count_if(any_null) AS BIGINT) AS n_rows_with_fills,
       1 - count_if(any_null) / greatest(1, count(*)) AS completeness
FROM {clean_series} GROUP BY ticker
