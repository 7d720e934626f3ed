-- Rolling outliers per ticker, their dates, and the outlier score.
SELECT ticker, CAST(count_if(is_outlier) AS BIGINT) AS n_outliers,
       coalesce(list_sort(list(date) FILTER (WHERE is_outlier)), []) AS outlier_dates,
       CAST(count(log_return) AS BIGINT) AS n_returns,
       1 - count_if(is_outlier) / greatest(1, count(log_return)) AS outlier_score
FROM {clean_series} GROUP BY ticker
