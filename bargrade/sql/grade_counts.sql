-- Tickers per grade, and how many score under 0.90.
SELECT CAST(count(*) AS BIGINT) AS n_tickers, CAST(count_if(grade = 'A') AS BIGINT) AS n_a,
       CAST(count_if(grade = 'B') AS BIGINT) AS n_b, CAST(count_if(grade = 'C') AS BIGINT) AS n_c,
       CAST(count_if(grade = 'F') AS BIGINT) AS n_f, CAST(count_if(overall < 0.90) AS BIGINT) AS n_below_090
FROM {scorecard}
