-- For each month end: the latest period known by then and its latest known revision.
WITH r AS (SELECT DISTINCT * FROM fundamental_revisions),
a AS (SELECT CAST(x AS DATE) - INTERVAL 1 DAY AS as_of
      FROM range(DATE '2015-02-01', DATE '2025-01-02', INTERVAL 1 MONTH) t(x)),
k AS (SELECT r.*, CAST(a.as_of AS DATE) AS as_of FROM r JOIN a
      ON r.known_at < CAST(CAST(a.as_of AS DATE) + INTERVAL 1 DAY AS TIMESTAMPTZ))
SELECT ticker, field, as_of, b.period_end AS period_end, b.value AS value, b.revision_id AS revision_id,
       b.known_at AS known_at
FROM (SELECT ticker, field, as_of,
             arg_max({'period_end': period_end, 'value': value, 'revision_id': revision_id, 'known_at': known_at},
                     (period_end, known_at, revision_id)) AS b
      FROM k GROUP BY ticker, field, as_of)
