-- Original and latest value per reported period, with the revision count.
WITH r AS (SELECT DISTINCT * FROM fundamental_revisions)
SELECT ticker, field, period_end, CAST(count(DISTINCT revision_id) AS BIGINT) AS n_revisions,
       arg_min({'v': value}, (known_at, revision_id)).v AS original,
       arg_max({'v': value}, (known_at, revision_id)).v AS latest,
       CASE WHEN arg_min({'v': value}, (known_at, revision_id)).v IS NULL
              OR arg_max({'v': value}, (known_at, revision_id)).v IS NULL
              OR arg_min({'v': value}, (known_at, revision_id)).v = 0 THEN NULL
            ELSE arg_max({'v': value}, (known_at, revision_id)).v / arg_min({'v': value}, (known_at, revision_id)).v - 1
       END AS change
FROM r GROUP BY ticker, field, period_end
