WITH l AS (SELECT DISTINCT record_id, coalesce(dd_3month, 0) AS a, coalesce(dd_6month, 0) AS b,
                  coalesce(los_target, 0) AS c, coalesce(readmission_180, 0) AS d FROM outcome_labels),
f AS (SELECT a, b, c, d, min(record_id) AS first_id FROM l GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY first_id) - 1 AS INT) AS stratum FROM f)
SELECT l.record_id, r.stratum FROM l JOIN r USING (a, b, c, d)
