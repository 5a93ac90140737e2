WITH l AS (SELECT DISTINCT record_id, coalesce(dd_3month, 0) AS label FROM outcome_labels),
u AS (SELECT *, (('0x' || substr(md5('42:fold:' || record_id), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u FROM l)
SELECT record_id, label, CAST((row_number() OVER (PARTITION BY label ORDER BY u, record_id) - 1) % 5 AS INT) AS fold FROM u
