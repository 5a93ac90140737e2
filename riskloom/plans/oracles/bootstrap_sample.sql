WITH RECURSIVE p(k, term, cdf) AS (
    SELECT 0, exp(-1.0), exp(-1.0)
    UNION ALL SELECT k + 1, term / (k + 1), cdf + term / (k + 1) FROM p WHERE k < 30),
rows AS (SELECT DISTINCT record_id FROM scored_predictions WHERE target = 'dd_3month' AND model = 'random_forest'),
draws AS (SELECT CAST(b AS INT) AS b, record_id,
                 (('0x' || substr(md5('42:' || b || ':' || record_id), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u
          FROM rows CROSS JOIN range(1, 51) AS r(b)),
w AS (SELECT b, record_id, (SELECT min(k) FROM p WHERE u <= p.cdf) AS weight FROM draws)
SELECT b, record_id, CAST(weight AS INT) AS weight, weight = 0 AS oob FROM w
