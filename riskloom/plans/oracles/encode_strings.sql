WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT record_id, gender, schedule_priority, drg_code FROM idx)
         UNPIVOT INCLUDE NULLS (v FOR "column" IN (gender, schedule_priority, drg_code))),
levels AS (SELECT "column", v AS level, row_number() OVER (PARTITION BY "column" ORDER BY v) - 1 AS pos,
                  count(*) OVER (PARTITION BY "column") AS k
           FROM (SELECT DISTINCT "column", v FROM long WHERE v IS NOT NULL)),
k AS (SELECT DISTINCT "column", k FROM levels)
SELECT long.record_id, long."column", NULL::VARCHAR AS level,
       CAST(coalesce((SELECT pos FROM levels l WHERE l."column" = long."column" AND l.level = long.v), -1) AS INT) AS value
FROM long JOIN k USING ("column") WHERE k.k <= 2
UNION ALL
SELECT long.record_id, long."column", l.level, CAST(coalesce(long.v = l.level, false) AS INT) AS value
FROM long JOIN levels l ON l."column" = long."column" WHERE l.k > 2 AND l.pos > 0
