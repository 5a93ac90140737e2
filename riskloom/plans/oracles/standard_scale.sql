WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT record_id, wcc, hb, haematocrit, platelets, creatinine, urea, sodium FROM idx) UNPIVOT INCLUDE NULLS (x0 FOR "column" IN (wcc, hb, haematocrit, platelets, creatinine, urea, sodium))),
vals AS (SELECT record_id, "column", CASE WHEN isnan(x0) THEN NULL ELSE x0 END AS x FROM long),
st AS (SELECT "column", avg(x) AS m, stddev_pop(x) AS s FROM vals GROUP BY "column")
SELECT record_id, "column", CASE WHEN x IS NULL THEN NULL WHEN s = 0 THEN 0.0 ELSE (x - m) / s END AS z
FROM vals JOIN st USING ("column")
