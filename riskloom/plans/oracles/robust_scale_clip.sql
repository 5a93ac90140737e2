WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT record_id, wcc, hb, creatinine, urea, platelets FROM idx) UNPIVOT INCLUDE NULLS (x0 FOR "column" IN (wcc, hb, creatinine, urea, platelets))),
vals AS (SELECT record_id, "column", CASE WHEN x0 IS NULL OR isnan(x0) THEN 0.0 ELSE x0 END AS x FROM long),
st AS (SELECT "column", quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
       FROM vals GROUP BY "column")
SELECT record_id, "column",
       greatest(-10.0, least(10.0, (x - med) / CASE WHEN iqr = 0 THEN 1.0 ELSE iqr END)) AS value
FROM vals JOIN st USING ("column")
