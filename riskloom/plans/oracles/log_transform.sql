WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT record_id, creatinine, urea, wcc, hospital_los FROM idx) UNPIVOT INCLUDE NULLS (x FOR "column" IN (creatinine, urea, wcc, hospital_los)))
SELECT record_id, "column", CASE WHEN x > 0 THEN ln(x) END AS value FROM long
