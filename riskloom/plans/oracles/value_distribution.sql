WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (UNPIVOT (SELECT record_id, gender, schedule_priority, drg_code, icd_prim_code, primary_procedure FROM idx)
         ON gender, schedule_priority, drg_code, icd_prim_code, primary_procedure INTO NAME "column" VALUE value),
counts AS (SELECT "column", value, count(*) AS n FROM long GROUP BY "column", value)
SELECT "column", value, n, n / sum(n) OVER (PARTITION BY "column") AS share FROM counts
