WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1')
SELECT record_id FROM idx
WHERE 
age IS NOT NULL AND NOT isnan(age)  AND wcc IS NOT NULL AND NOT isnan(wcc)  AND hb IS NOT NULL AND NOT isnan(hb)  AND haematocrit IS NOT NULL AND NOT isnan(haematocrit)  AND platelets IS NOT NULL AND NOT isnan(platelets)  AND creatinine IS NOT NULL AND NOT isnan(creatinine)  AND urea IS NOT NULL AND NOT isnan(urea)  AND sodium IS NOT NULL AND NOT isnan(sodium)  AND albumin IS NOT NULL AND albumin NOT IN ('', 'NA', 'n/a', 'nan', 'NULL', 'null', 'None', 'N/A')  AND inr IS NOT NULL AND inr NOT IN ('', 'NA', 'n/a', 'nan', 'NULL', 'null', 'None', 'N/A')  AND gender IS NOT NULL  AND drg_code IS NOT NULL  AND icd_prim_code IS NOT NULL  AND schedule_priority IS NOT NULL
