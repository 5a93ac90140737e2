WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
l AS (SELECT DISTINCT * FROM outcome_labels)
SELECT record_id, coalesce(dd_3month, 0) AS dd_3month, coalesce(dd_6month, 0) AS dd_6month, coalesce(los_target, 0) AS los_target,
       coalesce(readmission_180, 0) AS "180_readmission" FROM idx LEFT JOIN l USING (record_id)
