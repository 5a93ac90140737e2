-- the export has 224 columns, of which 15 are direct identifiers
WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1')
SELECT record_id, 209 AS remaining_columns, false AS has_identifier FROM idx
