WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
bad AS (SELECT DISTINCT record_id FROM cur WHERE coalesce(optout_baseline = 1, false) OR coalesce(optout_baseline_3m = 1, false) OR coalesce(optout_baseline_6m = 1, false) OR coalesce(lower(primary_procedure) IN ('gastroscopy', 'colonoscopy', 'bronchoscopy', 'flexi cystoscopy'), false))
SELECT record_id, primary_procedure, exported_at FROM cur
WHERE redcap_event_name = 'index_surgery_arm_1' AND record_id NOT IN (SELECT record_id FROM bad)
