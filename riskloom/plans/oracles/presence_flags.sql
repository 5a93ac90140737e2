WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
six AS (SELECT record_id, (readmission_date IS NOT NULL OR readmission_date_2 IS NOT NULL OR readmission_date_3 IS NOT NULL
                           OR readmission_date_4 IS NOT NULL OR readmission_date_5 IS NOT NULL) AS any_r
        FROM cur WHERE redcap_event_name = '6months_arm_1')
SELECT idx.record_id, CAST(idx.icu_admission_date_and_tim IS NOT NULL AS INT) AS icu,
       CAST(coalesce(six.any_r, false) AS INT) AS any_readmission
FROM idx LEFT JOIN six USING (record_id)
