WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
h AS (SELECT record_id, CASE WHEN height > 3 THEN height / 100 ELSE height END AS height_m,
             CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, weight FROM idx)
SELECT record_id, height_m, coalesce(bmi, CASE WHEN weight IS NOT NULL AND height_m IS NOT NULL AND weight <> 0 AND height_m <> 0
                                             THEN weight / (height_m * height_m) END) AS bmi_filled
FROM h WHERE bmi_filled IS NOT NULL
