WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
c AS (SELECT CAST(CASE WHEN ((NULLIF(CAST("symptoms_at_rest_nyha_iv" AS VARCHAR), '') IS NOT NULL)) THEN 4 WHEN ((NULLIF(CAST("marked_limitation_nyha_iii" AS VARCHAR), '') IS NOT NULL)) THEN 3 WHEN ((NULLIF(CAST("slight_limitation_nyha_ii" AS VARCHAR), '') IS NOT NULL)) THEN 2 WHEN ((NULLIF(CAST("heart_failur_icd_10" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("heart_failure_pac" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("heart_failure_pac_powerfor" AS VARCHAR), '') IS NOT NULL)) THEN 1 WHEN ((NULLIF(CAST("orthopnoea" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("pnd" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("peripheral_oedema" AS VARCHAR), '') IS NOT NULL)) THEN 5 ELSE 0 END AS INT) AS hf_class,
             ("heart_failur_icd_10" IS NOT NULL AND "heart_failur_icd_10" <> '') AS has_code,
             coalesce("bare_metal_stent" = 1 OR "drug_eluting_stent" = 1 OR "cabg" = 1, false) AS has_intervention
      FROM idx)
SELECT hf_class, count(*) AS patients, count(*) FILTER (WHERE has_code) AS with_code,
       count(*) FILTER (WHERE has_intervention) AS with_intervention
FROM c GROUP BY hf_class
