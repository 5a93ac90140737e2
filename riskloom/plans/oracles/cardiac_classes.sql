WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1')
SELECT record_id,
  CAST(CASE WHEN ((NULLIF(CAST("symptoms_at_rest_nyha_iv" AS VARCHAR), '') IS NOT NULL)) THEN 4 WHEN ((NULLIF(CAST("marked_limitation_nyha_iii" AS VARCHAR), '') IS NOT NULL)) THEN 3 WHEN ((NULLIF(CAST("slight_limitation_nyha_ii" AS VARCHAR), '') IS NOT NULL)) THEN 2 WHEN ((NULLIF(CAST("heart_failur_icd_10" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("heart_failure_pac" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("heart_failure_pac_powerfor" AS VARCHAR), '') IS NOT NULL)) THEN 1 WHEN ((NULLIF(CAST("orthopnoea" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("pnd" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("peripheral_oedema" AS VARCHAR), '') IS NOT NULL)) THEN 5 ELSE 0 END AS INT) AS hf_class,
  CAST(CASE WHEN ((NULLIF(CAST("angina_at_rest_ccs_4" AS VARCHAR), '') IS NOT NULL)) THEN 4 WHEN ((NULLIF(CAST("angina_with_adls_ccs_3" AS VARCHAR), '') IS NOT NULL)) THEN 3 WHEN ((NULLIF(CAST("angina_with_ordinary_activ" AS VARCHAR), '') IS NOT NULL)) THEN 2 WHEN ((NULLIF(CAST("angina_with_vigorous_activ" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("ischaemic_heart_disease_icd" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("ischaemic_heart_disease" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("m_i" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("bare_metal_stent" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("drug_eluting_stent" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("cabg" AS VARCHAR), '') IS NOT NULL)) THEN 1 ELSE 0 END AS INT) AS ihd_class,
  CAST(CASE WHEN (CAST(((NULLIF(CAST("mitral_stenosis" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("mitral_regurgitation" AS VARCHAR), '') IS NOT NULL)) AS INT) + CAST(((NULLIF(CAST("aortic_regurgitation" AS VARCHAR), '') IS NOT NULL)) AS INT) + CAST(((NULLIF(CAST("tricuspid_regurgitation" AS VARCHAR), '') IS NOT NULL)) AS INT)) >= 2 THEN 4 WHEN (CAST(((NULLIF(CAST("mitral_stenosis" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("mitral_regurgitation" AS VARCHAR), '') IS NOT NULL)) AS INT) + CAST(((NULLIF(CAST("aortic_regurgitation" AS VARCHAR), '') IS NOT NULL)) AS INT) + CAST(((NULLIF(CAST("tricuspid_regurgitation" AS VARCHAR), '') IS NOT NULL)) AS INT)) = 1 THEN 3 WHEN ((NULLIF(CAST("valvular_heart_disease_icd" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("valvular_heart_pac" AS VARCHAR), '') IS NOT NULL) OR (NULLIF(CAST("valvular_heart_disease_pac" AS VARCHAR), '') IS NOT NULL)) THEN 2 ELSE 0 END AS INT) AS valve_class
FROM idx
