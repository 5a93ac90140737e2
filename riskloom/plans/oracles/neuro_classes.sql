WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1')
SELECT record_id,
  CAST(CASE WHEN (("stroke" IS NOT NULL)) AND (("tia" IS NOT NULL)) THEN 7 WHEN (("stroke" IS NOT NULL)) THEN 5 WHEN (("tia" IS NOT NULL)) THEN 6 WHEN (("stroke" IS NOT NULL) OR ("tia" IS NOT NULL) OR ("cerebrovascular_icd" IS NOT NULL) OR ("cerebrovascular_pac" IS NOT NULL) OR ("hemiplegia_icd" IS NOT NULL) OR ("hemiplegia_pac" IS NOT NULL)) THEN 1 ELSE 0 END AS INT) AS cerebrovascular_class,
  CAST(CASE WHEN (("epilepsy" IS NOT NULL) OR ("epilepsy_icd" IS NOT NULL)) AND (("neuromuscular_disorder" IS NOT NULL)) THEN 7 WHEN (("epilepsy" IS NOT NULL) OR ("epilepsy_icd" IS NOT NULL)) THEN 5 WHEN (("neuromuscular_disorder" IS NOT NULL)) THEN 6 WHEN (("epilepsy" IS NOT NULL) OR ("epilepsy_icd" IS NOT NULL) OR ("neuromuscular_disorder" IS NOT NULL) OR ("neurological_condition_pac" IS NOT NULL)) THEN 1 ELSE 0 END AS INT) AS neurological_class,
  CAST(CASE WHEN (("degenerative_icd" IS NOT NULL)) AND (("dementia_icd" IS NOT NULL) OR ("dementia_pac" IS NOT NULL)) THEN 7 WHEN (("degenerative_icd" IS NOT NULL)) THEN 5 WHEN (("dementia_icd" IS NOT NULL) OR ("dementia_pac" IS NOT NULL)) THEN 6 WHEN (("degenerative_icd" IS NOT NULL) OR ("dementia_icd" IS NOT NULL) OR ("dementia_pac" IS NOT NULL) OR ("congenital_icd" IS NOT NULL) OR ("organic_brain_icd" IS NOT NULL)) THEN 1 ELSE 0 END AS INT) AS brain_condition_class
FROM idx
