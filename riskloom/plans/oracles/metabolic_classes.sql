WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1')
SELECT record_id,
  CAST(CASE WHEN (("hypertension_treated" IS NOT NULL)) AND (("hypertension_untreated" IS NOT NULL)) THEN 0 WHEN (("hypertension_treated" IS NOT NULL)) THEN (CASE WHEN (("hypertension_icd" IS NOT NULL)) OR (("hypertension_pac" IS NOT NULL)) THEN 1 ELSE 6 END) WHEN (("hypertension_untreated" IS NOT NULL)) THEN (CASE WHEN (("hypertension_icd" IS NOT NULL)) OR (("hypertension_pac" IS NOT NULL)) THEN 2 ELSE 7 END) WHEN (("hypertension_icd" IS NOT NULL)) AND (("hypertension_pac" IS NOT NULL)) THEN 5 WHEN (("hypertension_icd" IS NOT NULL)) THEN 3 WHEN (("hypertension_pac" IS NOT NULL)) THEN 4 ELSE 0 END AS INT) AS htn_class,
  CAST(CASE WHEN (("type1_with_icd" IS NOT NULL) OR ("type1_without_icd" IS NOT NULL) OR ("type1_pac" IS NOT NULL)) AND NOT (("type2_with_icd" IS NOT NULL) OR ("type2_without_icd" IS NOT NULL) OR ("type2_pac" IS NOT NULL) OR ("type2_insulin_icd" IS NOT NULL)) AND NOT (("end_organ_damage" IS NOT NULL)) AND NOT (("insulin_pac" IS NOT NULL) OR ("diet_controlled" IS NOT NULL) OR ("hypoglycaemics" IS NOT NULL) OR ("incretin_mimetics" IS NOT NULL)) THEN 1 WHEN NOT (("type1_with_icd" IS NOT NULL) OR ("type1_without_icd" IS NOT NULL) OR ("type1_pac" IS NOT NULL)) AND (("type2_with_icd" IS NOT NULL) OR ("type2_without_icd" IS NOT NULL) OR ("type2_pac" IS NOT NULL) OR ("type2_insulin_icd" IS NOT NULL)) AND NOT (("end_organ_damage" IS NOT NULL)) AND NOT (("insulin_pac" IS NOT NULL) OR ("diet_controlled" IS NOT NULL) OR ("hypoglycaemics" IS NOT NULL) OR ("incretin_mimetics" IS NOT NULL)) THEN 2 WHEN (("type1_with_icd" IS NOT NULL) OR ("type1_without_icd" IS NOT NULL) OR ("type1_pac" IS NOT NULL)) AND (("type2_with_icd" IS NOT NULL) OR ("type2_without_icd" IS NOT NULL) OR ("type2_pac" IS NOT NULL) OR ("type2_insulin_icd" IS NOT NULL)) AND NOT (("end_organ_damage" IS NOT NULL)) AND NOT (("insulin_pac" IS NOT NULL) OR ("diet_controlled" IS NOT NULL) OR ("hypoglycaemics" IS NOT NULL) OR ("incretin_mimetics" IS NOT NULL)) THEN 3 WHEN NOT (("type1_with_icd" IS NOT NULL) OR ("type1_without_icd" IS NOT NULL) OR ("type1_pac" IS NOT NULL)) AND (("type2_with_icd" IS NOT NULL) OR ("type2_without_icd" IS NOT NULL) OR ("type2_pac" IS NOT NULL) OR ("type2_insulin_icd" IS NOT NULL)) AND (("end_organ_damage" IS NOT NULL)) AND NOT (("insulin_pac" IS NOT NULL) OR ("diet_controlled" IS NOT NULL) OR ("hypoglycaemics" IS NOT NULL) OR ("incretin_mimetics" IS NOT NULL)) THEN 4 WHEN (("type1_with_icd" IS NOT NULL) OR ("type1_without_icd" IS NOT NULL) OR ("type1_pac" IS NOT NULL)) AND NOT (("type2_with_icd" IS NOT NULL) OR ("type2_without_icd" IS NOT NULL) OR ("type2_pac" IS NOT NULL) OR ("type2_insulin_icd" IS NOT NULL)) AND (("end_organ_damage" IS NOT NULL)) AND NOT (("insulin_pac" IS NOT NULL) OR ("diet_controlled" IS NOT NULL) OR ("hypoglycaemics" IS NOT NULL) OR ("incretin_mimetics" IS NOT NULL)) THEN 5 WHEN (("type1_with_icd" IS NOT NULL) OR ("type1_without_icd" IS NOT NULL) OR ("type1_pac" IS NOT NULL)) AND (("type2_with_icd" IS NOT NULL) OR ("type2_without_icd" IS NOT NULL) OR ("type2_pac" IS NOT NULL) OR ("type2_insulin_icd" IS NOT NULL)) AND NOT (("end_organ_damage" IS NOT NULL)) AND (("insulin_pac" IS NOT NULL) OR ("diet_controlled" IS NOT NULL) OR ("hypoglycaemics" IS NOT NULL) OR ("incretin_mimetics" IS NOT NULL)) THEN 6 WHEN (("type1_with_icd" IS NOT NULL) OR ("type1_without_icd" IS NOT NULL) OR ("type1_pac" IS NOT NULL)) AND (("type2_with_icd" IS NOT NULL) OR ("type2_without_icd" IS NOT NULL) OR ("type2_pac" IS NOT NULL) OR ("type2_insulin_icd" IS NOT NULL)) AND (("end_organ_damage" IS NOT NULL)) AND NOT (("insulin_pac" IS NOT NULL) OR ("diet_controlled" IS NOT NULL) OR ("hypoglycaemics" IS NOT NULL) OR ("incretin_mimetics" IS NOT NULL)) THEN 7 WHEN (("type1_with_icd" IS NOT NULL) OR ("type1_without_icd" IS NOT NULL) OR ("type1_pac" IS NOT NULL)) AND (("type2_with_icd" IS NOT NULL) OR ("type2_without_icd" IS NOT NULL) OR ("type2_pac" IS NOT NULL) OR ("type2_insulin_icd" IS NOT NULL)) AND (("end_organ_damage" IS NOT NULL)) AND (("insulin_pac" IS NOT NULL) OR ("diet_controlled" IS NOT NULL) OR ("hypoglycaemics" IS NOT NULL) OR ("incretin_mimetics" IS NOT NULL)) THEN 8 ELSE 0 END AS INT) AS diabetes_class,
  CAST(CASE WHEN (("cancer_unspecified_pac" IS NOT NULL)) AND NOT (("cancer_primary_icd" IS NOT NULL) OR ("cancer_localised_pac" IS NOT NULL)) AND NOT (("cancer_secondary_icd" IS NOT NULL) OR ("cancer_metastatic_pac" IS NOT NULL)) THEN 1 WHEN NOT (("cancer_unspecified_pac" IS NOT NULL)) AND (("cancer_primary_icd" IS NOT NULL) OR ("cancer_localised_pac" IS NOT NULL)) AND NOT (("cancer_secondary_icd" IS NOT NULL) OR ("cancer_metastatic_pac" IS NOT NULL)) THEN 2 WHEN NOT (("cancer_unspecified_pac" IS NOT NULL)) AND NOT (("cancer_primary_icd" IS NOT NULL) OR ("cancer_localised_pac" IS NOT NULL)) AND (("cancer_secondary_icd" IS NOT NULL) OR ("cancer_metastatic_pac" IS NOT NULL)) THEN 3 WHEN NOT (("cancer_unspecified_pac" IS NOT NULL)) AND (("cancer_primary_icd" IS NOT NULL) OR ("cancer_localised_pac" IS NOT NULL)) AND (("cancer_secondary_icd" IS NOT NULL) OR ("cancer_metastatic_pac" IS NOT NULL)) THEN 4 WHEN (("cancer_unspecified_pac" IS NOT NULL)) AND (("cancer_primary_icd" IS NOT NULL) OR ("cancer_localised_pac" IS NOT NULL)) AND NOT (("cancer_secondary_icd" IS NOT NULL) OR ("cancer_metastatic_pac" IS NOT NULL)) THEN 5 WHEN (("cancer_unspecified_pac" IS NOT NULL)) AND NOT (("cancer_primary_icd" IS NOT NULL) OR ("cancer_localised_pac" IS NOT NULL)) AND (("cancer_secondary_icd" IS NOT NULL) OR ("cancer_metastatic_pac" IS NOT NULL)) THEN 6 WHEN (("cancer_unspecified_pac" IS NOT NULL)) AND (("cancer_primary_icd" IS NOT NULL) OR ("cancer_localised_pac" IS NOT NULL)) AND (("cancer_secondary_icd" IS NOT NULL) OR ("cancer_metastatic_pac" IS NOT NULL)) THEN 7 ELSE 0 END AS INT) AS cancer_class
FROM idx
