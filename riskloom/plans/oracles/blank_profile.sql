WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT CAST("primary_procedure" AS VARCHAR) AS "primary_procedure", CAST("gender" AS VARCHAR) AS "gender", CAST("schedule_priority" AS VARCHAR) AS "schedule_priority", CAST("drg_code" AS VARCHAR) AS "drg_code", CAST("icd_prim_code" AS VARCHAR) AS "icd_prim_code", CAST("albumin" AS VARCHAR) AS "albumin", CAST("potassium" AS VARCHAR) AS "potassium", CAST("inr" AS VARCHAR) AS "inr", CAST("fibrinogen" AS VARCHAR) AS "fibrinogen", CAST("asa" AS VARCHAR) AS "asa", CAST("sas_score" AS VARCHAR) AS "sas_score", CAST("days_surgery_discharge" AS VARCHAR) AS "days_surgery_discharge", CAST("duration_of_procedure" AS VARCHAR) AS "duration_of_procedure", CAST("duration_of_time_in_recove" AS VARCHAR) AS "duration_of_time_in_recove", CAST("icu_admission_date_and_tim" AS VARCHAR) AS "icu_admission_date_and_tim", CAST("date_of_hospital_admission" AS VARCHAR) AS "date_of_hospital_admission", CAST("readmission_date" AS VARCHAR) AS "readmission_date", CAST("readmission_date_2" AS VARCHAR) AS "readmission_date_2", CAST("readmission_date_3" AS VARCHAR) AS "readmission_date_3", CAST("readmission_date_4" AS VARCHAR) AS "readmission_date_4", CAST("readmission_date_5" AS VARCHAR) AS "readmission_date_5", CAST("cardiac_transplant_icd" AS VARCHAR) AS "cardiac_transplant_icd", CAST("pvd_icd" AS VARCHAR) AS "pvd_icd", CAST("asthma_icd" AS VARCHAR) AS "asthma_icd", CAST("copd_icd" AS VARCHAR) AS "copd_icd", CAST("osa_icd" AS VARCHAR) AS "osa_icd", CAST("pht_icd" AS VARCHAR) AS "pht_icd", CAST("lung_transplant_icd" AS VARCHAR) AS "lung_transplant_icd", CAST("other_respiratory_icd" AS VARCHAR) AS "other_respiratory_icd", CAST("cerebrovascular_icd" AS VARCHAR) AS "cerebrovascular_icd", CAST("dementia_icd" AS VARCHAR) AS "dementia_icd", CAST("hemiplegia_icd" AS VARCHAR) AS "hemiplegia_icd", CAST("endocrine_icd" AS VARCHAR) AS "endocrine_icd", CAST("metabolic_icd" AS VARCHAR) AS "metabolic_icd", CAST("ckd_icd" AS VARCHAR) AS "ckd_icd", CAST("cld_icd" AS VARCHAR) AS "cld_icd", CAST("haematological_icd" AS VARCHAR) AS "haematological_icd", CAST("gord_icd" AS VARCHAR) AS "gord_icd", CAST("haem_ca_icd" AS VARCHAR) AS "haem_ca_icd", CAST("hypertension_icd" AS VARCHAR) AS "hypertension_icd", CAST("chronic_pain_icd" AS VARCHAR) AS "chronic_pain_icd", CAST("epilepsy_icd" AS VARCHAR) AS "epilepsy_icd", CAST("degenerative_icd" AS VARCHAR) AS "degenerative_icd", CAST("congenital_icd" AS VARCHAR) AS "congenital_icd", CAST("organic_brain_icd" AS VARCHAR) AS "organic_brain_icd", CAST("psych_icd" AS VARCHAR) AS "psych_icd", CAST("myocardial_ischaemia_icd" AS VARCHAR) AS "myocardial_ischaemia_icd", CAST("myocardial_infarction_icd" AS VARCHAR) AS "myocardial_infarction_icd", CAST("living_alone_icd" AS VARCHAR) AS "living_alone_icd", CAST("gastrointestinal_icd" AS VARCHAR) AS "gastrointestinal_icd", CAST("atrial_fibrillation_icd" AS VARCHAR) AS "atrial_fibrillation_icd", CAST("chronic_cardiac_icu" AS VARCHAR) AS "chronic_cardiac_icu", CAST("smoking_icd" AS VARCHAR) AS "smoking_icd", CAST("type1_with_icd" AS VARCHAR) AS "type1_with_icd", CAST("type1_without_icd" AS VARCHAR) AS "type1_without_icd", CAST("hiv_aids_icd" AS VARCHAR) AS "hiv_aids_icd", CAST("rheumatoid_ct_icd" AS VARCHAR) AS "rheumatoid_ct_icd", CAST("osteoarthritis_osteoporosis_icd" AS VARCHAR) AS "osteoarthritis_osteoporosis_icd", CAST("infectious_hepatitis_icd" AS VARCHAR) AS "infectious_hepatitis_icd", CAST("intellectual_development" AS VARCHAR) AS "intellectual_development", CAST("ischaemic_heart_disease_icd" AS VARCHAR) AS "ischaemic_heart_disease_icd", CAST("heart_failur_icd_10" AS VARCHAR) AS "heart_failur_icd_10", CAST("valvular_heart_disease_icd" AS VARCHAR) AS "valvular_heart_disease_icd", CAST("acute_renal_failure_icd_10" AS VARCHAR) AS "acute_renal_failure_icd_10", CAST("dialysis_icd" AS VARCHAR) AS "dialysis_icd", CAST("cancer_primary_icd" AS VARCHAR) AS "cancer_primary_icd", CAST("cancer_secondary_icd" AS VARCHAR) AS "cancer_secondary_icd", CAST("type2_with_icd" AS VARCHAR) AS "type2_with_icd", CAST("type2_without_icd" AS VARCHAR) AS "type2_without_icd", CAST("type2_insulin_icd" AS VARCHAR) AS "type2_insulin_icd", CAST("mrn" AS VARCHAR) AS "mrn", CAST("admission_id" AS VARCHAR) AS "admission_id", CAST("surname" AS VARCHAR) AS "surname", CAST("first_name" AS VARCHAR) AS "first_name", CAST("dob" AS VARCHAR) AS "dob", CAST("marital_status" AS VARCHAR) AS "marital_status", CAST("pcode" AS VARCHAR) AS "pcode", CAST("language" AS VARCHAR) AS "language", CAST("phone1" AS VARCHAR) AS "phone1", CAST("email" AS VARCHAR) AS "email", CAST("gp_name" AS VARCHAR) AS "gp_name" FROM idx) UNPIVOT INCLUDE NULLS (v FOR "column" IN ("primary_procedure", "gender", "schedule_priority", "drg_code", "icd_prim_code", "albumin", "potassium", "inr", "fibrinogen", "asa", "sas_score", "days_surgery_discharge", "duration_of_procedure", "duration_of_time_in_recove", "icu_admission_date_and_tim", "date_of_hospital_admission", "readmission_date", "readmission_date_2", "readmission_date_3", "readmission_date_4", "readmission_date_5", "cardiac_transplant_icd", "pvd_icd", "asthma_icd", "copd_icd", "osa_icd", "pht_icd", "lung_transplant_icd", "other_respiratory_icd", "cerebrovascular_icd", "dementia_icd", "hemiplegia_icd", "endocrine_icd", "metabolic_icd", "ckd_icd", "cld_icd", "haematological_icd", "gord_icd", "haem_ca_icd", "hypertension_icd", "chronic_pain_icd", "epilepsy_icd", "degenerative_icd", "congenital_icd", "organic_brain_icd", "psych_icd", "myocardial_ischaemia_icd", "myocardial_infarction_icd", "living_alone_icd", "gastrointestinal_icd", "atrial_fibrillation_icd", "chronic_cardiac_icu", "smoking_icd", "type1_with_icd", "type1_without_icd", "hiv_aids_icd", "rheumatoid_ct_icd", "osteoarthritis_osteoporosis_icd", "infectious_hepatitis_icd", "intellectual_development", "ischaemic_heart_disease_icd", "heart_failur_icd_10", "valvular_heart_disease_icd", "acute_renal_failure_icd_10", "dialysis_icd", "cancer_primary_icd", "cancer_secondary_icd", "type2_with_icd", "type2_without_icd", "type2_insulin_icd", "mrn", "admission_id", "surname", "first_name", "dob", "marital_status", "pcode", "language", "phone1", "email", "gp_name")))
SELECT "column", count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE v = '') AS empty,
       count(*) FILTER (WHERE v = ' ') AS space, count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND v <> ' ') AS valid,
       100.0 * count(*) FILTER (WHERE v IS NULL OR v = '' OR v = ' ') / count(*) AS missing_pct
FROM long GROUP BY "column"
