WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT CAST("optout_baseline" AS VARCHAR) AS "optout_baseline", CAST("optout_baseline_3m" AS VARCHAR) AS "optout_baseline_3m", CAST("optout_baseline_6m" AS VARCHAR) AS "optout_baseline_6m", CAST("cardiac_transplant_pac" AS VARCHAR) AS "cardiac_transplant_pac", CAST("pvd_pac" AS VARCHAR) AS "pvd_pac", CAST("asthma_pac" AS VARCHAR) AS "asthma_pac", CAST("copd_pac" AS VARCHAR) AS "copd_pac", CAST("osa_pac" AS VARCHAR) AS "osa_pac", CAST("pht_pac" AS VARCHAR) AS "pht_pac", CAST("lung_transplant_pac" AS VARCHAR) AS "lung_transplant_pac", CAST("other_respiratory_pac" AS VARCHAR) AS "other_respiratory_pac", CAST("cerebrovascular_pac" AS VARCHAR) AS "cerebrovascular_pac", CAST("dementia_pac" AS VARCHAR) AS "dementia_pac", CAST("hemiplegia_pac" AS VARCHAR) AS "hemiplegia_pac", CAST("endocrine_pac" AS VARCHAR) AS "endocrine_pac", CAST("metabolic_pac" AS VARCHAR) AS "metabolic_pac", CAST("ckd_pac" AS VARCHAR) AS "ckd_pac", CAST("cld_pac" AS VARCHAR) AS "cld_pac", CAST("haematological_pac" AS VARCHAR) AS "haematological_pac", CAST("gord_pac" AS VARCHAR) AS "gord_pac", CAST("haem_ca_pac" AS VARCHAR) AS "haem_ca_pac", CAST("hypertension_pac" AS VARCHAR) AS "hypertension_pac", CAST("persistent_pain_3_months" AS VARCHAR) AS "persistent_pain_3_months", CAST("opioids_120mg_oral" AS VARCHAR) AS "opioids_120mg_oral", CAST("anti_neuropathic_meds" AS VARCHAR) AS "anti_neuropathic_meds", CAST("operation_painful_site" AS VARCHAR) AS "operation_painful_site", CAST("pain_specialist" AS VARCHAR) AS "pain_specialist", CAST("stroke" AS VARCHAR) AS "stroke", CAST("tia" AS VARCHAR) AS "tia", CAST("psychiatric_illness" AS VARCHAR) AS "psychiatric_illness", CAST("neuromuscular_disorder" AS VARCHAR) AS "neuromuscular_disorder", CAST("anaemia" AS VARCHAR) AS "anaemia", CAST("bleeding_disorder" AS VARCHAR) AS "bleeding_disorder", CAST("thromboembolic_disease" AS VARCHAR) AS "thromboembolic_disease", CAST("lymphoma_icu" AS VARCHAR) AS "lymphoma_icu", CAST("leukaemia_myeloma_icu" AS VARCHAR) AS "leukaemia_myeloma_icu", CAST("af_pac" AS VARCHAR) AS "af_pac", CAST("other_cardiac_pac" AS VARCHAR) AS "other_cardiac_pac", CAST("current_smoker_pac" AS VARCHAR) AS "current_smoker_pac", CAST("ex_smoker_pac" AS VARCHAR) AS "ex_smoker_pac", CAST("type1_pac" AS VARCHAR) AS "type1_pac", CAST("hiv_pac" AS VARCHAR) AS "hiv_pac", CAST("rheumatoid_arthritis" AS VARCHAR) AS "rheumatoid_arthritis", CAST("osteoarthritis_pac" AS VARCHAR) AS "osteoarthritis_pac", CAST("hepatitis_b_pac" AS VARCHAR) AS "hepatitis_b_pac", CAST("hepatitis_c_pac" AS VARCHAR) AS "hepatitis_c_pac", CAST("neurological_condition_pac" AS VARCHAR) AS "neurological_condition_pac", CAST("ischaemic_heart_disease" AS VARCHAR) AS "ischaemic_heart_disease", CAST("heart_failure_pac" AS VARCHAR) AS "heart_failure_pac", CAST("heart_failure_pac_powerfor" AS VARCHAR) AS "heart_failure_pac_powerfor", CAST("valvular_heart_pac" AS VARCHAR) AS "valvular_heart_pac", CAST("valvular_heart_disease_pac" AS VARCHAR) AS "valvular_heart_disease_pac", CAST("haemodialysis" AS VARCHAR) AS "haemodialysis", CAST("peritoneal_dialysis" AS VARCHAR) AS "peritoneal_dialysis", CAST("cancer_unspecified_pac" AS VARCHAR) AS "cancer_unspecified_pac", CAST("cancer_localised_pac" AS VARCHAR) AS "cancer_localised_pac", CAST("cancer_metastatic_pac" AS VARCHAR) AS "cancer_metastatic_pac", CAST("symptoms_at_rest_nyha_iv" AS VARCHAR) AS "symptoms_at_rest_nyha_iv", CAST("marked_limitation_nyha_iii" AS VARCHAR) AS "marked_limitation_nyha_iii", CAST("slight_limitation_nyha_ii" AS VARCHAR) AS "slight_limitation_nyha_ii", CAST("orthopnoea" AS VARCHAR) AS "orthopnoea", CAST("pnd" AS VARCHAR) AS "pnd", CAST("peripheral_oedema" AS VARCHAR) AS "peripheral_oedema", CAST("hypertension_treated" AS VARCHAR) AS "hypertension_treated", CAST("hypertension_untreated" AS VARCHAR) AS "hypertension_untreated", CAST("angina_at_rest_ccs_4" AS VARCHAR) AS "angina_at_rest_ccs_4", CAST("angina_with_adls_ccs_3" AS VARCHAR) AS "angina_with_adls_ccs_3", CAST("angina_with_ordinary_activ" AS VARCHAR) AS "angina_with_ordinary_activ", CAST("angina_with_vigorous_activ" AS VARCHAR) AS "angina_with_vigorous_activ", CAST("m_i" AS VARCHAR) AS "m_i", CAST("bare_metal_stent" AS VARCHAR) AS "bare_metal_stent", CAST("drug_eluting_stent" AS VARCHAR) AS "drug_eluting_stent", CAST("cabg" AS VARCHAR) AS "cabg", CAST("mitral_stenosis" AS VARCHAR) AS "mitral_stenosis", CAST("mitral_regurgitation" AS VARCHAR) AS "mitral_regurgitation", CAST("aortic_regurgitation" AS VARCHAR) AS "aortic_regurgitation", CAST("tricuspid_regurgitation" AS VARCHAR) AS "tricuspid_regurgitation", CAST("type2_pac" AS VARCHAR) AS "type2_pac", CAST("insulin_pac" AS VARCHAR) AS "insulin_pac", CAST("diet_controlled" AS VARCHAR) AS "diet_controlled", CAST("hypoglycaemics" AS VARCHAR) AS "hypoglycaemics", CAST("incretin_mimetics" AS VARCHAR) AS "incretin_mimetics", CAST("end_organ_damage" AS VARCHAR) AS "end_organ_damage", CAST("epilepsy" AS VARCHAR) AS "epilepsy", CAST("death_flag" AS VARCHAR) AS "death_flag", CAST("interpreter" AS VARCHAR) AS "interpreter", CAST("primary_procedure" AS VARCHAR) AS "primary_procedure", CAST("gender" AS VARCHAR) AS "gender", CAST("schedule_priority" AS VARCHAR) AS "schedule_priority", CAST("drg_code" AS VARCHAR) AS "drg_code", CAST("icd_prim_code" AS VARCHAR) AS "icd_prim_code", CAST("albumin" AS VARCHAR) AS "albumin", CAST("potassium" AS VARCHAR) AS "potassium", CAST("inr" AS VARCHAR) AS "inr", CAST("fibrinogen" AS VARCHAR) AS "fibrinogen", CAST("asa" AS VARCHAR) AS "asa", CAST("sas_score" AS VARCHAR) AS "sas_score", CAST("days_surgery_discharge" AS VARCHAR) AS "days_surgery_discharge", CAST("duration_of_procedure" AS VARCHAR) AS "duration_of_procedure", CAST("duration_of_time_in_recove" AS VARCHAR) AS "duration_of_time_in_recove", CAST("icu_admission_date_and_tim" AS VARCHAR) AS "icu_admission_date_and_tim", CAST("date_of_hospital_admission" AS VARCHAR) AS "date_of_hospital_admission", CAST("readmission_date" AS VARCHAR) AS "readmission_date", CAST("readmission_date_2" AS VARCHAR) AS "readmission_date_2", CAST("readmission_date_3" AS VARCHAR) AS "readmission_date_3", CAST("readmission_date_4" AS VARCHAR) AS "readmission_date_4", CAST("readmission_date_5" AS VARCHAR) AS "readmission_date_5", CAST("cardiac_transplant_icd" AS VARCHAR) AS "cardiac_transplant_icd", CAST("pvd_icd" AS VARCHAR) AS "pvd_icd", CAST("asthma_icd" AS VARCHAR) AS "asthma_icd", CAST("copd_icd" AS VARCHAR) AS "copd_icd", CAST("osa_icd" AS VARCHAR) AS "osa_icd", CAST("pht_icd" AS VARCHAR) AS "pht_icd", CAST("lung_transplant_icd" AS VARCHAR) AS "lung_transplant_icd", CAST("other_respiratory_icd" AS VARCHAR) AS "other_respiratory_icd", CAST("cerebrovascular_icd" AS VARCHAR) AS "cerebrovascular_icd", CAST("dementia_icd" AS VARCHAR) AS "dementia_icd", CAST("hemiplegia_icd" AS VARCHAR) AS "hemiplegia_icd", CAST("endocrine_icd" AS VARCHAR) AS "endocrine_icd", CAST("metabolic_icd" AS VARCHAR) AS "metabolic_icd", CAST("ckd_icd" AS VARCHAR) AS "ckd_icd", CAST("cld_icd" AS VARCHAR) AS "cld_icd", CAST("haematological_icd" AS VARCHAR) AS "haematological_icd", CAST("gord_icd" AS VARCHAR) AS "gord_icd", CAST("haem_ca_icd" AS VARCHAR) AS "haem_ca_icd", CAST("hypertension_icd" AS VARCHAR) AS "hypertension_icd", CAST("chronic_pain_icd" AS VARCHAR) AS "chronic_pain_icd", CAST("epilepsy_icd" AS VARCHAR) AS "epilepsy_icd", CAST("degenerative_icd" AS VARCHAR) AS "degenerative_icd", CAST("congenital_icd" AS VARCHAR) AS "congenital_icd", CAST("organic_brain_icd" AS VARCHAR) AS "organic_brain_icd", CAST("psych_icd" AS VARCHAR) AS "psych_icd", CAST("myocardial_ischaemia_icd" AS VARCHAR) AS "myocardial_ischaemia_icd", CAST("myocardial_infarction_icd" AS VARCHAR) AS "myocardial_infarction_icd", CAST("living_alone_icd" AS VARCHAR) AS "living_alone_icd", CAST("gastrointestinal_icd" AS VARCHAR) AS "gastrointestinal_icd", CAST("atrial_fibrillation_icd" AS VARCHAR) AS "atrial_fibrillation_icd", CAST("chronic_cardiac_icu" AS VARCHAR) AS "chronic_cardiac_icu", CAST("smoking_icd" AS VARCHAR) AS "smoking_icd", CAST("type1_with_icd" AS VARCHAR) AS "type1_with_icd", CAST("type1_without_icd" AS VARCHAR) AS "type1_without_icd", CAST("hiv_aids_icd" AS VARCHAR) AS "hiv_aids_icd", CAST("rheumatoid_ct_icd" AS VARCHAR) AS "rheumatoid_ct_icd", CAST("osteoarthritis_osteoporosis_icd" AS VARCHAR) AS "osteoarthritis_osteoporosis_icd", CAST("infectious_hepatitis_icd" AS VARCHAR) AS "infectious_hepatitis_icd", CAST("intellectual_development" AS VARCHAR) AS "intellectual_development", CAST("ischaemic_heart_disease_icd" AS VARCHAR) AS "ischaemic_heart_disease_icd", CAST("heart_failur_icd_10" AS VARCHAR) AS "heart_failur_icd_10", CAST("valvular_heart_disease_icd" AS VARCHAR) AS "valvular_heart_disease_icd", CAST("acute_renal_failure_icd_10" AS VARCHAR) AS "acute_renal_failure_icd_10", CAST("dialysis_icd" AS VARCHAR) AS "dialysis_icd", CAST("cancer_primary_icd" AS VARCHAR) AS "cancer_primary_icd", CAST("cancer_secondary_icd" AS VARCHAR) AS "cancer_secondary_icd", CAST("type2_with_icd" AS VARCHAR) AS "type2_with_icd", CAST("type2_without_icd" AS VARCHAR) AS "type2_without_icd", CAST("type2_insulin_icd" AS VARCHAR) AS "type2_insulin_icd", CAST("mrn" AS VARCHAR) AS "mrn", CAST("admission_id" AS VARCHAR) AS "admission_id", CAST("surname" AS VARCHAR) AS "surname", CAST("first_name" AS VARCHAR) AS "first_name", CAST("dob" AS VARCHAR) AS "dob", CAST("marital_status" AS VARCHAR) AS "marital_status", CAST("pcode" AS VARCHAR) AS "pcode", CAST("language" AS VARCHAR) AS "language", CAST("phone1" AS VARCHAR) AS "phone1", CAST("email" AS VARCHAR) AS "email", CAST("gp_name" AS VARCHAR) AS "gp_name" FROM idx) UNPIVOT INCLUDE NULLS (v FOR "column" IN ("optout_baseline", "optout_baseline_3m", "optout_baseline_6m", "cardiac_transplant_pac", "pvd_pac", "asthma_pac", "copd_pac", "osa_pac", "pht_pac", "lung_transplant_pac", "other_respiratory_pac", "cerebrovascular_pac", "dementia_pac", "hemiplegia_pac", "endocrine_pac", "metabolic_pac", "ckd_pac", "cld_pac", "haematological_pac", "gord_pac", "haem_ca_pac", "hypertension_pac", "persistent_pain_3_months", "opioids_120mg_oral", "anti_neuropathic_meds", "operation_painful_site", "pain_specialist", "stroke", "tia", "psychiatric_illness", "neuromuscular_disorder", "anaemia", "bleeding_disorder", "thromboembolic_disease", "lymphoma_icu", "leukaemia_myeloma_icu", "af_pac", "other_cardiac_pac", "current_smoker_pac", "ex_smoker_pac", "type1_pac", "hiv_pac", "rheumatoid_arthritis", "osteoarthritis_pac", "hepatitis_b_pac", "hepatitis_c_pac", "neurological_condition_pac", "ischaemic_heart_disease", "heart_failure_pac", "heart_failure_pac_powerfor", "valvular_heart_pac", "valvular_heart_disease_pac", "haemodialysis", "peritoneal_dialysis", "cancer_unspecified_pac", "cancer_localised_pac", "cancer_metastatic_pac", "symptoms_at_rest_nyha_iv", "marked_limitation_nyha_iii", "slight_limitation_nyha_ii", "orthopnoea", "pnd", "peripheral_oedema", "hypertension_treated", "hypertension_untreated", "angina_at_rest_ccs_4", "angina_with_adls_ccs_3", "angina_with_ordinary_activ", "angina_with_vigorous_activ", "m_i", "bare_metal_stent", "drug_eluting_stent", "cabg", "mitral_stenosis", "mitral_regurgitation", "aortic_regurgitation", "tricuspid_regurgitation", "type2_pac", "insulin_pac", "diet_controlled", "hypoglycaemics", "incretin_mimetics", "end_organ_damage", "epilepsy", "death_flag", "interpreter", "primary_procedure", "gender", "schedule_priority", "drg_code", "icd_prim_code", "albumin", "potassium", "inr", "fibrinogen", "asa", "sas_score", "days_surgery_discharge", "duration_of_procedure", "duration_of_time_in_recove", "icu_admission_date_and_tim", "date_of_hospital_admission", "readmission_date", "readmission_date_2", "readmission_date_3", "readmission_date_4", "readmission_date_5", "cardiac_transplant_icd", "pvd_icd", "asthma_icd", "copd_icd", "osa_icd", "pht_icd", "lung_transplant_icd", "other_respiratory_icd", "cerebrovascular_icd", "dementia_icd", "hemiplegia_icd", "endocrine_icd", "metabolic_icd", "ckd_icd", "cld_icd", "haematological_icd", "gord_icd", "haem_ca_icd", "hypertension_icd", "chronic_pain_icd", "epilepsy_icd", "degenerative_icd", "congenital_icd", "organic_brain_icd", "psych_icd", "myocardial_ischaemia_icd", "myocardial_infarction_icd", "living_alone_icd", "gastrointestinal_icd", "atrial_fibrillation_icd", "chronic_cardiac_icu", "smoking_icd", "type1_with_icd", "type1_without_icd", "hiv_aids_icd", "rheumatoid_ct_icd", "osteoarthritis_osteoporosis_icd", "infectious_hepatitis_icd", "intellectual_development", "ischaemic_heart_disease_icd", "heart_failur_icd_10", "valvular_heart_disease_icd", "acute_renal_failure_icd_10", "dialysis_icd", "cancer_primary_icd", "cancer_secondary_icd", "type2_with_icd", "type2_without_icd", "type2_insulin_icd", "mrn", "admission_id", "surname", "first_name", "dob", "marital_status", "pcode", "language", "phone1", "email", "gp_name")))
SELECT "column", count(DISTINCT v) AS "distinct", count(DISTINCT v) <= 1 AS dropped FROM long GROUP BY "column"
