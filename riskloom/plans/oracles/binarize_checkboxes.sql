WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT record_id, "optout_baseline", "optout_baseline_3m", "optout_baseline_6m", "cardiac_transplant_pac", "pvd_pac", "asthma_pac", "copd_pac", "osa_pac", "pht_pac", "lung_transplant_pac", "other_respiratory_pac", "cerebrovascular_pac", "dementia_pac", "hemiplegia_pac", "endocrine_pac", "metabolic_pac", "ckd_pac", "cld_pac", "haematological_pac", "gord_pac", "haem_ca_pac", "hypertension_pac", "persistent_pain_3_months", "opioids_120mg_oral", "anti_neuropathic_meds", "operation_painful_site", "pain_specialist", "stroke", "tia", "psychiatric_illness", "neuromuscular_disorder", "anaemia", "bleeding_disorder", "thromboembolic_disease", "lymphoma_icu", "leukaemia_myeloma_icu", "af_pac", "other_cardiac_pac", "current_smoker_pac", "ex_smoker_pac", "type1_pac", "hiv_pac", "rheumatoid_arthritis", "osteoarthritis_pac", "hepatitis_b_pac", "hepatitis_c_pac", "neurological_condition_pac", "ischaemic_heart_disease", "heart_failure_pac", "heart_failure_pac_powerfor", "valvular_heart_pac", "valvular_heart_disease_pac", "haemodialysis", "peritoneal_dialysis", "cancer_unspecified_pac", "cancer_localised_pac", "cancer_metastatic_pac", "symptoms_at_rest_nyha_iv", "marked_limitation_nyha_iii", "slight_limitation_nyha_ii", "orthopnoea", "pnd", "peripheral_oedema", "hypertension_treated", "hypertension_untreated", "angina_at_rest_ccs_4", "angina_with_adls_ccs_3", "angina_with_ordinary_activ", "angina_with_vigorous_activ", "m_i", "bare_metal_stent", "drug_eluting_stent", "cabg", "mitral_stenosis", "mitral_regurgitation", "aortic_regurgitation", "tricuspid_regurgitation", "type2_pac", "insulin_pac", "diet_controlled", "hypoglycaemics", "incretin_mimetics", "end_organ_damage", "epilepsy", "death_flag", "interpreter" FROM idx) UNPIVOT INCLUDE NULLS (v FOR "column" IN ("optout_baseline", "optout_baseline_3m", "optout_baseline_6m", "cardiac_transplant_pac", "pvd_pac", "asthma_pac", "copd_pac", "osa_pac", "pht_pac", "lung_transplant_pac", "other_respiratory_pac", "cerebrovascular_pac", "dementia_pac", "hemiplegia_pac", "endocrine_pac", "metabolic_pac", "ckd_pac", "cld_pac", "haematological_pac", "gord_pac", "haem_ca_pac", "hypertension_pac", "persistent_pain_3_months", "opioids_120mg_oral", "anti_neuropathic_meds", "operation_painful_site", "pain_specialist", "stroke", "tia", "psychiatric_illness", "neuromuscular_disorder", "anaemia", "bleeding_disorder", "thromboembolic_disease", "lymphoma_icu", "leukaemia_myeloma_icu", "af_pac", "other_cardiac_pac", "current_smoker_pac", "ex_smoker_pac", "type1_pac", "hiv_pac", "rheumatoid_arthritis", "osteoarthritis_pac", "hepatitis_b_pac", "hepatitis_c_pac", "neurological_condition_pac", "ischaemic_heart_disease", "heart_failure_pac", "heart_failure_pac_powerfor", "valvular_heart_pac", "valvular_heart_disease_pac", "haemodialysis", "peritoneal_dialysis", "cancer_unspecified_pac", "cancer_localised_pac", "cancer_metastatic_pac", "symptoms_at_rest_nyha_iv", "marked_limitation_nyha_iii", "slight_limitation_nyha_ii", "orthopnoea", "pnd", "peripheral_oedema", "hypertension_treated", "hypertension_untreated", "angina_at_rest_ccs_4", "angina_with_adls_ccs_3", "angina_with_ordinary_activ", "angina_with_vigorous_activ", "m_i", "bare_metal_stent", "drug_eluting_stent", "cabg", "mitral_stenosis", "mitral_regurgitation", "aortic_regurgitation", "tricuspid_regurgitation", "type2_pac", "insulin_pac", "diet_controlled", "hypoglycaemics", "incretin_mimetics", "end_organ_damage", "epilepsy", "death_flag", "interpreter"))),
only_one AS (SELECT "column" FROM long GROUP BY "column" HAVING count(DISTINCT v) = 1 AND min(v) = 1)
SELECT record_id, "column", CAST(coalesce(v, 0) AS INT) AS value FROM long WHERE "column" IN (SELECT "column" FROM only_one)
