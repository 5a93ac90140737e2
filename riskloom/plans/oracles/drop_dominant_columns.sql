WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT CAST("cardiac_transplant_pac" AS BIGINT) AS "cardiac_transplant_pac", CAST("pvd_pac" AS BIGINT) AS "pvd_pac", CAST("asthma_pac" AS BIGINT) AS "asthma_pac", CAST("copd_pac" AS BIGINT) AS "copd_pac", CAST("osa_pac" AS BIGINT) AS "osa_pac", CAST("pht_pac" AS BIGINT) AS "pht_pac", CAST("lung_transplant_pac" AS BIGINT) AS "lung_transplant_pac", CAST("other_respiratory_pac" AS BIGINT) AS "other_respiratory_pac", CAST("cerebrovascular_pac" AS BIGINT) AS "cerebrovascular_pac", CAST("dementia_pac" AS BIGINT) AS "dementia_pac", CAST("hemiplegia_pac" AS BIGINT) AS "hemiplegia_pac", CAST("endocrine_pac" AS BIGINT) AS "endocrine_pac", CAST("metabolic_pac" AS BIGINT) AS "metabolic_pac", CAST("ckd_pac" AS BIGINT) AS "ckd_pac", CAST("cld_pac" AS BIGINT) AS "cld_pac", CAST("haematological_pac" AS BIGINT) AS "haematological_pac", CAST("gord_pac" AS BIGINT) AS "gord_pac", CAST("haem_ca_pac" AS BIGINT) AS "haem_ca_pac", CAST("hypertension_pac" AS BIGINT) AS "hypertension_pac", CAST("persistent_pain_3_months" AS BIGINT) AS "persistent_pain_3_months", CAST("opioids_120mg_oral" AS BIGINT) AS "opioids_120mg_oral", CAST("anti_neuropathic_meds" AS BIGINT) AS "anti_neuropathic_meds", CAST("operation_painful_site" AS BIGINT) AS "operation_painful_site", CAST("pain_specialist" AS BIGINT) AS "pain_specialist", CAST("stroke" AS BIGINT) AS "stroke", CAST("tia" AS BIGINT) AS "tia", CAST("psychiatric_illness" AS BIGINT) AS "psychiatric_illness", CAST("neuromuscular_disorder" AS BIGINT) AS "neuromuscular_disorder", CAST("anaemia" AS BIGINT) AS "anaemia", CAST("bleeding_disorder" AS BIGINT) AS "bleeding_disorder", CAST("thromboembolic_disease" AS BIGINT) AS "thromboembolic_disease", CAST("lymphoma_icu" AS BIGINT) AS "lymphoma_icu", CAST("leukaemia_myeloma_icu" AS BIGINT) AS "leukaemia_myeloma_icu", CAST("af_pac" AS BIGINT) AS "af_pac", CAST("other_cardiac_pac" AS BIGINT) AS "other_cardiac_pac", CAST("current_smoker_pac" AS BIGINT) AS "current_smoker_pac", CAST("ex_smoker_pac" AS BIGINT) AS "ex_smoker_pac", CAST("type1_pac" AS BIGINT) AS "type1_pac", CAST("hiv_pac" AS BIGINT) AS "hiv_pac", CAST("rheumatoid_arthritis" AS BIGINT) AS "rheumatoid_arthritis", CAST("osteoarthritis_pac" AS BIGINT) AS "osteoarthritis_pac", CAST("hepatitis_b_pac" AS BIGINT) AS "hepatitis_b_pac", CAST("hepatitis_c_pac" AS BIGINT) AS "hepatitis_c_pac", CAST("neurological_condition_pac" AS BIGINT) AS "neurological_condition_pac", CAST("ischaemic_heart_disease" AS BIGINT) AS "ischaemic_heart_disease", CAST("heart_failure_pac" AS BIGINT) AS "heart_failure_pac", CAST("heart_failure_pac_powerfor" AS BIGINT) AS "heart_failure_pac_powerfor", CAST("valvular_heart_pac" AS BIGINT) AS "valvular_heart_pac", CAST("valvular_heart_disease_pac" AS BIGINT) AS "valvular_heart_disease_pac", CAST("haemodialysis" AS BIGINT) AS "haemodialysis", CAST("peritoneal_dialysis" AS BIGINT) AS "peritoneal_dialysis", CAST("cancer_unspecified_pac" AS BIGINT) AS "cancer_unspecified_pac", CAST("cancer_localised_pac" AS BIGINT) AS "cancer_localised_pac", CAST("cancer_metastatic_pac" AS BIGINT) AS "cancer_metastatic_pac", CAST("symptoms_at_rest_nyha_iv" AS BIGINT) AS "symptoms_at_rest_nyha_iv", CAST("marked_limitation_nyha_iii" AS BIGINT) AS "marked_limitation_nyha_iii", CAST("slight_limitation_nyha_ii" AS BIGINT) AS "slight_limitation_nyha_ii", CAST("orthopnoea" AS BIGINT) AS "orthopnoea", CAST("pnd" AS BIGINT) AS "pnd", CAST("peripheral_oedema" AS BIGINT) AS "peripheral_oedema", CAST("hypertension_treated" AS BIGINT) AS "hypertension_treated", CAST("hypertension_untreated" AS BIGINT) AS "hypertension_untreated", CAST("angina_at_rest_ccs_4" AS BIGINT) AS "angina_at_rest_ccs_4", CAST("angina_with_adls_ccs_3" AS BIGINT) AS "angina_with_adls_ccs_3", CAST("angina_with_ordinary_activ" AS BIGINT) AS "angina_with_ordinary_activ", CAST("angina_with_vigorous_activ" AS BIGINT) AS "angina_with_vigorous_activ", CAST("m_i" AS BIGINT) AS "m_i", CAST("bare_metal_stent" AS BIGINT) AS "bare_metal_stent", CAST("drug_eluting_stent" AS BIGINT) AS "drug_eluting_stent", CAST("cabg" AS BIGINT) AS "cabg", CAST("mitral_stenosis" AS BIGINT) AS "mitral_stenosis", CAST("mitral_regurgitation" AS BIGINT) AS "mitral_regurgitation", CAST("aortic_regurgitation" AS BIGINT) AS "aortic_regurgitation", CAST("tricuspid_regurgitation" AS BIGINT) AS "tricuspid_regurgitation", CAST("type2_pac" AS BIGINT) AS "type2_pac", CAST("insulin_pac" AS BIGINT) AS "insulin_pac", CAST("diet_controlled" AS BIGINT) AS "diet_controlled", CAST("hypoglycaemics" AS BIGINT) AS "hypoglycaemics", CAST("incretin_mimetics" AS BIGINT) AS "incretin_mimetics", CAST("end_organ_damage" AS BIGINT) AS "end_organ_damage", CAST("epilepsy" AS BIGINT) AS "epilepsy", CAST("death_flag" AS BIGINT) AS "death_flag", CAST("interpreter" AS BIGINT) AS "interpreter" FROM idx) UNPIVOT INCLUDE NULLS (v FOR "column" IN ("cardiac_transplant_pac", "pvd_pac", "asthma_pac", "copd_pac", "osa_pac", "pht_pac", "lung_transplant_pac", "other_respiratory_pac", "cerebrovascular_pac", "dementia_pac", "hemiplegia_pac", "endocrine_pac", "metabolic_pac", "ckd_pac", "cld_pac", "haematological_pac", "gord_pac", "haem_ca_pac", "hypertension_pac", "persistent_pain_3_months", "opioids_120mg_oral", "anti_neuropathic_meds", "operation_painful_site", "pain_specialist", "stroke", "tia", "psychiatric_illness", "neuromuscular_disorder", "anaemia", "bleeding_disorder", "thromboembolic_disease", "lymphoma_icu", "leukaemia_myeloma_icu", "af_pac", "other_cardiac_pac", "current_smoker_pac", "ex_smoker_pac", "type1_pac", "hiv_pac", "rheumatoid_arthritis", "osteoarthritis_pac", "hepatitis_b_pac", "hepatitis_c_pac", "neurological_condition_pac", "ischaemic_heart_disease", "heart_failure_pac", "heart_failure_pac_powerfor", "valvular_heart_pac", "valvular_heart_disease_pac", "haemodialysis", "peritoneal_dialysis", "cancer_unspecified_pac", "cancer_localised_pac", "cancer_metastatic_pac", "symptoms_at_rest_nyha_iv", "marked_limitation_nyha_iii", "slight_limitation_nyha_ii", "orthopnoea", "pnd", "peripheral_oedema", "hypertension_treated", "hypertension_untreated", "angina_at_rest_ccs_4", "angina_with_adls_ccs_3", "angina_with_ordinary_activ", "angina_with_vigorous_activ", "m_i", "bare_metal_stent", "drug_eluting_stent", "cabg", "mitral_stenosis", "mitral_regurgitation", "aortic_regurgitation", "tricuspid_regurgitation", "type2_pac", "insulin_pac", "diet_controlled", "hypoglycaemics", "incretin_mimetics", "end_organ_damage", "epilepsy", "death_flag", "interpreter"))),
names AS (SELECT DISTINCT "column" FROM long),
counts AS (SELECT "column", v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY "column", v),
ranked AS (SELECT "column", n, row_number() OVER (PARTITION BY "column" ORDER BY n DESC) AS rk FROM counts),
stats AS (SELECT "column", max(n) FILTER (WHERE rk = 1) AS top, max(n) FILTER (WHERE rk = 2) AS second,
                 count(*) AS distinct_n, sum(n) AS nonnull FROM ranked GROUP BY "column"),
full_stats AS (SELECT names."column", top, second, coalesce(distinct_n, 0) AS distinct_n, nonnull FROM names LEFT JOIN stats USING ("column"))
SELECT "column", CAST(top AS DOUBLE) / nonnull AS top_share,
       distinct_n < 2 OR coalesce(CAST(top AS DOUBLE) / nonnull > 0.90, true) AS dropped
FROM full_stats
