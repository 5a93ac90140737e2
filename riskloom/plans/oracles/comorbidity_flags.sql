WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1')
SELECT record_id, 'atrial_fibrillation' AS group_name, CAST(coalesce("af_pac" = 1 OR ("atrial_fibrillation_icd" IS NOT NULL AND "atrial_fibrillation_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'cardiac_transplant' AS group_name, CAST(coalesce("cardiac_transplant_pac" = 1 OR ("cardiac_transplant_icd" IS NOT NULL AND "cardiac_transplant_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'pvd' AS group_name, CAST(coalesce("pvd_pac" = 1 OR ("pvd_icd" IS NOT NULL AND "pvd_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'other_cardiac' AS group_name, CAST(coalesce("other_cardiac_pac" = 1 OR ("chronic_cardiac_icu" IS NOT NULL AND "chronic_cardiac_icu" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'asthma' AS group_name, CAST(coalesce("asthma_pac" = 1 OR ("asthma_icd" IS NOT NULL AND "asthma_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'copd' AS group_name, CAST(coalesce("copd_pac" = 1 OR ("copd_icd" IS NOT NULL AND "copd_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'osa' AS group_name, CAST(coalesce("osa_pac" = 1 OR ("osa_icd" IS NOT NULL AND "osa_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'pht' AS group_name, CAST(coalesce("pht_pac" = 1 OR ("pht_icd" IS NOT NULL AND "pht_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'lung_transplant' AS group_name, CAST(coalesce("lung_transplant_pac" = 1 OR ("lung_transplant_icd" IS NOT NULL AND "lung_transplant_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'smoking' AS group_name, CAST(coalesce("current_smoker_pac" = 1 OR "ex_smoker_pac" = 1 OR ("smoking_icd" IS NOT NULL AND "smoking_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'other_respiratory' AS group_name, CAST(coalesce("other_respiratory_pac" = 1 OR ("other_respiratory_icd" IS NOT NULL AND "other_respiratory_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'cerebrovascular' AS group_name, CAST(coalesce("cerebrovascular_pac" = 1 OR ("cerebrovascular_icd" IS NOT NULL AND "cerebrovascular_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'dementia' AS group_name, CAST(coalesce("dementia_pac" = 1 OR ("dementia_icd" IS NOT NULL AND "dementia_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'hemiplegia' AS group_name, CAST(coalesce("hemiplegia_pac" = 1 OR ("hemiplegia_icd" IS NOT NULL AND "hemiplegia_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'endocrine' AS group_name, CAST(coalesce("endocrine_pac" = 1 OR ("endocrine_icd" IS NOT NULL AND "endocrine_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'type1_diabetes' AS group_name, CAST(coalesce("type1_pac" = 1 OR ("type1_with_icd" IS NOT NULL AND "type1_with_icd" <> '') OR ("type1_without_icd" IS NOT NULL AND "type1_without_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'metabolic' AS group_name, CAST(coalesce("metabolic_pac" = 1 OR ("metabolic_icd" IS NOT NULL AND "metabolic_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'ckd' AS group_name, CAST(coalesce("ckd_pac" = 1 OR ("ckd_icd" IS NOT NULL AND "ckd_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'cld' AS group_name, CAST(coalesce("cld_pac" = 1 OR ("cld_icd" IS NOT NULL AND "cld_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'haematological' AS group_name, CAST(coalesce("haematological_pac" = 1 OR ("haematological_icd" IS NOT NULL AND "haematological_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'hiv_aids' AS group_name, CAST(coalesce("hiv_pac" = 1 OR ("hiv_aids_icd" IS NOT NULL AND "hiv_aids_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'rheumatoid' AS group_name, CAST(coalesce("rheumatoid_arthritis" = 1 OR ("rheumatoid_ct_icd" IS NOT NULL AND "rheumatoid_ct_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'osteoarthritis' AS group_name, CAST(coalesce("osteoarthritis_pac" = 1 OR ("osteoarthritis_osteoporosis_icd" IS NOT NULL AND "osteoarthritis_osteoporosis_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'gord' AS group_name, CAST(coalesce("gord_pac" = 1 OR ("gord_icd" IS NOT NULL AND "gord_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'hepatitis' AS group_name, CAST(coalesce("hepatitis_b_pac" = 1 OR "hepatitis_c_pac" = 1 OR ("infectious_hepatitis_icd" IS NOT NULL AND "infectious_hepatitis_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'persistent_pain_3_months' AS group_name, CAST(coalesce("persistent_pain_3_months" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'opioids_120mg_oral' AS group_name, CAST(coalesce("opioids_120mg_oral" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'anti_neuropathic_meds' AS group_name, CAST(coalesce("anti_neuropathic_meds" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'operation_painful_site' AS group_name, CAST(coalesce("operation_painful_site" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'chronic_pain' AS group_name, CAST(coalesce(("chronic_pain_icd" IS NOT NULL AND "chronic_pain_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'pain_specialist' AS group_name, CAST(coalesce("pain_specialist" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'stroke' AS group_name, CAST(coalesce("stroke" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'tia' AS group_name, CAST(coalesce("tia" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'neurological_condition' AS group_name, CAST(coalesce("neurological_condition_pac" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'epilepsy' AS group_name, CAST(coalesce(("epilepsy_icd" IS NOT NULL AND "epilepsy_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'psychiatric_illness' AS group_name, CAST(coalesce("psychiatric_illness" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'neuromuscular_disorder' AS group_name, CAST(coalesce("neuromuscular_disorder" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'intellectual_development' AS group_name, CAST(coalesce(("intellectual_development" IS NOT NULL AND "intellectual_development" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'degenerative' AS group_name, CAST(coalesce(("degenerative_icd" IS NOT NULL AND "degenerative_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'congenital' AS group_name, CAST(coalesce(("congenital_icd" IS NOT NULL AND "congenital_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'organic_brain' AS group_name, CAST(coalesce(("organic_brain_icd" IS NOT NULL AND "organic_brain_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'psych' AS group_name, CAST(coalesce(("psych_icd" IS NOT NULL AND "psych_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'myocardial_ischaemia' AS group_name, CAST(coalesce(("myocardial_ischaemia_icd" IS NOT NULL AND "myocardial_ischaemia_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'myocardial_infarction' AS group_name, CAST(coalesce(("myocardial_infarction_icd" IS NOT NULL AND "myocardial_infarction_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'anaemia' AS group_name, CAST(coalesce("anaemia" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'bleeding_disorder' AS group_name, CAST(coalesce("bleeding_disorder" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'thromboembolic_disease' AS group_name, CAST(coalesce("thromboembolic_disease" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'haem_ca' AS group_name, CAST(coalesce("haem_ca_pac" = 1 OR ("haem_ca_icd" IS NOT NULL AND "haem_ca_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'lymphoma_icu' AS group_name, CAST(coalesce("lymphoma_icu" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'leukaemia_myeloma_icu' AS group_name, CAST(coalesce("leukaemia_myeloma_icu" = 1, false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'ischaemic_heart_disease' AS group_name, CAST(coalesce("ischaemic_heart_disease" = 1 OR ("ischaemic_heart_disease_icd" IS NOT NULL AND "ischaemic_heart_disease_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'heart_failure' AS group_name, CAST(coalesce("heart_failure_pac" = 1 OR "heart_failure_pac_powerfor" = 1 OR ("heart_failur_icd_10" IS NOT NULL AND "heart_failur_icd_10" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'valvular_heart' AS group_name, CAST(coalesce("valvular_heart_pac" = 1 OR "valvular_heart_disease_pac" = 1 OR ("valvular_heart_disease_icd" IS NOT NULL AND "valvular_heart_disease_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'living_alone' AS group_name, CAST(coalesce(("living_alone_icd" IS NOT NULL AND "living_alone_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'acute_renal_failure' AS group_name, CAST(coalesce(("acute_renal_failure_icd_10" IS NOT NULL AND "acute_renal_failure_icd_10" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'hypertension' AS group_name, CAST(coalesce("hypertension_pac" = 1 OR ("hypertension_icd" IS NOT NULL AND "hypertension_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'dialysis' AS group_name, CAST(coalesce("haemodialysis" = 1 OR "peritoneal_dialysis" = 1 OR ("dialysis_icd" IS NOT NULL AND "dialysis_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'cancer' AS group_name, CAST(coalesce("cancer_unspecified_pac" = 1 OR "cancer_localised_pac" = 1 OR "cancer_metastatic_pac" = 1 OR ("cancer_primary_icd" IS NOT NULL AND "cancer_primary_icd" <> '') OR ("cancer_secondary_icd" IS NOT NULL AND "cancer_secondary_icd" <> ''), false) AS INT) AS flag FROM idx
UNION ALL SELECT record_id, 'gastrointestinal' AS group_name, CAST(coalesce(("gastrointestinal_icd" IS NOT NULL AND "gastrointestinal_icd" <> ''), false) AS INT) AS flag FROM idx
