"""Clinical presets: the column lists, thresholds and vocabularies of the surgical registry.

Operators elsewhere take column names and thresholds as arguments; this module is the one
place where the registry's own names live, so a different registry only needs a new preset.
"""

from __future__ import annotations

KEY = "record_id"
EVENT = "redcap_event_name"
SITE = "redcap_data_access_group"
EXPORTED_AT = "exported_at"

# Visit (event) names of the registry export.
INDEX_EVENT = "index_surgery_arm_1"
MONTH3_EVENT = "3months_arm_1"
MONTH6_EVENT = "6months_arm_1"
MONTH12_EVENT = "12months_arm_1"
KNOWN_EVENTS = (INDEX_EVENT, MONTH3_EVENT, MONTH6_EVENT, MONTH12_EVENT)

# Opt-out checkboxes; a 1 on any visit removes the patient.
OPTOUT_COLUMNS = ("optout_baseline", "optout_baseline_3m", "optout_baseline_6m")

# Procedures (lower-cased, untrimmed) that take a patient out of the surgical cohort.
EXCLUDED_PROCEDURES = ("gastroscopy", "colonoscopy", "bronchoscopy", "flexi cystoscopy")

# Questionnaire (WHODAS 12-item) columns per visit.
ITEMS_BASELINE = tuple(f"s{i}" for i in range(1, 13))
ITEMS_90 = tuple(f"s{i}_90" for i in range(1, 13))
ITEMS_180 = tuple(f"s{i}_180" for i in range(1, 13))
QUESTIONNAIRE_MAX = 60.0  # 12 items scored 0..5

# Admission and readmission date-time text columns (day-first).
ADMISSION_DATE = "date_of_hospital_admission"
ICU_DATE = "icu_admission_date_and_tim"
READMISSION_DATES = (
    "readmission_date",
    "readmission_date_2",
    "readmission_date_3",
    "readmission_date_4",
    "readmission_date_5",
)
DATE_COLUMNS = (ADMISSION_DATE, ICU_DATE) + READMISSION_DATES

# Outcome thresholds.
DD_HORIZONS = (90, 180)
DD_SCORE_RISE = 5.0
DD_SCORE_LEVEL = 16.0
READMISSION_DAYS = 180
# Length-of-stay cut-offs by age band: (lower age bound, stay must exceed).
LOS_BANDS = ((None, 5.0), (71.0, 6.0), (79.0, 6.0), (88.0, 7.0))
AGE_BANDS = (("[0,71)", 0.0, 71.0), ("[71,79)", 71.0, 79.0), ("[79,88)", 79.0, 88.0), ("[88,∞)", 88.0, None))

# Labels as written in the label file, and the name the outcome table uses for each.
LABEL_FILE_COLUMNS = ("dd_3month", "dd_6month", "los_target", "readmission_180")
TARGETS = ("dd_3month", "dd_6month", "los_target", "180_readmission")
TARGET_TO_LABEL_COLUMN = dict(zip(TARGETS, LABEL_FILE_COLUMNS))
# Columns that are outcomes and never model features.
OUTCOME_COLUMNS = (
    "dd_3month",
    "dd_6month",
    "los_target",
    "180_readmission",
    "icu_admission_date_and_tim",
    "hospital_los",
)

# Numbers exported as text, with junk.
TEXT_NUMBER_COLUMNS = (
    "albumin",
    "potassium",
    "inr",
    "fibrinogen",
    "asa",
    "sas_score",
    "days_surgery_discharge",
    "duration_of_procedure",
    "duration_of_time_in_recove",
)
DURATION_COLUMNS = ("days_surgery_discharge", "duration_of_procedure", "duration_of_time_in_recove")
LAB_COLUMNS = ("wcc", "hb", "haematocrit", "platelets", "creatinine", "urea", "sodium")
SUMMARY_COLUMNS = LAB_COLUMNS + ("bmi", "age")
# Measurements watched for shifts between years at each site.
MONITORED_COLUMNS = SUMMARY_COLUMNS + ("cci_total", "score1", "albumin", "potassium", "inr", "fibrinogen")

# Columns of the index visit that must be present (never imputed).
REQUIRED_COLUMNS = (
    "age",
    "gender",
    "wcc",
    "hb",
    "haematocrit",
    "platelets",
    "creatinine",
    "urea",
    "sodium",
    "albumin",
    "inr",
    "drg_code",
    "icd_prim_code",
    "schedule_priority",
)
# Text tokens that count as missing in required text columns.
REQUIRED_TEXT_NULL_TOKENS = ("", "NA", "n/a", "nan", "NULL", "null", "None", "N/A")

# Imputation plan, applied in this order of strategies.
IMPUTE_DROP = REQUIRED_COLUMNS
IMPUTE_MEDIAN: tuple[str, ...] = ()
IMPUTE_EMPIRICAL: tuple[str, ...] = ()
IMPUTE_FORMULA = ("bmi",)
IMPUTE_MEAN: tuple[str, ...] = ()
IMPUTE_NORMAL = (
    "potassium",
    "fibrinogen",
    "asa",
    "sas_score",
    "albumin",
    "inr",
    "days_surgery_discharge",
    "duration_of_procedure",
    "duration_of_time_in_recove",
)
IMPUTE_NORMAL_FLOORED = DURATION_COLUMNS
IMPUTE_ZERO = ("score1",)

# Plausible inclusive ranges for index-visit values.
VALID_RANGES = {
    "age": (16.0, 105.0),
    "bmi": (12.0, 70.0),
    "hb": (40.0, 220.0),
    "sodium": (110.0, 170.0),
    "creatinine": (20.0, 1500.0),
}

# Direct identifiers removed before data leave the registry.
IDENTIFIER_COLUMNS = (
    "mrn",
    "admission_id",
    "surname",
    "first_name",
    "dob",
    "death_flag",
    "age",
    "date_of_death",
    "gender",
    "race",
    "ethnicity",
    "marital_status",
    "pcode",
    "language",
    "interpreter",
    "phone1",
    "phone2",
    "t_phone",
    "email",
    "emerg_name",
    "emerg_phone1",
    "gp_name",
    "gp_phone",
)

# Identifiers that say who or where a patient is; without them, rows still tell age, gender and language.
CONTACT_COLUMNS = ("mrn", "admission_id", "surname", "first_name", "dob", "pcode", "phone1", "email", "gp_name")

# Columns the feature table starts from (score1 is the export's own column).
FEATURE_COLUMNS = (
    "record_id",
    "age",
    "gender",
    "schedule_priority",
    "bmi",
    "wcc",
    "hb",
    "haematocrit",
    "platelets",
    "creatinine",
    "urea",
    "albumin",
    "sodium",
    "potassium",
    "inr",
    "fibrinogen",
    "cci_total",
    "icu_admission_date_and_tim",
    "score1",
)

# Of these, the imputation plan leaves gaps only here; models take the median.
MEDIAN_FEATURES = ("cci_total",)

# Excluded external code (a procedure code that leaks the outcome).
EXCLUDED_CODES = ("Y9224",)

# Name fragments that mark a low-cardinality numeric column as categorical.
CATEGORICAL_NAME_HINTS = (
    "gender",
    "type",
    "code",
    "flag",
    "status",
    "category",
    "class",
    "priority",
    "level",
    "grade",
    "score",
    "stage",
    "phase",
    "cci_",
)

# Model table features: numeric labs (median filled) plus the ASA grade parsed from text.
MODEL_NUMERIC_FEATURES = ("age", "hb", "creatinine", "urea", "sodium", "wcc", "platelets", "bmi")
MODEL_FEATURES = MODEL_NUMERIC_FEATURES + ("asa",)

# Comorbidity groups: name -> (checkbox columns, diagnosis-code columns), the 59 effective
# groups in their natural order.
COMORBIDITY_GROUPS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "atrial_fibrillation": (("af_pac",), ("atrial_fibrillation_icd",)),
    "cardiac_transplant": (("cardiac_transplant_pac",), ("cardiac_transplant_icd",)),
    "pvd": (("pvd_pac",), ("pvd_icd",)),
    "other_cardiac": (("other_cardiac_pac",), ("chronic_cardiac_icu",)),
    "asthma": (("asthma_pac",), ("asthma_icd",)),
    "copd": (("copd_pac",), ("copd_icd",)),
    "osa": (("osa_pac",), ("osa_icd",)),
    "pht": (("pht_pac",), ("pht_icd",)),
    "lung_transplant": (("lung_transplant_pac",), ("lung_transplant_icd",)),
    "smoking": (("current_smoker_pac", "ex_smoker_pac"), ("smoking_icd",)),
    "other_respiratory": (("other_respiratory_pac",), ("other_respiratory_icd",)),
    "cerebrovascular": (("cerebrovascular_pac",), ("cerebrovascular_icd",)),
    "dementia": (("dementia_pac",), ("dementia_icd",)),
    "hemiplegia": (("hemiplegia_pac",), ("hemiplegia_icd",)),
    "endocrine": (("endocrine_pac",), ("endocrine_icd",)),
    "type1_diabetes": (("type1_pac",), ("type1_with_icd", "type1_without_icd")),
    "metabolic": (("metabolic_pac",), ("metabolic_icd",)),
    "ckd": (("ckd_pac",), ("ckd_icd",)),
    "cld": (("cld_pac",), ("cld_icd",)),
    "haematological": (("haematological_pac",), ("haematological_icd",)),
    "hiv_aids": (("hiv_pac",), ("hiv_aids_icd",)),
    "rheumatoid": (("rheumatoid_arthritis",), ("rheumatoid_ct_icd",)),
    "osteoarthritis": (("osteoarthritis_pac",), ("osteoarthritis_osteoporosis_icd",)),
    "gord": (("gord_pac",), ("gord_icd",)),
    "hepatitis": (("hepatitis_b_pac", "hepatitis_c_pac"), ("infectious_hepatitis_icd",)),
    "persistent_pain_3_months": (("persistent_pain_3_months",), ()),
    "opioids_120mg_oral": (("opioids_120mg_oral",), ()),
    "anti_neuropathic_meds": (("anti_neuropathic_meds",), ()),
    "operation_painful_site": (("operation_painful_site",), ()),
    "chronic_pain": ((), ("chronic_pain_icd",)),
    "pain_specialist": (("pain_specialist",), ()),
    "stroke": (("stroke",), ()),
    "tia": (("tia",), ()),
    "neurological_condition": (("neurological_condition_pac",), ()),
    "epilepsy": ((), ("epilepsy_icd",)),
    "psychiatric_illness": (("psychiatric_illness",), ()),
    "neuromuscular_disorder": (("neuromuscular_disorder",), ()),
    "intellectual_development": ((), ("intellectual_development",)),
    "degenerative": ((), ("degenerative_icd",)),
    "congenital": ((), ("congenital_icd",)),
    "organic_brain": ((), ("organic_brain_icd",)),
    "psych": ((), ("psych_icd",)),
    "myocardial_ischaemia": ((), ("myocardial_ischaemia_icd",)),
    "myocardial_infarction": ((), ("myocardial_infarction_icd",)),
    "anaemia": (("anaemia",), ()),
    "bleeding_disorder": (("bleeding_disorder",), ()),
    "thromboembolic_disease": (("thromboembolic_disease",), ()),
    "haem_ca": (("haem_ca_pac",), ("haem_ca_icd",)),
    "lymphoma_icu": (("lymphoma_icu",), ()),
    "leukaemia_myeloma_icu": (("leukaemia_myeloma_icu",), ()),
    "ischaemic_heart_disease": (("ischaemic_heart_disease",), ("ischaemic_heart_disease_icd",)),
    "heart_failure": (("heart_failure_pac", "heart_failure_pac_powerfor"), ("heart_failur_icd_10",)),
    "valvular_heart": (("valvular_heart_pac", "valvular_heart_disease_pac"), ("valvular_heart_disease_icd",)),
    "living_alone": ((), ("living_alone_icd",)),
    "acute_renal_failure": ((), ("acute_renal_failure_icd_10",)),
    "hypertension": (("hypertension_pac",), ("hypertension_icd",)),
    "dialysis": (("haemodialysis", "peritoneal_dialysis"), ("dialysis_icd",)),
    "cancer": (
        ("cancer_unspecified_pac", "cancer_localised_pac", "cancer_metastatic_pac"),
        ("cancer_primary_icd", "cancer_secondary_icd"),
    ),
    "gastrointestinal": ((), ("gastrointestinal_icd",)),
}

# Severity-class rule inputs ("any of these columns is non-null").
HF_LADDER = (
    (("symptoms_at_rest_nyha_iv",), 4),
    (("marked_limitation_nyha_iii",), 3),
    (("slight_limitation_nyha_ii",), 2),
    (("heart_failur_icd_10", "heart_failure_pac", "heart_failure_pac_powerfor"), 1),
    (("orthopnoea", "pnd", "peripheral_oedema"), 5),
)
IHD_LADDER = (
    (("angina_at_rest_ccs_4",), 4),
    (("angina_with_adls_ccs_3",), 3),
    (("angina_with_ordinary_activ",), 2),
    (
        (
            "angina_with_vigorous_activ",
            "ischaemic_heart_disease_icd",
            "ischaemic_heart_disease",
            "m_i",
            "bare_metal_stent",
            "drug_eluting_stent",
            "cabg",
        ),
        1,
    ),
)
VALVE_GROUPS = (("mitral_stenosis", "mitral_regurgitation"), ("aortic_regurgitation",), ("tricuspid_regurgitation",))
VALVE_DIAGNOSIS = ("valvular_heart_disease_icd", "valvular_heart_pac", "valvular_heart_disease_pac")
HTN_DIAGNOSIS_CODE = ("hypertension_icd",)
HTN_CHECKBOX = ("hypertension_pac",)
HTN_TREATED = ("hypertension_treated",)
HTN_UNTREATED = ("hypertension_untreated",)
DIABETES_TYPE1 = ("type1_with_icd", "type1_without_icd", "type1_pac")
DIABETES_TYPE2 = ("type2_with_icd", "type2_without_icd", "type2_pac", "type2_insulin_icd")
DIABETES_TREATMENT = ("insulin_pac", "diet_controlled", "hypoglycaemics", "incretin_mimetics")
DIABETES_COMPLICATION = ("end_organ_damage",)
# Exact combination of (type 1, type 2, complication, treatment) -> class.
DIABETES_CLASSES = {
    (True, False, False, False): 1,
    (False, True, False, False): 2,
    (True, True, False, False): 3,
    (False, True, True, False): 4,
    (True, False, True, False): 5,
    (True, True, False, True): 6,
    (True, True, True, False): 7,
    (True, True, True, True): 8,
}
CANCER_UNSPECIFIED = ("cancer_unspecified_pac",)
CANCER_PRIMARY = ("cancer_primary_icd", "cancer_localised_pac")
CANCER_SECONDARY = ("cancer_secondary_icd", "cancer_metastatic_pac")
# Exact combination of (unspecified, primary, secondary) -> class.
CANCER_CLASSES = {
    (True, False, False): 1,
    (False, True, False): 2,
    (False, False, True): 3,
    (False, True, True): 4,
    (True, True, False): 5,
    (True, False, True): 6,
    (True, True, True): 7,
}
# Neurological classes: output -> (A columns, B columns, other columns).
NEURO_RULES = {
    "cerebrovascular_class": (
        ("stroke",),
        ("tia",),
        ("cerebrovascular_icd", "cerebrovascular_pac", "hemiplegia_icd", "hemiplegia_pac"),
    ),
    "neurological_class": (("epilepsy", "epilepsy_icd"), ("neuromuscular_disorder",), ("neurological_condition_pac",)),
    "brain_condition_class": (("degenerative_icd",), ("dementia_icd", "dementia_pac"), ("congenital_icd", "organic_brain_icd")),
}
HF_INTERVENTIONS = ("bare_metal_stent", "drug_eluting_stent", "cabg")
HF_CODE = "heart_failur_icd_10"

# Seed shared by every repeatable draw.
SEED = 42
