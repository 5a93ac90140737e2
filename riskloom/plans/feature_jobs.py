"""Feature jobs on the current index visits: cleaning, imputation, encoding, scaling,
comorbidity flags, severity classes and the joins that attach codes and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets as P
from riskloom.functions.random import uniform
from riskloom.operators import rules, transform
from riskloom.plans.profile_jobs import code_columns, detect_categorical
from riskloom.session import materialize, run_folder
from riskloom.sources import registry as R


def _index_rows(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return R.current_index_rows(R.read_export(spark, data_dir), columns)


# ------------------------------------------------------------------------------------ cleaning

def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and duration text columns parsed to numbers, junk null."""
    idx = _index_rows(spark, data_dir, P.TEXT_NUMBER_COLUMNS)
    return transform.coerce_numeric(idx, P.TEXT_NUMBER_COLUMNS)


def normalize_height_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height in metres and BMI filled from weight and height; unknown BMI dropped."""
    return transform.normalize_height_bmi(_index_rows(spark, data_dir, ["height", "weight", "bmi"]))


def filter_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index visits whose age, BMI, haemoglobin, sodium and creatinine lie in plausible ranges."""
    cols = list(P.VALID_RANGES)
    idx = _index_rows(spark, data_dir, cols)
    return transform.valid_ranges(idx, P.VALID_RANGES).select(P.KEY, *cols)


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index visits with every value that must not be imputed present."""
    idx = _index_rows(spark, data_dir, P.REQUIRED_COLUMNS)
    return transform.drop_missing_rows(idx, P.REQUIRED_COLUMNS).select(P.KEY)


def deidentify(df: DataFrame, identifiers=P.IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop every present identifier column; all other columns and rows are unchanged."""
    return df.drop(*[c for c in identifiers if c in df.columns])


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-identified current index table and report what each row keeps."""
    path = f"{run_folder(spark, 'deidentified')}/index_visits"
    deidentify(_index_rows(spark, data_dir)).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    leaked = any(c in set(P.IDENTIFIER_COLUMNS) for c in written.columns)
    return written.select(
        P.KEY,
        F.lit(len(written.columns)).cast("int").alias("remaining_columns"),
        F.lit(leaked).alias("has_identifier"),
    )


def binarize_checkboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkbox columns recorded only as 1 get 0 for blanks; one row per patient and column."""
    idx = _index_rows(spark, data_dir)
    ints = [f.name for f in idx.schema.fields if isinstance(f.dataType, T.IntegerType) and f.name != P.KEY]
    cols = transform.single_value_columns(idx, ints, required_value=1)
    return transform.presence_long(idx, cols, fill_only=True)


def binarize_single_value_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code columns with one distinct recorded value become 0/1 presence indicators."""
    idx = _index_rows(spark, data_dir)
    cols = transform.single_value_columns(idx, code_columns(idx))
    return transform.presence_long(idx, cols, fill_only=False)


# ---------------------------------------------------------------------------------- imputation

def impute_median_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab values filled with the column median and, separately, the mean."""
    return transform.impute_median_mean(_index_rows(spark, data_dir, P.LAB_COLUMNS), P.LAB_COLUMNS)


def impute_empirical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing gender and priority drawn from their observed value shares."""
    cols = ["gender", "schedule_priority"]
    return transform.impute_empirical(_index_rows(spark, data_dir, cols), cols)


def impute_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and duration text values filled by normal draws; durations floored at 0."""
    cols = P.IMPUTE_NORMAL
    return transform.impute_normal(_index_rows(spark, data_dir, cols), cols, floored=P.IMPUTE_NORMAL_FLOORED, text=True)


# ------------------------------------------------------------------------------------ encoding

def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule priority one-hot encoded over its sorted exact-text levels."""
    idx = _index_rows(spark, data_dir, ["schedule_priority"])
    return transform.one_hot_long(idx, "schedule_priority", transform.sorted_levels(idx, "schedule_priority"))


def training_mask(key: str = P.KEY, share: float = 0.6, seed: int = P.SEED):
    """Repeatable training-patient mask: U('train', key) below ``share``."""
    return uniform(F.col(key), "train", seed) < F.lit(share)


def one_hot_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender levels learned on training patients applied to every patient."""
    idx = _index_rows(spark, data_dir, ["gender"])
    levels = transform.sorted_levels(idx.filter(training_mask()), "gender")
    return transform.one_hot_long(idx, "gender", levels)


def encode_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, priority and DRG code encoded as sorted codes or one-hot without the first level."""
    cols = ["gender", "schedule_priority", "drg_code"]
    return transform.encode_strings(_index_rows(spark, data_dir, cols), cols)


def encode_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every categorical index-visit column encoded, direct identifiers left out: two-valued ones as 0/1, the
    others as the indicator of the patient's own value."""
    categorical = {r["column"] for r in detect_categorical(spark, data_dir).filter("categorical").collect()}
    idx = _index_rows(spark, data_dir)
    return transform.encode_values(idx, [c for c in idx.columns if c in categorical and c not in P.CONTACT_COLUMNS])


# ------------------------------------------------------------------------------------- scaling

def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab z-scores by population standard deviation."""
    return transform.standard_scale(_index_rows(spark, data_dir, P.LAB_COLUMNS), P.LAB_COLUMNS)


def median_fill_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric index-visit column median-filled and z-scored."""
    idx = _index_rows(spark, data_dir)
    cols = [f.name for f in idx.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return transform.median_fill_scale(idx, cols)


def robust_scale_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling of five labs, clipped to +-10."""
    cols = ["wcc", "hb", "creatinine", "urea", "platelets"]
    return transform.robust_scale_clip(_index_rows(spark, data_dir, cols), cols)


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of skewed labs and stay."""
    cols = ["creatinine", "urea", "wcc", "hospital_los"]
    return transform.log_transform(_index_rows(spark, data_dir, cols), cols)


def boxcox_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox transform with a maximum-likelihood lambda per lab column."""
    cols = ["creatinine", "urea", "wcc"]
    return transform.boxcox_transform(_index_rows(spark, data_dir, cols), cols)


# ----------------------------------------------------------------------------------- rules

def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence flag per patient and comorbidity group."""
    return rules.comorbidity_flags_long(_index_rows(spark, data_dir))


def build_comorbidity_table(spark: SparkSession, data_dir: str, max_ratio: float = 19.0) -> DataFrame:
    """The comorbidity table: every column of the current index visits plus the 59 group
    flags, after the near-zero-variance rule has dropped every column, raw ones included,
    with fewer than two values or a top-to-second value ratio above ``max_ratio``. The rule
    is one profiling job over all columns at once; the table is written and read back."""
    from riskloom.operators import profile

    table = rules.with_comorbidity_flags(_index_rows(spark, data_dir))
    candidates = [c for c in table.columns if c not in (P.KEY, P.EVENT, P.EXPORTED_AT)]
    kept = {r["column"] for r in profile.near_zero_variance(table, candidates, max_ratio, "string").collect() if r["kept"]}
    path = f"{run_folder(spark, 'comorbidity-table')}/table"
    table.select(P.KEY, *[c for c in candidates if c in kept]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def severity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine severity classes per patient."""
    return rules.severity_classes(_index_rows(spark, data_dir))


def cardiac_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart failure, ischaemic heart disease and valvular classes."""
    return severity_classes(spark, data_dir).select(P.KEY, "hf_class", "ihd_class", "valve_class")


def metabolic_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypertension, diabetes and cancer classes."""
    return severity_classes(spark, data_dir).select(P.KEY, "htn_class", "diabetes_class", "cancer_class")


def neuro_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cerebrovascular, neurological and brain-condition classes."""
    return severity_classes(spark, data_dir).select(P.KEY, *P.NEURO_RULES)


def class_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heart-failure class, patients with a diagnosis code or an intervention."""
    return rules.class_cooccurrence(_index_rows(spark, data_dir))


# ------------------------------------------------------------------------------------- joins

def join_code_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index visits with external code counts (minus excluded codes); unmatched stay null."""
    idx = _index_rows(spark, data_dir, [])
    codes = R.read_code_features(spark, data_dir).dropDuplicates([P.KEY])
    keep = [c for c in codes.columns if c != P.KEY and c not in P.EXCLUDED_CODES]
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in keep), F.lit(0.0))
    codes = codes.select(P.KEY, F.lit(True).alias("_m"), total.alias("code_total"))
    j = idx.select(P.KEY).join(codes, P.KEY, "left")
    return j.select(P.KEY, F.coalesce(F.col("_m"), F.lit(False)).alias("codes_matched"), "code_total")


def attach_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join the distinct label rows; a missing row or null label becomes 0. The label
    file's ``readmission_180`` is named ``180_readmission`` as in the outcome table."""
    lab = R.distinct_labels(labels)
    j = rows.join(lab, P.KEY, "left")
    labs = [F.coalesce(F.col(src), F.lit(0)).cast("int").alias(dst) for dst, src in P.TARGET_TO_LABEL_COLUMN.items()]
    return j.select(*[c for c in rows.columns], *labs)


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four outcome labels for every index visit."""
    idx = _index_rows(spark, data_dir, []).select(P.KEY)
    return attach_labels(idx, R.read_labels(spark, data_dir))


# ------------------------------------------------------------------------------- feature table

IMPUTED_COLUMNS = tuple(dict.fromkeys(P.IMPUTE_DROP + P.IMPUTE_FORMULA + P.IMPUTE_NORMAL + P.IMPUTE_ZERO))


def impute_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index visits after the imputation plan (drop, formula BMI, normal draws, zero score)."""
    cols = list(IMPUTED_COLUMNS) + ["height", "weight"]
    idx = _index_rows(spark, data_dir, cols)
    return transform.impute_plan(idx).select(P.KEY, *IMPUTED_COLUMNS)


def dummy_names(column: str, levels) -> dict:
    """``<column>_<level>`` per level; names that clash case-insensitively get a numeric suffix."""
    out, seen = {}, set()
    for i, v in enumerate(levels):
        name = f"{column}_{v}"
        if name.lower() in seen:
            name = f"{name}_{i}"
        seen.add(name.lower())
        out[name] = v
    return out


def model_features(export: DataFrame, codes: DataFrame | None = None, max_ratio: float = 19.0, comorbidities: bool = True) -> DataFrame:
    """Export -> model-ready features: eligible index visits, unit fix, ICU flag, imputation plan,
    selected columns with strings encoded, comorbidity flags that pass the near-zero-variance
    rule, external code counts (missing -> 0), constant columns dropped."""
    from riskloom.operators import cohort, profile

    idx = cohort.eligible_index_rows(export, [c for c in export.columns if c not in (P.KEY, P.EVENT, P.EXPORTED_AT)])
    idx = idx.withColumn("height", transform.normalize_height(F.col("height")))
    idx = idx.withColumn(P.ICU_DATE, F.col(P.ICU_DATE).isNotNull().cast("int"))
    clean = transform.impute_plan(idx, median=P.MEDIAN_FEATURES)
    selected = [c for c in P.FEATURE_COLUMNS if c in clean.columns]
    table = materialize(clean.select(*selected))  # every text column below asks it for its levels
    text_cols = [c for c, t in table.dtypes if t == "string"]
    for c in text_cols:
        levels = transform.sorted_levels(table, c)
        if len(levels) <= 2:
            code = F.lit(-1)
            for i, v in enumerate(levels):
                code = F.when(F.col(c) == F.lit(v), F.lit(i)).otherwise(code)
            table = table.withColumn(c, code.cast("int"))
        else:
            table = table.withColumns({name: F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
                                       for name, v in dummy_names(c, levels[1:]).items()}).drop(c)
    if comorbidities:
        flags = rules.comorbidity_flags_wide(idx)
        flag_cols = [c for c in flags.columns if c != P.KEY]
        keep = [r["column"] for r in profile.near_zero_variance(flags, flag_cols, max_ratio).collect() if r["kept"]]
        table = table.join(flags.select(P.KEY, *keep), P.KEY, "left")
    if codes is not None:
        counted = [c for c in codes.columns if c != P.KEY and c not in P.EXCLUDED_CODES]
        table = table.join(codes.select(P.KEY, *counted).dropDuplicates([P.KEY]), P.KEY, "left").fillna(0, counted)
    numeric = [c for c in table.columns if c != P.KEY]
    constants = [r["column"] for r in profile.constant_columns(table, numeric).collect() if r["dropped"]]
    return table.drop(*constants)


def feature_table(export: DataFrame, labels: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The model-ready features with the four labels (missing -> 0)."""
    return attach_labels(model_features(export, codes), labels)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-ready feature table and return it read back."""
    path = f"{run_folder(spark, 'feature-table')}/table"
    feature_table(R.read_export(spark, data_dir), R.read_labels(spark, data_dir), R.read_code_features(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def severity_rows(export: DataFrame, labels: DataFrame, codes: DataFrame) -> DataFrame:
    """Patients whose required values and BMI are known: BMI, intensive care, baseline score, nine severity classes, external
    code counts as recorded (null without any) and the four labels."""
    from riskloom.operators import cohort

    idx = cohort.eligible_index_rows(export, [c for c in export.columns if c not in (P.KEY, P.EVENT, P.EXPORTED_AT)])
    known = transform.drop_missing_rows(idx, P.REQUIRED_COLUMNS)
    value = lambda c: F.when(~F.isnan(c), F.col(c))
    derived = transform.bmi_from(value("weight"), transform.normalize_height(value("height")))
    base = known.select(P.KEY, F.coalesce(value("bmi"), derived).alias("bmi"), F.col(P.ICU_DATE).isNotNull().cast("int").alias("icu"),
                        F.coalesce(value("score1"), F.lit(0.0)).alias("score1")).filter("bmi is not null")
    counted = [c for c in codes.columns if c != P.KEY and c not in P.EXCLUDED_CODES]
    rows = base.join(rules.severity_classes(known), P.KEY).join(codes.select(P.KEY, *counted).dropDuplicates([P.KEY]), P.KEY, "left")
    return attach_labels(rows, labels)


def build_severity_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity classes and code counts with the labels. The model-ready table, which adds the encoded clinical features, fills
    gaps and leaves out constant features, is written beside the returned rows."""
    from riskloom.operators import profile

    export, codes = R.read_export(spark, data_dir), R.read_code_features(spark, data_dir)
    rows = materialize(severity_rows(export, R.read_labels(spark, data_dir), codes))
    clinical = model_features(export, comorbidities=False)
    table = rows.fillna(0).join(clinical.select(P.KEY, *[f"`{c}`" for c in clinical.columns if c not in (*rows.columns, P.ICU_DATE)]), P.KEY)
    features = [c for c in table.columns if c not in (P.KEY, *P.TARGETS)]
    constant = [r["column"] for r in profile.constant_columns(table, features).collect() if r["dropped"]]
    table.drop(*constant).write.parquet(f"{run_folder(spark, 'severity-feature-table')}/table")
    return rows
