"""Reading the registry's tables and picking the current version of each visit.

The export is long and wide: one row per (patient, visit) snapshot, re-exported when values
are corrected. Every job works on the *current* version of each visit, which is one shuffle
keyed by patient. Hash-partitioning by ``record_id`` alone (rather than by patient and visit)
lets every later per-patient step (exclusions, visit alignment, label joins) reuse the same
partitioning without another exchange; no patient holds more than a handful of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets as P
from riskloom.functions.parsing import nan_to_null, null_tokens_to_null

# Column layout of the registry export, by type.
_INT_COLUMNS = (
    list(P.OPTOUT_COLUMNS)
    + [
        "cardiac_transplant_pac", "pvd_pac", "asthma_pac", "copd_pac", "osa_pac", "pht_pac",
        "lung_transplant_pac", "other_respiratory_pac", "cerebrovascular_pac", "dementia_pac",
        "hemiplegia_pac", "endocrine_pac", "metabolic_pac", "ckd_pac", "cld_pac",
        "haematological_pac", "gord_pac", "haem_ca_pac", "hypertension_pac",
        "persistent_pain_3_months", "opioids_120mg_oral", "anti_neuropathic_meds",
        "operation_painful_site", "pain_specialist", "stroke", "tia", "psychiatric_illness",
        "neuromuscular_disorder", "anaemia", "bleeding_disorder", "thromboembolic_disease",
        "lymphoma_icu", "leukaemia_myeloma_icu", "af_pac", "other_cardiac_pac",
        "current_smoker_pac", "ex_smoker_pac", "type1_pac", "hiv_pac", "rheumatoid_arthritis",
        "osteoarthritis_pac", "hepatitis_b_pac", "hepatitis_c_pac", "neurological_condition_pac",
        "ischaemic_heart_disease", "heart_failure_pac", "heart_failure_pac_powerfor",
        "valvular_heart_pac", "valvular_heart_disease_pac", "haemodialysis", "peritoneal_dialysis",
        "cancer_unspecified_pac", "cancer_localised_pac", "cancer_metastatic_pac",
        "symptoms_at_rest_nyha_iv", "marked_limitation_nyha_iii", "slight_limitation_nyha_ii",
        "orthopnoea", "pnd", "peripheral_oedema", "hypertension_treated", "hypertension_untreated",
        "angina_at_rest_ccs_4", "angina_with_adls_ccs_3", "angina_with_ordinary_activ",
        "angina_with_vigorous_activ", "m_i", "bare_metal_stent", "drug_eluting_stent", "cabg",
        "mitral_stenosis", "mitral_regurgitation", "aortic_regurgitation",
        "tricuspid_regurgitation", "type2_pac", "insulin_pac", "diet_controlled", "hypoglycaemics",
        "incretin_mimetics", "end_organ_damage", "epilepsy",
    ]
    + ["death_flag", "interpreter"]
)
_CODE_COLUMNS = [
    "cardiac_transplant_icd", "pvd_icd", "asthma_icd", "copd_icd", "osa_icd", "pht_icd",
    "lung_transplant_icd", "other_respiratory_icd", "cerebrovascular_icd", "dementia_icd",
    "hemiplegia_icd", "endocrine_icd", "metabolic_icd", "ckd_icd", "cld_icd", "haematological_icd",
    "gord_icd", "haem_ca_icd", "hypertension_icd", "chronic_pain_icd", "epilepsy_icd",
    "degenerative_icd", "congenital_icd", "organic_brain_icd", "psych_icd",
    "myocardial_ischaemia_icd", "myocardial_infarction_icd", "living_alone_icd",
    "gastrointestinal_icd", "atrial_fibrillation_icd", "chronic_cardiac_icu", "smoking_icd",
    "type1_with_icd", "type1_without_icd", "hiv_aids_icd", "rheumatoid_ct_icd",
    "osteoarthritis_osteoporosis_icd", "infectious_hepatitis_icd", "intellectual_development",
    "ischaemic_heart_disease_icd", "heart_failur_icd_10", "valvular_heart_disease_icd",
    "acute_renal_failure_icd_10", "dialysis_icd", "cancer_primary_icd", "cancer_secondary_icd",
    "type2_with_icd", "type2_without_icd", "type2_insulin_icd",
]
_INDEX_DOUBLES = [
    "age", "height", "weight", "bmi", "cci_total", "score1", "wcc", "hb", "haematocrit",
    "platelets", "creatinine", "urea", "sodium", "hospital_los", "days_death_surgery",
]
_IDENTIFIER_TEXT = [
    "mrn", "admission_id", "surname", "first_name", "dob", "marital_status", "pcode", "language",
    "phone1", "email", "gp_name",
]


def _registry_schema() -> T.StructType:
    f = []
    f.append(T.StructField(P.KEY, T.LongType(), False))
    f.append(T.StructField(P.EVENT, T.StringType(), False))
    f.append(T.StructField(P.SITE, T.StringType(), False))
    f.append(T.StructField(P.EXPORTED_AT, T.TimestampType(), False))
    f += [T.StructField(c, T.StringType()) for c in ("primary_procedure", "gender", "schedule_priority",
                                                      "drg_code", "icd_prim_code")]
    f += [T.StructField(c, T.DoubleType()) for c in _INDEX_DOUBLES]
    f += [T.StructField(c, T.StringType()) for c in P.TEXT_NUMBER_COLUMNS]
    f += [T.StructField(c, T.StringType()) for c in P.DATE_COLUMNS]
    f += [T.StructField(c, T.DoubleType()) for c in P.ITEMS_BASELINE + P.ITEMS_90 + ("score1_90",)]
    f += [T.StructField(c, T.DoubleType()) for c in P.ITEMS_180 + ("score1_180",)]
    f += [T.StructField(c, T.IntegerType()) for c in _INT_COLUMNS]
    f += [T.StructField(c, T.StringType()) for c in _CODE_COLUMNS]
    f += [T.StructField(c, T.StringType()) for c in _IDENTIFIER_TEXT]
    return T.StructType(f)


REGISTRY_SCHEMA = _registry_schema()

CODE_FEATURE_KEY = P.KEY
LABEL_SCHEMA = T.StructType(
    [T.StructField(P.KEY, T.LongType(), False)] + [T.StructField(c, T.IntegerType()) for c in P.LABEL_FILE_COLUMNS]
)
SCORED_SCHEMA = T.StructType(
    [
        T.StructField(P.KEY, T.LongType(), False),
        T.StructField("target", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("label", T.IntegerType(), False),
        T.StructField("score", T.DoubleType()),
    ]
)


# Session setting naming the format of the data folder's tables: "parquet" (the default) or
# "csv" (header CSV files, as registry systems export them).
INPUT_FORMAT_KEY = "riskloom.input.format"


def input_format(spark: SparkSession) -> str:
    return (spark.conf.get(INPUT_FORMAT_KEY, "parquet") or "parquet").strip().lower()


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of the data folder in the session's input format, with an explicit
    schema when given."""
    fmt = input_format(spark)
    if fmt == "csv":
        return read_csv_table(spark, table_path(data_dir, name, "csv"), schema)
    if fmt != "parquet":
        raise ValueError(f"unsupported input format {fmt!r}; use 'parquet' or 'csv'")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _from_text(c: Column, data_type: T.DataType) -> Column:
    """A text value cast to ``data_type``; unparsable text becomes null. Whole numbers written
    with a decimal part ("1.0") are accepted for integer columns."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        d = c.try_cast("double")
        return F.when(d == F.floor(d), d.cast(data_type))
    return c.try_cast(data_type)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   key: str = P.KEY) -> DataFrame:
    """Read header CSV (a file or a folder of parts) and type it by column name.

    Every field is read as text, so no pass over the data is spent inferring types, and a
    column order that differs from the schema is harmless. With a schema, its columns come out
    in its order and types, absent ones as nulls. Without one, ``key`` becomes a long and every
    other column a double (the layout of the code-count table). Quoted fields follow RFC 4180
    (a quote inside a quoted field is doubled); an empty field is null.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
           .csv(path))
    if schema is None:
        return raw.select(*[_from_text(F.col(f"`{c}`"), T.LongType() if c == key else T.DoubleType()).alias(c)
                            for c in raw.columns])
    return typed_from_text(raw, schema)


def write_csv_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a job's result as header CSV parts under ``path`` (one part per task, no merge
    into one file), in the text layout ``read_csv_table`` reads back exactly: quotes doubled,
    surrounding spaces kept, timestamps to the microsecond."""
    writer = (df.write.mode("overwrite").option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def text_schema(schema: T.StructType) -> T.StructType:
    """The same column names with every column as text (the read schema of CSV files)."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def typed_from_text(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns cast to ``schema`` by name, in its order; absent columns are nulls."""
    present = set(raw.columns)
    out = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`") if field.name in present else F.lit(None).cast("string")
        out.append(_from_text(c, field.dataType).alias(field.name))
    return raw.select(*out)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw registry export, read with the fixed schema."""
    return read_table(spark, data_dir, "registry_export", REGISTRY_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outcome_labels", LABEL_SCHEMA)


def read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_predictions", SCORED_SCHEMA)


def read_code_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_features")


def clean_values(df: DataFrame) -> DataFrame:
    """Null the text null tokens in every string column and NaN in every double column."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = null_tokens_to_null(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = P.EXPORTED_AT,
    cluster_by: Sequence[str] | None = (P.KEY,),
    versions_col: str | None = None,
) -> DataFrame:
    """Keep the row with the latest ``order_col`` per ``keys`` (rows tied on it are identical).

    The rows are hash-partitioned by ``cluster_by`` (a subset of ``keys``) so downstream
    per-patient work reuses the exchange. With ``versions_col`` the number of distinct
    ``order_col`` values of the key is attached.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    cols = [F.row_number().over(w).alias("_rn")]
    if versions_col:
        cols.append(F.dense_rank().over(w).alias("_dr"))
    out = df.select("*", *cols)
    if versions_col:
        out = out.withColumn(versions_col, F.max("_dr").over(Window.partitionBy(*keys)).cast("long")).drop("_dr")
    return out.filter(F.col("_rn") == 1).drop("_rn")


def current_visits(export: DataFrame, columns: Iterable[str] | None = None, versions_col: str | None = None) -> DataFrame:
    """Current version of every (patient, visit), projected to ``columns`` (keys always kept)."""
    if columns is not None:
        keep = [P.KEY, P.EVENT, P.EXPORTED_AT] + [c for c in columns if c not in (P.KEY, P.EVENT, P.EXPORTED_AT)]
        export = export.select(*keep)
    return latest_per_key(export, [P.KEY, P.EVENT], versions_col=versions_col)


def current_index_rows(export: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Current index-surgery row of every patient, one per record_id.

    The event filter is applied before the shuffle and reaches the Parquet scan.
    """
    idx = export.filter(F.col(P.EVENT) == P.INDEX_EVENT)
    if columns is not None:
        keep = [P.KEY, P.EXPORTED_AT] + [c for c in columns if c not in (P.KEY, P.EXPORTED_AT)]
        idx = idx.select(*keep)
    return latest_per_key(idx, [P.KEY])


def distinct_labels(labels: DataFrame) -> DataFrame:
    """The label file with identical repeated rows collapsed (repeats share their key)."""
    return labels.dropDuplicates([P.KEY])
