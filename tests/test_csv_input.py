"""Tables read from header CSV equal the same tables read from Parquet, and jobs give the
same results over either."""

import contextlib
import os
import tempfile

import pytest

from compare import assert_same

TABLES = ["registry_export", "outcome_labels", "code_features", "scored_predictions"]


@contextlib.contextmanager
def csv_input(spark):
    from riskloom.sources.registry import INPUT_FORMAT_KEY

    spark.conf.set(INPUT_FORMAT_KEY, "csv")
    try:
        yield
    finally:
        spark.conf.unset(INPUT_FORMAT_KEY)


@pytest.fixture(scope="module")
def csv_dir(spark, data_root):
    """The odd-rows folder rewritten as CSV folders, one per table, in reversed column order and
with surrounding spaces kept."""
    src = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="csv-input-")
    for name in TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        cols = list(reversed(df.columns))
        (df.select(*[f"`{c}`" for c in cols]).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{out}/{name}.csv"))
    return src, out


@pytest.mark.parametrize("name", TABLES)
def test_csv_table_equals_parquet(spark, csv_dir, name):
    """Equal once text null tokens are nulled, as every job does: CSV has no empty string
    apart from a missing value."""
    from riskloom.sources import registry as R

    src, out = csv_dir
    readers = {"registry_export": R.read_export, "outcome_labels": R.read_labels,
               "code_features": R.read_code_features, "scored_predictions": R.read_scored}
    want = R.clean_values(readers[name](spark, src))
    with csv_input(spark):
        got = R.clean_values(readers[name](spark, out))
        assert {f.name: f.dataType for f in got.schema} == {f.name: f.dataType for f in want.schema}
        got_pdf = got.toPandas()
    assert_same(got_pdf, want.toPandas())


def test_csv_text_rules(spark):
    """Quoted commas and quotes, whole numbers written as decimals, unparsable numbers, absent
    columns and empty fields (rows made up for the test)."""
    from pyspark.sql import types as T

    from riskloom.sources.registry import read_csv_table

    folder = tempfile.mkdtemp(prefix="csv-rules-")
    with open(f"{folder}/t.csv", "w") as f:
        f.write('score,name,record_id,label\n')
        f.write('0.25,"Smith, ""Jo""",1,1.0\n')
        f.write('abc,plain,2,0\n')
        f.write(',,3,\n')
        f.write('1e-3,x,4,1.5\n')
    schema = T.StructType([
        T.StructField("record_id", T.LongType()), T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()), T.StructField("name", T.StringType()),
        T.StructField("site", T.StringType()),
    ])
    got = read_csv_table(spark, f"{folder}/t.csv", schema)
    assert got.columns == ["record_id", "label", "score", "name", "site"]
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [
        (1, 1, 0.25, 'Smith, "Jo"', None),
        (2, 0, None, "plain", None),
        (3, None, None, None, None),
        (4, None, 0.001, "x", None),
    ]


def test_stream_over_csv_landing_equals_parquet_landing(spark, data_root):
    """The current-visit stream gives the same table whether the export lands as CSV or as
    Parquet files."""
    from riskloom.streaming import registry_stream as S

    src = os.path.join(data_root, "odd")
    base = tempfile.mkdtemp(prefix="csv-stream-")
    export = spark.read.parquet(f"{src}/registry_export.parquet").repartition(3)
    export.write.parquet(f"{base}/landing_parquet")
    (export.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(f"{base}/landing_csv"))

    S.run_to_completion(S.start_current_visits(spark, f"{base}/landing_parquet", f"{base}/ck_parquet", f"{base}/sink_parquet"))
    with csv_input(spark):
        S.run_to_completion(S.start_current_visits(spark, f"{base}/landing_csv", f"{base}/ck_csv", f"{base}/sink_csv"))
    want = S.read_current_visits(spark, f"{base}/sink_parquet").toPandas()
    got = S.read_current_visits(spark, f"{base}/sink_csv").toPandas()
    assert len(want) > 0
    assert_same(got, want)
