"""Quality rules: fixed limits on length and repetition, then multivariate outliers per source.

Everything here is a DataFrame expression. Text statistics are computed inside each row, so texts
are never shuffled. The outlier rule estimates the centre and covariance of the transformed
statistics per language and source from the part of the documents whose covariance determinant is
smallest (concentration steps from a median start) and rejects documents far from that centre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import WHITE
from riskloom.session import run_folder

SYMBOLS = "#*$%&|<>"
WHITE_CHARS = " \t\n\x0b\x0c\r"
WINDOW = 3
FEATURES = ("length", "word_length", "symbols", "copied_lines", "repetition")
# spread below which a feature is taken as noise, in units of the transformed feature
LEAST_SPREAD = (0.3, 0.5, 0.1, 0.2, 0.2)
MEDIAN_CHI2 = 4.351  # of as many degrees of freedom as there are features
CUTOFF = 120.0
SUBSET = 0.75
STEPS = 5
LEAST_GROUP = 50
BROADCAST_GROUPS = 100_000


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words
    in windows of three words found twice or more in the same text). Null texts count as empty."""
    keep = documents.columns
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_CHARS, "")) > 0)
    split = documents.withColumns({
        "_words": F.filter(F.split(text, WHITE), lambda x: x != ""),
        "_lines": lines,
        "word_chars": (F.length(text) - _count_chars(text, WHITE_CHARS)).cast("long"),
        "n_symbols": _count_chars(text, SYMBOLS).cast("long"),
    })
    # each step is a projection of its own: a lambda would evaluate an inlined array per element
    hashed = split.withColumn("_windows", F.sort_array(F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]).alias("h"), i.alias("i"))))))
    repeated = hashed.withColumn("_starts", F.sort_array(F.transform(F.filter(
        "_windows", lambda x, k: F.coalesce(F.get("_windows", k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_windows", k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    return repeated.select(
        *keep, F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _features() -> dict[str, Column]:
    share = lambda c: F.sqrt(F.col(c) / F.greatest("n_words", F.lit(1)))
    return {
        "length": F.log1p("n_words"), "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbols": share("n_symbols"), "copied_lines": share("n_dup_lines"), "repetition": share("n_repeat_words"),
    }


def _with_groups(rows: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """Join per-group values; they are broadcast only while their number is small."""
    return rows.join(F.broadcast(groups) if size <= BROADCAST_GROUPS else groups, "group")


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor ``l_i_j``."""
    z: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * z[j]
        z.append(rest / F.col(f"l_{i}_{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


def _factor(moments: DataFrame) -> DataFrame:
    """Cholesky factor of the covariances ``c_i_j``, with the least spread added to the diagonal."""
    out = moments
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            value = F.coalesce(f"c_{i}_{j}", F.lit(0.0))
            value = value + LEAST_SPREAD[i] ** 2 if i == j else value
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(LEAST_SPREAD[i] ** 2 / 100))) if i == j
                                 else value / F.col(f"l_{j}_{j}"))
    return out.drop(*[f"c_{i}_{j}" for i in range(len(FEATURES)) for j in range(i + 1)])


def outlier_distances(vectors: DataFrame) -> DataFrame:
    """Add ``distance`` (squared, scaled so that its median is that of normal data) to rows with a
    ``group`` and the feature columns, from the minimum-covariance-determinant fit of the group."""
    spark, d = vectors.sparkSession, len(FEATURES)

    def saved(table: DataFrame) -> DataFrame:
        folder = run_folder(spark, "outlier-groups")
        table.write.parquet(folder)
        return spark.read.parquet(folder)

    start = vectors.groupBy("group").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m_{i}") for i, x in enumerate(FEATURES)])
    wide = {f"c_{i}_{j}": F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i in range(d) for j in range(i + 1)}
    fit = saved(_factor(start.withColumns(wide)))
    size = fit.count()
    for _ in range(STEPS):
        scored = _with_groups(vectors, fit, size).withColumn("distance", _distance()).select("group", "distance", *FEATURES)
        near = scored.groupBy("group").agg(F.percentile_approx("distance", SUBSET, 1000).alias("limit"))
        inner = _with_groups(scored, near, size).filter("distance <= limit")
        fit = saved(_factor(inner.groupBy("group").agg(
            *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(FEATURES)],
            *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i in range(d) for j in range(i + 1)])))
    scored = _with_groups(vectors, fit, size).withColumn("distance", _distance())
    middle = scored.groupBy("group").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000), F.lit(0.5)).alias("middle"))
    return (_with_groups(scored, middle, size).withColumn("distance", F.col("distance") * MEDIAN_CHI2 / F.col("middle"))
            .select(*vectors.columns, "distance"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Text statistics and verdict per document: the input's columns except ``text``, the counts of
    ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    Documents that fail the base rules are rejected and take no part in the estimates. Sources with
    fewer than 50 others of a language are judged by an estimate over all documents of the language, and
    languages with fewer than 50 by one over all documents. Null languages and sources are
    groups like any other. Columns of the input that carry a name used here are replaced.
    """
    spark = documents.sparkSession
    made = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept",
            "group", "_judged", "_words", "_lines", "_windows", "_starts", *FEATURES}
    keep = [c for c in documents.columns if c != "text" and c not in made]
    folder = run_folder(spark, "text-statistics")
    (text_statistics(documents.select(*keep, "text")).drop("text").withColumn("base_failed", base_failed())
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    good = rows.filter(~F.col("base_failed"))
    source = F.to_json(F.struct("lang", "source"))
    language = F.to_json(F.struct("lang"))
    folder = run_folder(spark, "source-counts")
    good.groupBy(source.alias("own"), language.alias("pool")).agg(F.count("*").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    languages = counts.groupBy("pool").agg(F.sum("n").alias("total"), F.min("n").alias("least"))
    rare = not languages.filter(F.col("total") < LEAST_GROUP).isEmpty()
    # a document takes part in up to three estimates and is judged by one of them
    part = lambda group, judged: F.struct(group.alias("group"), judged.alias("_judged"))
    parts = F.array(
        F.when(F.col("n") >= LEAST_GROUP, part(F.concat(F.lit("source "), "own"), F.lit(True))),
        F.when((F.col("total") >= LEAST_GROUP) & (F.col("least") < LEAST_GROUP),
               part(F.concat(F.lit("language "), "pool"), F.col("n") < LEAST_GROUP)),
        F.when(F.lit(rare), part(F.lit("all"), F.col("total") < LEAST_GROUP)))
    named = counts.join(languages, "pool").select("own", F.explode(F.array_compact(parts)).alias("p")).select("own", "p.*")
    size = counts.count()
    grouped = good.withColumn("own", source).join(F.broadcast(named) if size <= BROADCAST_GROUPS else named, "own")
    judged = outlier_distances(grouped.withColumns(_features())).filter("_judged").drop(*FEATURES)
    failed = rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    out = judged.drop("own", "group", "_judged").unionByName(failed)
    return out.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")
