"""Compresses vectors to short codes: product quantisation in exact integer arithmetic.

Vectors become integers (``floor(scale * x)``) and are cut into equal parts. Each part is replaced by the index of
the nearest entry of its position's codebook, which a few rounds of k-means fit to all vectors. Because all sums
are exact, codes and codebooks do not depend on how rows are dealt to tasks.

Squared distances need the products of every part with every entry. Integers are split into limbs so narrow that
a float64 matrix product of two limbs stays below 2^53, where floats are exact; the products are put together again
as 64-bit integers. Of equally near entries the first is taken.

Vectors that are missing, or hold a missing, NaN or infinite component, are dropped, as are vectors of another length
than the one with the smallest id. Repeated rows count as often as they come. A length that the number of
parts does not divide is filled up with zeros. Components are limited to what keeps squared distances within 64
bits (about 700,000 in vectors of 64 components at scale 256). An empty table gives an empty result. Other columns, apart from
the label, are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskloom.session import run_folder, ship_library

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
EXACT_BITS = 53
ROWS_AT_ONCE = 2_048


def _bits(values: np.ndarray) -> int:
    return max(int(np.abs(values).max(initial=0)).bit_length(), 1)


def _limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Floats whose sum over ``limb[i] * 2^(width * i)`` gives ``values``; the top limb carries the sign."""
    limbs = []
    for _ in range(-(-_bits(values) // width) - 1):
        limbs.append((values & ((1 << width) - 1)).astype(np.float64))
        values = values >> width
    return [*limbs, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` of stacked int64 matrices, by float64 matrix products of limbs. The result must fit into
    64 bits."""
    width = (EXACT_BITS - 1 - left.shape[-1].bit_length()) // 2
    total = np.int64(0)
    rights = _limbs(right, width)
    for i, a in enumerate(_limbs(left, width)):
        for j, b in enumerate(rights):
            total = total + ((a @ b).astype(np.int64) << np.int64(width * (i + j)))
    return total


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest entry for parts of shape (position, row, component) and
    codebooks of shape (position, entry, component)."""
    products = exact_products(parts, codebooks.transpose(0, 2, 1))
    partial = (codebooks**2).sum(2)[:, None, :] - 2 * products
    index = partial.argmin(2)
    return index, np.take_along_axis(partial, index[:, :, None], 2)[:, :, 0] + (parts**2).sum(2)


def _component_limit(length: int) -> int:
    return math.isqrt((2**63 - 1) // length) // 2 - 1


def _integers(vectors: pa.Array, length: int, parts: int, scale: float) -> np.ndarray:
    """Integer parts, shaped (position, row, component)."""
    limit = _component_limit(length)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), length)
    whole = np.clip(np.floor(flat * scale), -limit, limit).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -length % parts)))
    return np.ascontiguousarray(whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2))


def _map_parts(vectors: DataFrame, columns: list[str], length: int, parts: int, scale: float,
               convert: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                yield convert(rows, _integers(rows.column("embedding"), length, parts, scale))

    return vectors.select(*columns, "embedding").mapInArrow(run, schema)


def _sums(codebooks: np.ndarray) -> Callable:
    """Per position and entry that is used in a batch: how many parts it has and their sum."""
    def convert(rows: pa.RecordBatch, parts: np.ndarray) -> pa.RecordBatch:
        index, _ = nearest_entries(parts, codebooks)
        entries = codebooks.shape[1]
        slot = (index + np.arange(len(codebooks))[:, None] * entries).ravel()
        order = np.argsort(slot, kind="stable")
        used, starts, counts = np.unique(slot[order], return_index=True, return_counts=True)
        sums = np.add.reduceat(parts.reshape(-1, parts.shape[2])[order], starts, axis=0)
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))],
                                          names=["slot", "parts", "sums"])
    return convert


def _updated(vectors: DataFrame, codebooks: np.ndarray, length: int, scale: float) -> np.ndarray:
    """Codebooks whose used entries are the floor of the mean of their parts. Only one row per entry reaches the
    driver; sums are decimals, which no number of rows overflows."""
    positions, entries, width = codebooks.shape
    partial = _map_parts(vectors, [], length, positions, scale, _sums(codebooks), "slot long, parts long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"c{i}") for i in range(width)]
    flat = codebooks.reshape(-1, width).copy()
    for row in partial.groupBy("slot").agg(F.sum("parts").alias("parts"), *exact).collect():
        flat[row["slot"]] = [int(row[f"c{i}"]) // row["parts"] for i in range(width)]
    return flat.reshape(codebooks.shape)


def _codes(codebooks: np.ndarray, label_type: pa.DataType, id_type: pa.DataType) -> Callable:
    digits = max(2, -(-(codebooks.shape[1] - 1).bit_length() // 4))

    def convert(rows: pa.RecordBatch, parts: np.ndarray) -> pa.RecordBatch:
        index, error = nearest_entries(parts, codebooks)
        codes = ["".join(f"{i:0{digits}x}" for i in row) for row in index.T.tolist()]
        return pa.RecordBatch.from_arrays(
            [rows.column("vec_id").cast(id_type), rows.column("label").cast(label_type), pa.array(codes, pa.string()), pa.array(error.sum(0))],
            names=["vec_id", "label", "code", "error"])
    return convert


def codebooks_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                       scale: float = SCALE) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, code, error), codebooks) of the table (vec_id, embedding, label). Codebooks start as the
    parts of the vectors with the smallest ids; the code lists entry indexes in hexadecimal, in order of the parts."""
    spark = vectors.sparkSession
    ship_library(spark)
    types = {c: vectors.schema[c].dataType for c in ("vec_id", "label")}
    schema = f"vec_id {types['vec_id'].simpleString()}, label {types['label'].simpleString()}, code string, error long"
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    kept = vectors.select("vec_id", "label", "embedding").filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound)
    by_id = (F.col("vec_id").asc_nulls_last(), "embedding")
    first = kept.orderBy(*by_id).select(F.size("embedding")).head()
    if first is None:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), dtype=np.int64)
    length = first[0]
    kept = kept.filter(F.size("embedding") == length)
    start = [r["embedding"] for r in kept.orderBy(*by_id).limit(entries).select("embedding").collect()]
    codebooks = _integers(pa.array(start, pa.list_(pa.float64())), length, parts, scale)
    for _ in range(rounds):
        codebooks = _updated(kept, codebooks, length, scale)
    convert = _codes(codebooks, to_arrow_type(types["label"]), to_arrow_type(types["vec_id"]))
    return _map_parts(kept, ["vec_id", "label"], length, parts, scale, convert, schema), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and squared error of every vector of the table ``embeddings``, the error of all vectors with its label,
    and a digest of the codebooks."""
    codes, codebooks = compressed_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    folder = run_folder(spark, "vector-codes")
    codes.write.parquet(folder)
    codes = spark.read.parquet(folder)
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
