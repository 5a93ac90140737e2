"""Words, 64-bit hashes and Arrow plumbing shared by the text operators.

A word is a run of characters other than space and the control characters 0x09-0x0D, which is
exactly what ``bytes.split`` finds in UTF-8. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

WORD = r"[^\x20\x09-\x0D]+"
WHITE = r"[\x20\x09-\x0D]+"
MAX_BYTES_AT_ONCE = 8_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a bijection of 64-bit integers whose output bits look random."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8; ``lower`` folds A-Z only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))


def join_windows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows made of two shorter windows (which may overlap)."""
    return mix(left * _GOLDEN + right)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` words, built by doubling: a window is two windows of
    half its length, the last doubling overlapping where ``length`` is no power of two."""
    if len(hashes) < length:
        return hashes[:0]
    size, current = 1, hashes
    while size < length:
        step = min(size, length - size)
        current = join_windows(current[: len(current) - step], current[step:])
        size += step
    return current


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``convert`` to Arrow batches holding at most about ``MAX_BYTES_AT_ONCE`` (one longer
    document is still one batch), so the memory of a task does not depend on batch settings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = convert(part)
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, most_bytes: int = MAX_BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts and binaries stay under the size limit."""
    lengths = np.zeros(batch.num_rows, dtype=np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            lengths += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
