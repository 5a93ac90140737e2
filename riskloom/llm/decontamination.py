"""Benchmark decontamination by greedy string tiling.

Seeds, the five-word windows that a document shares with a benchmark item, are found by Karp-Rabin
hashes. Runs of neighbouring seeds are common passages; the longest one is marked in both texts, seeds
that touch marked words fall away, and this repeats until none is left. Passages may lie in any order.
An item counts as leaked where the marked words cover enough of it.

The benchmark is the query set: it is sent to the tasks in blocks of bounded size, and every block
meets all documents. Scripts written without spaces are compared by characters.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import map_batches, window_hashes, word_hashes
from riskloom.session import ship_library

SEED_WORDS = 5
BLOCK_BYTES = 4_000_000
_TABLE_BITS = 22
_PUNCTUATION = string.punctuation.encode()
# Thai to Burmese, Khmer, kana, Chinese characters
_WITHOUT_SPACES = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff])")
_WIDE_MARKS = re.compile("[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]")


def _hashes(text: str | None) -> np.ndarray:
    """Word hashes without regard to ASCII case and punctuation."""
    text = text or ""
    if not text.isascii():
        text = _WITHOUT_SPACES.sub(r" \1 ", _WIDE_MARKS.sub(" ", text))
    return word_hashes(text.encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION).lower().split())


def greedy_tiles(doc_at: np.ndarray, item_at: np.ndarray, length: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (document position, item position, words) from the positions of shared seeds; ties go to
    the earliest place in the document, then in the item."""
    tiles = []
    while len(doc_at):
        diagonal = doc_at - item_at
        order = np.lexsort((doc_at, diagonal))
        doc_at, item_at, diagonal = doc_at[order], item_at[order], diagonal[order]
        breaks = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(doc_at) != 1)) + 1
        starts, ends = np.r_[0, breaks], np.r_[breaks, len(doc_at)]
        best = np.lexsort((item_at[starts], doc_at[starts], starts - ends))[0]
        d, i, n = int(doc_at[starts[best]]), int(item_at[starts[best]]), int(ends[best] - starts[best]) + length - 1
        tiles.append((d, i, n))
        free = ((doc_at + length <= d) | (doc_at >= d + n)) & ((item_at + length <= i) | (item_at >= i + n))
        doc_at, item_at = doc_at[free], item_at[free]
    return tiles


class _Items:
    """Seeds of ``length`` words of benchmark items (name, word hashes), sorted by hash."""

    def __init__(self, items: list[tuple], length: int):
        seeds = [window_hashes(words, length) for _, words in items]
        self.length, self.names = length, [name for name, _ in items]
        self.words = np.array([len(words) for _, words in items])
        seed = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seed, kind="stable")
        self.seed = seed[order]
        self.item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.at = np.concatenate([*[np.arange(len(s)) for s in seeds], np.zeros(0, np.int64)])[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.seed >> np.uint64(64 - _TABLE_BITS)] = True

    def leaks(self, words: np.ndarray, coverage: float) -> list[tuple]:
        """(item, coverage, tiles) for every item of which enough is found among the words of a text."""
        windows = window_hashes(words, self.length)
        maybe = np.flatnonzero(self.table[windows >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(self.seed, windows[maybe], side) for side in ("left", "right"))
        count = high - low
        if not count.any():
            return []
        doc_at = np.repeat(maybe, count)
        entry = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        item, item_at, found = self.item[entry], self.at[entry], []
        for i in np.unique(item):
            mine = item == i
            # no tiling covers more words than the seeds themselves
            if len(np.unique((item_at[mine][:, None] + np.arange(self.length)))) < coverage * self.words[i]:
                continue
            tiles = greedy_tiles(doc_at[mine], item_at[mine], self.length)
            covered = sum(t[2] for t in tiles) / self.words[i]
            if covered >= coverage:
                found.append((self.names[i], float(covered), len(tiles)))
        return found


def _seed_tables(rows: list, least_words: int) -> list[_Items]:
    """Items by the length of their seeds: five words, or the whole of a shorter item."""
    by_length: dict[int, list[tuple]] = {}
    for r in rows:
        words = _hashes(r["text"])
        if len(words) >= max(1, least_words):
            by_length.setdefault(min(SEED_WORDS, len(words)), []).append((r["item_id"], words))
    return [_Items(items, length) for length, items in sorted(by_length.items())]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.8, least_words: int = 3) -> DataFrame:
    """(``doc_id``, ``item_id``, ``coverage``, ``n_tiles``) for every document that holds at least
    ``coverage`` of the words of a benchmark item in passages of five words or more, or the whole of a shorter item.

    Null texts hold nothing. Items below ``least_words`` are ordinary language rather than a leak and not searched.
    Repeated rows give repeated results; an empty benchmark gives none. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_library(spark)
    schema = "doc_id long, item_id long, coverage double, n_tiles long"
    items = benchmark.select("item_id", "text").filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    out = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(_seed_tables(rows, least_words))

        def search(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            hits = [(d, *leak) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for words in [_hashes(t.as_py())] for items in shared.value for leak in items.leaks(words, coverage)]
            columns = list(zip(*hits)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   names=["doc_id", "item_id", "coverage", "n_tiles"])

        found = map_batches(documents.select("doc_id", "text"), search, schema)
        out = found if block == 0 else out.union(found)
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their coverage."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
