"""Removal of passages that earlier documents already hold, by level-wise doubling of windows.

A window repeated at full length is repeated in each of its parts, so short windows are looked up
first and only those that occur in two documents are extended to twice their length, until the
asked length is reached or nothing is left. At the first level one short window stands for each
full window: the one with the smallest hash inside it, which is the same wherever the full window
occurs. Lookups are sorted streams of (window, document) pairs with constant state per task;
windows shared inside one batch of documents are settled there, so that a passage found in a large
part of all documents sends one row per batch to its task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import map_batches, window_hashes, word_hashes, words
from riskloom.session import ship_library

_PAIRS = "gram long, doc_id long, sure boolean"


def level_lengths(window_words: int) -> list[int]:
    """Window lengths from short to full; each is at most twice the one before."""
    lengths = [window_words]
    while lengths[0] > 8:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _smallest_within(hashes: np.ndarray, count: int) -> np.ndarray:
    """Minimum over every run of ``count`` neighbours."""
    size, current = 1, hashes
    while size < count:
        step = min(size, count - size)
        current = np.minimum(current[: len(current) - step], current[step:])
        size += step
    return current


def _anchors(hashes: np.ndarray, short: int, full: int) -> np.ndarray:
    """For every window of ``full`` words, the smallest hash of its windows of ``short`` words."""
    if len(hashes) < full:
        return hashes[:0]
    return _smallest_within(window_hashes(hashes, short), full - short + 1)


def _candidates(hashes: np.ndarray, known: np.ndarray, level: int, lengths: list[int]) -> np.ndarray:
    """Windows of this level whose parts are all repeated."""
    if level == 1:
        alive = np.isin(_anchors(hashes, lengths[0], lengths[1]), known)
    else:
        parts = np.isin(window_hashes(hashes, lengths[level - 1]), known)
        step = lengths[level] - lengths[level - 1]
        alive = parts[: max(0, len(parts) - step)] & parts[step:]
    return window_hashes(hashes, lengths[level])[alive]


def _pairs(ids: list, grams: list[np.ndarray], keep_first: bool) -> pa.RecordBatch:
    """(window, document) rows of one batch: one row per window goes on to be compared with other
    batches; documents already known to share a window are marked ``sure``."""
    sets = [np.unique(g) for g in grams]
    gram = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
    doc = np.repeat(np.array(ids, dtype=np.int64), [len(g) for g in sets])
    order = np.lexsort((doc, gram))
    gram, doc = gram[order], doc[order]
    start = np.r_[True, gram[1:] != gram[:-1]][: len(gram)]
    first = doc[np.maximum.accumulate(np.where(start, np.arange(len(gram)), 0))] if len(gram) else doc
    later = doc > first
    sure = later
    if keep_first:
        group = np.cumsum(start) - 1
        sure = later | (start & (np.bincount(group, weights=later) > 0)[group]) if len(gram) else later
    one, two = np.flatnonzero(start), np.flatnonzero(sure)
    return pa.record_batch(
        [np.r_[gram[one], gram[two]], np.r_[doc[one], doc[two]], np.r_[np.zeros(len(one), bool), np.ones(len(two), bool)]],
        names=["gram", "doc_id", "sure"])


def _shared(keep_first: bool):
    """Over rows sorted by (sure, window, document): the pairs whose window occurs in another
    document, without the smallest document unless ``keep_first``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # window, its smallest document, whether that one was returned
        for batch in batches:
            gram, doc = batch.column("gram").to_numpy(), batch.column("doc_id").to_numpy()
            sure = batch.column("sure").to_numpy(zero_copy_only=False)
            out = [(doc[sure], gram[sure])]
            gram, doc = gram[~sure], doc[~sure]
            if len(gram):
                if last:
                    gram, doc = np.r_[last[0], gram], np.r_[last[1], doc]
                start = np.r_[True, gram[1:] != gram[:-1]]
                at = np.flatnonzero(start)
                group = np.cumsum(start) - 1
                later = doc > doc[at][group]
                out.append((doc[later], gram[later]))
                several = np.bincount(group, weights=later) > 0
                fresh = several.copy()
                if last and last[2]:
                    fresh[0] = False
                if keep_first:
                    out.append((doc[at][fresh], gram[at][fresh]))
                done = bool(several[-1]) or bool(last and last[2] and len(at) == 1)
                last = (gram[-1], doc[at[-1]], done)
            yield pa.record_batch([np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])],
                                  names=["doc_id", "gram"])

    return run


def _known(pairs: DataFrame, keep_first: bool) -> DataFrame:
    """(id, known): per document the distinct windows that ``_shared`` reports."""
    # settled pairs need no meeting place and are spread evenly
    place = F.when(F.col("sure"), F.xxhash64("gram", "doc_id")).otherwise(F.col("gram"))
    return (pairs.repartition(place).sortWithinPartitions("sure", "gram", "doc_id")
            .mapInArrow(_shared(keep_first), "doc_id long, gram long")
            .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("gram").alias("known")))


def _array(column: pa.Array, row: int) -> np.ndarray:
    return column[row].values.to_numpy().view(np.uint64) if column[row].is_valid else np.zeros(0, np.uint64)


def remove_repeated_passages(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also starts in a
    document with a smaller ``doc_id``; windows are judged on the input.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by single spaces. Null texts have no words and
    give an empty text. Repeated rows and rows sharing an id never remove each other's words; rows
    without an id are returned whole and remove nothing.
    """
    ship_library(documents.sparkSession)
    lengths = level_lengths(window_words)
    texts = documents.select("doc_id", "text")

    def first_level(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [word_hashes(words(t)) for t in batch.column("text").to_pylist()]
        grams = [_anchors(h, lengths[0], lengths[1]) if len(lengths) > 1 else window_hashes(h, lengths[0]) for h in hashes]
        return _pairs(batch.column("doc_id").to_pylist(), grams, len(lengths) > 1)

    known = _known(map_batches(texts.filter("doc_id is not null"), first_level, _PAIRS), len(lengths) > 1)
    for level in range(1, len(lengths)):
        last = level == len(lengths) - 1

        def next_level(batch: pa.RecordBatch, level=level, last=last) -> pa.RecordBatch:
            batch = batch.filter(pc.is_valid(batch.column("known")))
            column = batch.column("known")
            grams = [_candidates(word_hashes(words(t)), _array(column, i), level, lengths)
                     for i, t in enumerate(batch.column("text").to_pylist())]
            return _pairs(batch.column("doc_id").to_pylist(), grams, not last)

        # a left join here as at the end, so that Spark shuffles the texts once for all levels
        joined = texts.join(known, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "known")
        known = _known(map_batches(joined, next_level, _PAIRS), not last)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        column, out = batch.column("known"), []
        for i, text in enumerate(batch.column("text").to_pylist()):
            tokens = words(text)
            gone = np.zeros(len(tokens) + 1, np.int64)
            if column[i].is_valid:
                hit = np.flatnonzero(np.isin(window_hashes(word_hashes(tokens), window_words), _array(column, i)))
                np.add.at(gone, hit, 1)
                np.add.at(gone, hit + window_words, -1)
            keep = np.cumsum(gone)[:-1] == 0
            kept = tokens if keep.all() else [t for t, k in zip(tokens, keep) if k]
            out.append((len(tokens), len(tokens) - len(kept), b" ".join(kept)))
        return pa.record_batch(
            [batch.column("doc_id"), pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
             pa.array([o[2] for o in out], pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    final = texts.join(known, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "known")
    return map_batches(final, cut, "doc_id long, n_words long, n_removed long, text string")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and the digest of the kept text of every document."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
