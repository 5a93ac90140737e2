"""Names the language of texts by n-gram filters that hold one bit per language.

Training finds, per language, the letter n-grams that mark it: those that enough of its texts hold, and that are not
far more common in another language. They go into one Bloom filter per language. The filters lie side by side
(bit-sliced): a slot is a bit mask over languages, so the bitwise AND of an n-gram's slots gives all languages
that hold it at once.

A text gets the language that holds most of its n-grams. The share of hits that a filter gives by chance is known from
how full it is and is taken off first. The score is the winner's part of the corrected shares of all languages.
Equal shares go to the language with more training texts, then by code point.

Texts are read whole, in pieces, so memory does not grow with their length. A text that is missing or has no letter is
``und`` with score 0. Rows without a language or text teach nothing; without any training row every text is
``und``. Repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskloom.llm.text import map_batches, mix
from riskloom.session import ship_library

UNKNOWN = "und"
LENGTHS = (2, 4)
# texts of each language that training reads at most (about; chosen by a hash of the text)
TRAINING_TEXTS = 4_000
LEAST_SHARE = 0.002  # of a language's training texts must hold an n-gram
LEAST_RATIO = 0.1  # of its share in the language where it is most common
SLOT_BITS = 20
HASHES = 3
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


def _grams(text: str, lengths=LENGTHS) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a text, a piece at a time. Runs of other characters count as one space, so that
    n-grams know where words start and end; n-grams of one text never span two pieces."""
    for at in range(0, len(text), PIECE):
        piece = text[at : at + PIECE].lower()
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = _letters()[points]
        if not letters.any():
            continue
        points = np.where(letters, points, np.uint32(32))
        keep = letters.copy()
        keep[1:] |= letters[:-1]
        spaced = np.concatenate([[32], points[keep], [32]]).astype(np.uint64)
        for n in lengths:
            if len(spaced) >= n:
                gram = np.full(len(spaced) - n + 1, n, dtype=np.uint64)
                for i in range(n):
                    gram = (gram << np.uint64(16)) + gram + spaced[i : len(spaced) - n + 1 + i]
                yield mix(gram)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(SLOT_BITS * i)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    languages: list[str]  # those with more training texts first
    masks: np.ndarray  # (word of 64 languages, slot)

    def chance(self) -> np.ndarray:
        """Share of unknown n-grams that each language's filter takes for its own."""
        full = [np.count_nonzero(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        return (np.array(full) / self.masks.shape[1]) ** HASHES

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float]:
        hits, total = np.zeros(len(self.languages)), 0
        for grams in _grams(text or ""):
            total += len(grams)
            slots = _slots(grams)
            for word, masks in enumerate(self.masks):
                held = masks[slots[0]]
                for s in slots[1:]:
                    held = held & masks[s]
                for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                    hits[i] += np.count_nonzero(held & np.uint64(1 << i % 64))
        if not total or not self.languages:
            return UNKNOWN, 0.0
        shares = np.maximum((hits / total - chance) / np.maximum(1 - chance, 1e-9), 0)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0


def train_filters(texts: DataFrame, most_texts: int = TRAINING_TEXTS, least_share: float = LEAST_SHARE,
                  least_ratio: float = LEAST_RATIO) -> LanguageFilters:
    """Filters from labelled texts (text, lang). Of a language with more than ``most_texts`` about that many are
    read, chosen by a hash. The driver gets the filled slots, whose number is fixed."""
    ship_library(texts.sparkSession)
    labelled = texts.select("lang", "text").filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), dtype=np.uint64)
    if not languages:
        return LanguageFilters(languages, masks)
    known = texts.sparkSession.createDataFrame([(x, i, min(1.0, most_texts / counts[x])) for i, x in enumerate(languages)],
                                               "lang string, number int, part double")
    chosen = labelled.join(F.broadcast(known), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("part") * 1_000_003)

    def text_grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams = [np.unique(np.concatenate(list(_grams(t)) or [np.zeros(0, np.uint64)])) for t in batch.column("text").to_pylist()]
        numbers = np.repeat(batch.column("number").to_numpy(), [len(g) for g in grams])
        # counted per batch first, which leaves far fewer rows to shuffle
        pairs, times = np.unique(np.rec.fromarrays([numbers, np.concatenate(grams)], names="number,gram"), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs["number"].astype(np.int32)), pa.array(pairs["gram"].view(np.int64)), pa.array(times)],
                                          names=["number", "gram", "texts"])

    held = map_batches(chosen.select("number", "text"), text_grams, "number int, gram long, texts long")
    sizes = chosen.groupBy("number").agg(F.count("*").alias("of"))
    shares = held.groupBy("gram", "number").agg(F.sum("texts").alias("texts")).join(F.broadcast(sizes), "number")
    shares = shares.withColumn("share", F.col("texts") / F.col("of")).filter(F.col("share") >= least_share)
    per_gram = shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("number", "share")).alias("held"))
    marks = per_gram.select("gram", "most", F.inline("held")).filter(F.col("share") >= least_ratio * F.col("most"))
    mask = (1 << SLOT_BITS) - 1
    slots = F.explode(F.array(*[F.shiftrightunsigned("gram", SLOT_BITS * i).bitwiseAND(F.lit(mask)) for i in range(HASHES)]))
    bits = marks.select(slots.alias("slot"), F.floor(F.col("number") / 64).alias("word"), F.expr("shiftleft(1L, number % 64)").alias("bit"))
    filled = bits.groupBy("word", "slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    masks[filled["word"].to_numpy(), filled["slot"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, masks)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) of every row."""
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(filters)
    id_type = documents.schema["doc_id"].dataType

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        chance = shared.value.chance()
        found = [shared.value.predict(t, chance) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(to_arrow_type(id_type)), pa.array([x for x, _ in found], pa.string()),
                                           pa.array([s for _, s in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return map_batches(documents.select("doc_id", "text"), convert, f"doc_id {id_type.simpleString()}, lang_pred string, score double")


def _held_out():
    """A quarter of the documents, by id, teaches nothing; documents without an id do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(documents, train_filters(documents.filter(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
