"""Licence notices in documents: winnowed fingerprints find candidates, banded alignment confirms them.

Every template is cut into windows of three words; of each run of three windows the smallest hash is its
fingerprint, and so is every window of marked words. They form an inverted index that is small and goes to
every task. Where a document holds one, the template is aligned with the text around that place. Words
that tell a licence from others are marked in its templates and must stand there unchanged.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.license_notices import TEMPLATES
from riskloom.llm.text import map_batches, window_hashes, word_hashes
from riskloom.session import ship_library

GRAM, RUN, BAND = 3, 3, 6
# GPLv3 is three words, and Non-Commercial is one
TOKEN = re.compile(r"[al]?gpl(?=v?[0-9])|v(?=[0-9])|non-commercial|share-alike|no-deriv(?:ative)?s|[^\W_]+(?:\.[0-9]+)*", re.I)

# spellings of one word
SAME = {"v": "version", "ver": "version", "licence": "license", "licenced": "licensed", "noderivs": "noderivatives"}
MARKED = re.compile(r"\[([^\]]*)\]")


def _tokens(text: str) -> list[bytes]:
    """Words in lower case, one spelling each; version 2.0 is version 2."""
    plain = (t.lower().removesuffix(".0").replace("-", "") for t in TOKEN.findall(text))
    return [SAME.get(t, t).encode("utf-8", "surrogatepass") for t in plain]


def _phrase(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def winnow(hashes: np.ndarray) -> dict[int, int]:
    """Fingerprint -> first position of its window."""
    grams = window_hashes(hashes, GRAM)
    out: dict[int, int] = {}
    for i in range(max(1, len(grams) - RUN + 1) if len(grams) else 0):
        run = grams[i : i + RUN]
        out.setdefault(int(run.min()), i + int(run.argmin()))
    return out


def banded_alignment(template: list, text: list, diagonal: int, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, first, last text position) of the best alignment of the whole template in which
    text position minus template position stays within ``band`` of ``diagonal``."""
    before = {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i + diagonal - band), min(len(text), i + diagonal + band + 1)):
            best = max(before.get(j, (0, 0, -1)), row.get(j - 1, (0, 0, -1)))
            if text[j] == word:
                matched, start, _ = before.get(j - 1, (0, 0, -1))
                best = max(best, (matched + 1, start if matched else -j, j))
            row[j] = best
        before = {**{j: v for j, v in before.items() if j not in row}, **row}
    matched, start, last = max(before.values(), default=(0, 0, -1))
    return matched, -start, last


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """(``doc_id``, ``license``, ``coverage``, ``start``, ``end``) for every notice of which at least
    ``coverage`` of the words stand in a document in order; positions are code points, end exclusive.

    Words of a template in square brackets must stand in the notice unchanged and next to each other.
    Where notices of several licences overlap, the one with more matched words is reported. Null and
    empty texts hold none. Repeated rows give repeated results; other columns are ignored.
    """
    ship_library(documents.sparkSession)
    known = [(name, _tokens(text), [_phrase(_tokens(m)) for m in MARKED.findall(text)])
             for name, texts in (TEMPLATES if templates is None else templates).items() for text in texts]
    index: dict[int, list[tuple[int, int]]] = {}
    for number, (_, words, marked) in enumerate(known):
        grams = window_hashes(word_hashes(words), GRAM).tolist()
        places = {*winnow(word_hashes(words)).values(),
                  *[i for i in range(len(grams)) if any(_phrase(words[i : i + GRAM]) in m for m in marked)]}
        for at in sorted(places):
            index.setdefault(grams[at], []).append((number, at))
    # a document is aligned only if it holds the first word of a fingerprint somewhere
    keys = np.array(sorted(index), dtype=np.uint64)
    table = np.zeros(1 << 20, bool)
    table[keys >> np.uint64(44)] = True

    def notices(text: str) -> list[tuple]:
        words = _tokens(text)
        grams = window_hashes(word_hashes(words), GRAM)
        places = np.flatnonzero(table[grams >> np.uint64(44)])
        found, tried = [], set()
        for place in places.tolist():
            for number, at in index.get(int(grams[place]), ()):
                name, template, marked = known[number]
                diagonal = place - at
                if (number, diagonal) in tried:
                    continue
                tried.add((number, diagonal))
                low = max(0, diagonal - BAND)
                near = words[low : diagonal + len(template) + BAND]
                around = _phrase(near)
                if not all(m in around for m in marked):
                    continue
                matched, first, last = banded_alignment(template, near, diagonal - low)
                notice = _phrase(near[first : last + 1])
                if matched >= coverage * len(template) and all(m in notice for m in marked):
                    found.append((matched, name, matched / len(template), low + first, low + last))
        chosen: list[tuple] = []
        for hit in sorted(found, key=lambda h: (-h[0], -h[2], h[3], h[1])):
            if all(hit[4] < c[3] or hit[3] > c[4] for c in chosen):
                chosen.append(hit)
        if not chosen:
            return []
        spans = [m.span() for m in TOKEN.finditer(text)]
        return sorted((name, share, spans[first][0], spans[last][1]) for _, name, share, first, last in chosen)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(d, *n) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) if t for n in notices(t)]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["doc_id", "license", "coverage", "start", "end"])

    return map_batches(documents.select("doc_id", "text"), scan,
                       "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
