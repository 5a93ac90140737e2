"""Toxicity scores from a convolutional text classifier trained in numpy.

Words are looked up by hash in an embedding table. Filters one, two and three words wide slide over the
text, each filter keeps its largest response, and a logistic layer turns the responses into a score.
Because a filter is linear in its words, its response is a sum of per-word values that are computed once
after training, so scoring costs a few table lookups per word. Words seen in fewer than ``LEAST_TEXTS``
training texts share one embedding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import map_batches, word_hashes, words
from riskloom.session import ship_library

WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 8
LEAST_TEXTS = 3
TABLE_BITS = 20
TRAINING_TEXTS = 8_000
EPOCHS, RATE, BATCH = 6, 0.01, 32
_EDGES = b".,;:!?\"'()[]"


def _hashes(text: str | None) -> np.ndarray:
    return word_hashes([w.strip(_EDGES) for w in words(text, lower=True)])


class ToxicityModel:
    """``fit`` on texts and 0/1 labels, then ``score`` texts; ``thresholds`` holds one cut per language."""

    def __init__(self, seed: int = 11):
        self.random = np.random.default_rng(seed)
        self.thresholds: dict[str | None, float] = {}

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers: 0 pads the end, 1 is any unknown word."""
        found = self.slots[hashes >> np.uint64(64 - TABLE_BITS)]
        ids = np.where(self.names[found] == hashes, found, 1)
        return np.r_[ids, np.zeros(max(WIDTHS) - 1, ids.dtype)] if len(ids) else np.zeros(max(WIDTHS), np.int32)

    def fit(self, texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
        labels = np.asarray(labels, float)
        hashes = [_hashes(t) for t in texts]
        sets = [np.unique(h) for h in hashes]
        name, inverse = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
        owner = np.repeat(labels, [len(s) for s in sets])
        seen, toxic = np.bincount(inverse, minlength=len(name)), np.bincount(inverse, owner, minlength=len(name))
        often = seen >= LEAST_TEXTS
        name, seen, toxic = name[often], seen[often], toxic[often]
        base = (labels.sum() + 1) / (len(labels) + 2)
        # evidence of a word: deviation of its toxic texts from their expected number
        evidence = (toxic - seen * base) / np.sqrt(seen * base * (1 - base) + 1)
        order = np.argsort(np.abs(evidence), kind="stable")  # of words in one slot the most telling stays
        self.names = np.r_[np.zeros(2, np.uint64), name]
        self.slots = np.ones(1 << TABLE_BITS, np.int32)
        self.slots[name[order] >> np.uint64(64 - TABLE_BITS)] = order + 2
        self.table = self.random.normal(0, 0.05, (len(name) + 2, SIZE))
        self.table[2:, 0] += np.clip(evidence, -3, 8) / 4
        self.table[0] = 0
        self.filters = [self.random.normal(0, 0.1, (w, SIZE, FILTERS)) for w in WIDTHS]
        for f in self.filters:
            f[:, 0] += 1 / len(f)
        self.shift = np.zeros(len(WIDTHS) * FILTERS)
        self.weights, self.bias = np.full(len(self.shift), 0.1 if len(labels) else 0.0), float(np.log(base / (1 - base)))
        ids = [self._ids(h) for h in hashes]
        for epoch in range(EPOCHS if ids else 0):
            rate = RATE * (1 - epoch / EPOCHS)
            for at in np.array_split(self.random.permutation(len(ids)), max(1, len(ids) // BATCH)):
                self._step([ids[i] for i in at], labels[at], rate)
        self._prepare()
        return self

    def _step(self, ids: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
        """One Adagrad step on the logistic loss; only the words at each filter's maximum get a gradient."""
        if not hasattr(self, "sums"):
            self.sums = {k: np.full(v.shape, 1e-3) for k, v in self._parameters().items()}
        used, places_used = np.unique(np.concatenate(ids), return_inverse=True)
        self._prepare(used)  # of a large vocabulary, a step needs only the words in its texts
        local = np.split(places_used, np.cumsum([len(i) for i in ids])[:-1])
        found = [self._responses(numbers) for numbers in local]
        peaks = np.array([f[0] for f in found])
        # the words under each filter's maximum, by text, place in the filter, and filter
        held = np.array([[w[f[1] + k] for k in range(max(WIDTHS))] for w, f in zip(ids, found)])
        pooled = np.maximum(peaks, 0)
        error = 1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - labels
        back = error[:, None] * self.weights * (peaks > 0)
        grads = {"weights": error @ pooled, "bias": error.sum(), "shift": back.sum(axis=0)}
        rows, values = [], []
        for n, width in enumerate(WIDTHS):
            mine = slice(n * FILTERS, (n + 1) * FILTERS)
            part = back[:, mine, None]
            grads[f"filter{n}"] = np.array([(self.table[held[:, k, mine]] * part).sum(axis=0).T for k in range(width)])
            for k in range(width):
                rows.append(held[:, k, mine].ravel())
                values.append((self.filters[n][k].T * part).reshape(-1, SIZE))
        for k, g in grads.items():
            g = g / len(ids) + (1e-3 * self.weights if k == "weights" else 0)
            self.sums[k] += g * g
            self._add(k, -rate * g / np.sqrt(self.sums[k]))
        at, where = np.unique(np.concatenate(rows), return_inverse=True)
        g = np.zeros((len(at), SIZE))
        np.add.at(g, where, np.concatenate(values) / len(ids))
        self.sums["table"][at] += g * g
        self.table[at] -= rate * g / np.sqrt(self.sums["table"][at])
        self.table[0] = 0

    def _parameters(self) -> dict[str, np.ndarray]:
        return {"table": self.table, "weights": self.weights, "shift": self.shift, "bias": np.array(self.bias),
                **{f"filter{n}": f for n, f in enumerate(self.filters)}}

    def _add(self, name: str, change) -> None:
        if name == "bias":
            self.bias += float(change)
        elif name.startswith("filter"):
            self.filters[int(name[6:])] += change
        else:
            getattr(self, name)[...] += change

    def _prepare(self, some: np.ndarray | slice = slice(None)) -> None:
        """Response of every word, or of ``some``, at every place of every filter."""
        table = self.table[some]
        self.parts = [[(table @ f[k]).astype(np.float32) for k in range(len(f))] for f in self.filters]

    def _responses(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter and the place where it starts."""
        peaks, places, count = [], [], len(ids) - max(WIDTHS) + 1
        for n, width in enumerate(WIDTHS):
            sums = self.parts[n][0].take(ids[:count], axis=0)
            for k in range(1, width):
                sums += self.parts[n][k].take(ids[k : k + count], axis=0)
            places.append(sums.argmax(axis=0))
            peaks.append(sums[places[-1], np.arange(FILTERS)])
        return np.concatenate(peaks) + self.shift, np.concatenate(places)

    def score(self, texts: list[str | None]) -> np.ndarray:
        peaks = np.array([self._responses(self._ids(_hashes(t)))[0] for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-(np.maximum(peaks, 0) @ self.weights + self.bias)))

    def calibrate(self, scores: np.ndarray, labels: np.ndarray, languages: list[str | None]) -> None:
        """Per language the cut with the best F1 on labelled scores; key None is the cut over all."""
        languages = np.array([x or "" for x in languages], object)
        for name in [None, *sorted(set(languages) - {""})]:
            mine = np.ones(len(scores), bool) if name is None else languages == name
            order = np.argsort(-scores[mine], kind="stable")
            s, hits = scores[mine][order], np.cumsum(labels[mine][order])
            if len(s) and hits[-1] >= 5:
                best = int(np.argmax(2 * hits / (np.arange(1, len(s) + 1) + hits[-1])))
                self.thresholds[name] = float((s[best] + (s[best + 1] if best + 1 < len(s) else 0)) / 2)

    def center(self) -> None:
        """Shift all scores so that the common threshold becomes one half."""
        odds = {k: np.log(t / (1 - t)) for k, t in self.thresholds.items() if 0 < t < 1}
        common = odds.get(None, 0.0)
        self.bias -= float(common)
        self.thresholds = {k: float(1 / (1 + np.exp(common - v))) for k, v in odds.items()}


def train_toxicity(examples: DataFrame, most_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on a hash-random sample of at most ``most_texts`` rows of ``text``, ``lang`` and ``toxic``. A third
    of the sample is first left out to find the thresholds. Without examples every score is one half."""
    sample = (examples.filter("toxic is not null").orderBy(F.xxhash64(F.lit(5), "text"), "toxic").limit(most_texts)
              .select("text", "lang", "toxic").toPandas())
    texts, labels, languages = sample["text"].tolist(), sample["toxic"].to_numpy(dtype=float), sample["lang"].tolist()
    apart = np.arange(len(texts)) % 3 == 0
    model = ToxicityModel().fit(texts, labels)
    if apart.any() and not apart.all():
        trial = ToxicityModel().fit([t for t, a in zip(texts, apart) if not a], labels[~apart])
        model.calibrate(trial.score([t for t, a in zip(texts, apart) if a]), labels[apart],
                        [x for x, a in zip(languages, apart) if a])
        model.center()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``toxic`` (score above the threshold of the row's language, or the
    common one) per document. Scores depend on the text alone; null and empty texts are scored like a
    text of one unknown word at most. Repeated rows give repeated results."""
    spark = documents.sparkSession
    ship_library(spark)
    model.__dict__.pop("sums", None)  # only needed in training
    shared = spark.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, cuts = shared.value.score(batch.column("text").to_pylist()), shared.value.thresholds
        common = cuts.get(None, 0.5)
        toxic = [bool(s >= cuts.get(x, common)) for s, x in zip(scores, batch.column("lang").to_pylist())]
        return pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array(toxic, pa.bool_())],
                               names=["doc_id", "score", "toxic"])

    return map_batches(documents.select("doc_id", "text", "lang"), score, "doc_id long, score double, toxic boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others are held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out).select("doc_id", "toxic").distinct()
    # texts are read for as many labelled ids as training may use
    chosen = labels.filter("toxic is not null").orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_TEXTS)
    model = train_toxicity(documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id"))
    return (score_toxicity(documents, model).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic"))
