"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The model looks at whole candidate spans near digits: their shape, digit counts and the word before them, in English, French, German and Spanish.
Candidates may overlap, for example a number with and without its first group. A segmentation picks
spans that do not overlap and gives each a kind; its weight is the product of its spans' weights, and
dynamic programming over the (few) candidates finds the best one and, in training, the sum over all.
Spans found by the fixed patterns are always kept and never overlapped.

The weights are learned from short texts that ``example_texts`` makes up from rules.
"""

from __future__ import annotations

import functools
import random
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import map_batches
from riskloom.session import ship_library

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "secret", "account")
LEARNED = ("phone", "national_id", "secret", "account")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# starts at the first digit of a run and never gives digits back, which matches the same and keeps long runs linear
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
GROUP = re.compile(r"[0-9]+")
GAP = re.compile(r"[\x20().-]{1,2}\Z")
CUE = re.compile(r"([^\W\d_]+)[^\w]{1,4}\Z")
CUES = {
    "phone": frozenset("call fax handy mobile móvil phone portable tel tél telefon telefono teléfono telephone téléphone".split()),
    "national_id": frozenset("dni id identidad identité insurance nie nif nir security social sociale ssn steuernummer tax".split()),
    "secret": frozenset("apikey bearer clave contraseña kennwort key passe passwort password pwd secret token".split()),
    "account": frozenset("account compte cuenta iban konto".split()),
}
CUE_WORDS = frozenset().union(*CUES.values())
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}")
PHONE_SHAPES = frozenset([(3, 3, 4), (2, 2, 2, 2, 2), (4, 1, 2, 2, 2, 2), (3, 3, 3), (4, 7)])
ID_SHAPES = frozenset([(3, 2, 4), (1, 2, 2, 2, 3, 3, 2), (2, 3, 3, 3)])
MOST_GROUPS = 9
DIGITS_OR_BRACKET = frozenset("0123456789(")
LONGEST, LONGEST_ACCOUNT = 24, 42  # characters of a number in groups


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, leftmost and non-overlapping per kind."""
    out, free = [], 0
    if "@" in text:
        # a match is the run of local characters before an @ that a domain follows
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > free and LOCAL.match(text, start - 1, start):
                start -= 1
            if start < m.start():
                out.append(("email", start, m.end()))
                free = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append(("phone", *m.span()))
    return out


def _cue(text: str, start: int) -> str:
    """The word before a place, lower-cased."""
    found = CUE.search(text, max(0, start - 24), start)
    return found[1].lower() if found else ""


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Spans to be judged, outside ``taken``: runs of neighbouring digit groups, which may open like a bank account number, and
    words with letters and digits, short ones only after a word that announces personal data."""
    run: list[tuple[int, int]] = []
    out, seen = set(), 0
    for m in GROUP.finditer(text):
        start, end = m.span()
        if end <= seen:
            continue
        while start > 0 and text[start - 1].isalnum():
            start -= 1
        while end < len(text) and text[end].isalnum():
            end += 1
        seen, mixed = end, (start, end) != m.span()
        if mixed and (end - start >= 16 or end - start >= 6 and _cue(text, start) in CUE_WORDS):
            out.add((start, end))
        if mixed:
            run = [(start, end)] if end - start == 4 and ACCOUNT.match(text, start, end) else []
            continue
        run = [*run[1 - MOST_GROUPS :], (start, end)] if run and GAP.match(text, run[-1][1], start) else [(start, end)]
        for first, _ in run:
            first -= first > 0 and text[first - 1] == "("
            if 7 <= end - first <= (LONGEST if text[first] in DIGITS_OR_BRACKET else LONGEST_ACCOUNT):
                out.add((first, end))
    blocked = sorted((s, e) for _, s, e in taken)
    starts, reach = [s for s, _ in blocked], [0, *accumulate((e for _, e in blocked), max)]
    return sorted((s, e) for s, e in out if reach[bisect_left(starts, e)] <= s)


def span_features(text: str, start: int, end: int) -> list[float]:
    """Features of a whole span; each kind has its own weights for them."""
    span = text[start:end]
    shape = [len(g) for g in GROUP.findall(span)]
    digits = sum(shape)
    word = _cue(text, start)
    letters = any(c.isalpha() for c in span)
    account = bool(ACCOUNT.match(span)) and digits >= 12
    return [1.0, *[float(word in CUES[k]) for k in LEARNED], float(letters), float(letters and end - start >= 24),
            float(not letters and 9 <= digits <= 11), float(not letters and tuple(shape) in ID_SHAPES),
            float(not letters and tuple(shape) in PHONE_SHAPES), float("(" in span and ")" in span), float(len(shape) == 1),
            float(digits < 9), float(max(shape) > 4 and not letters), float(len(shape) > 4), float(account),
            float(account and (len(span) >= 26 or " " not in span)), float(letters and end - start < 16), float(span[0] == "0" and not letters),
            float(letters and span[:-1].isdigit()), float(" " in span and letters and not account),
            float(end < len(text) and text[end].isalnum() or start > 0 and text[start - 1] in ".-")]


def _before(spans: list[tuple[int, int]]) -> list[int]:
    """For spans sorted by end: how many end at or before the start of each."""
    places = np.array(spans)
    return np.searchsorted(places[:, 1], places[:, 0], side="right").tolist()


def best_segments(spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the segmentation with the highest sum of scores; spans left out count 0."""
    order = sorted(range(len(spans)), key=lambda i: (spans[i][1], spans[i][0]))
    spans, scores = [spans[i] for i in order], scores[order]
    before, best, kind = _before(spans), [0.0], scores.argmax(axis=1)
    for i, b in enumerate(before):
        best.append(max(best[i], best[b] + scores[i, kind[i]]))
    out, i = [], len(spans)
    while i:
        if best[i] == best[i - 1]:
            i -= 1
        else:
            out.append((*spans[i - 1], int(kind[i - 1])))
            i = before[i - 1]
    return out[::-1]


def span_marginals(spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of every (span, kind) under the model, by the forward and backward sums."""
    order = sorted(range(len(spans)), key=lambda i: (spans[i][1], spans[i][0]))
    ordered, weight = [spans[i] for i in order], np.exp(scores[order])
    before, total, n = _before(ordered), weight.sum(axis=1), len(spans)
    forward, backward = [1.0], np.zeros(n + 1)
    for i in range(n):
        forward.append(forward[i] + forward[before[i]] * total[i])
    backward[n] = 1.0
    for i in range(n - 1, -1, -1):
        backward[i] += backward[i + 1]
        backward[before[i]] += backward[i + 1] * total[i]
    out = np.zeros_like(scores)
    for i, o in enumerate(order):
        out[o] = forward[before[i]] * weight[i] * backward[i + 1] / forward[n]
    return out


def example_texts(count: int = 600, seed: int = 3) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up training texts with their spans: numbers, dates and codes in invented prose."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    mixed = lambda n, chars: "".join(rng.choice(chars) for _ in range(n - 2)) + "a7"
    prose = lambda: " ".join("".join(rng.choice("aeionrstl") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(1, 4)))
    letters = lambda n: "".join(rng.choice("ABCDEFGHJKLMNPRSTVXYZ") for _ in range(n))
    spaced = lambda *sizes: " ".join(map(number, sizes))
    iban = lambda: rng.choice(["DE", "FR", "ES", "IT", "GB"]) + number(2)
    # kind, how often a cue word stands before the value, value
    makers = [
        (0, 0.5, lambda: f"({number(3)}) {number(3)}-{number(4)}"), (0, 0.5, lambda: f"{number(3)}-{number(3)}-{number(4)}"),
        (0, 0.5, lambda: spaced(3, 3, 4)), (0, 0.5, lambda: f"0{spaced(1, 2, 2, 2, 2)}"), (0, 0.5, lambda: f"00{spaced(2, 1, 2, 2, 2, 2)}"),
        (0, 0.5, lambda: f"0{spaced(3, 7)}"), (0, 0.5, lambda: f"6{spaced(2, 3, 3)}"), (0, 1, lambda: f"0{number(9)}"),
        (1, 0.5, lambda: f"{number(3)}-{number(2)}-{number(4)}"), (1, 0.5, lambda: spaced(1, 2, 2, 2, 3, 3, 2)), (1, 0.5, lambda: spaced(2, 3, 3, 3)),
        (1, 1, lambda: number(8) + letters(1)), (2, 0.5, lambda: mixed(rng.randint(24, 44), "0123456789abcdef")),
        (2, 0.5, lambda: mixed(rng.randint(20, 40), "0123456789abcdefgXYZ")), (2, 1, lambda: mixed(rng.randint(7, 14), "abcdefghkmnprst0123")),
        (3, 0.5, lambda: f"{iban()} {spaced(4, 4, 4, 4, rng.randint(1, 3))}"), (3, 0.5, lambda: f"{iban()} {spaced(4, 4, 4, 4, 4)}"),
        (3, 0.5, lambda: iban() + number(rng.randint(18, 23))),
        (None, 0, lambda: f"20{number(2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}"), (None, 0, lambda: str(rng.randint(1, 10 ** rng.randint(1, 12)))),
        (None, 0, lambda: spaced(2, 3, 3)), (None, 0, lambda: f"{number(1)}.{number(2)}.{number(4)}"), (None, 0, lambda: f"{number(4)}-{number(4)}"),
        (None, 0, lambda: spaced(5, 5, 2)), (None, 0, lambda: f"section{number(2)}paragraph{number(1)}"),
    ]
    out = []
    for _ in range(count):
        text, spans = prose(), []
        for kind, cued, make in rng.choices(makers, k=rng.randint(1, 3)):
            cue = rng.choice(sorted(CUES[LEARNED[kind]])) + rng.choice([" ", ": ", " = \""]) if rng.random() < cued else ""
            value = make()
            text += f" {cue}"
            if kind is not None:
                spans.append((len(text), len(text) + len(value), kind))
            text += f"{value} {prose()}"
        out.append((text, spans))
    return out


@functools.cache
def trained_weights(steps: int = 100, penalty: float = 1e-3) -> np.ndarray:
    """Weights (feature, kind) of the highest penalised likelihood on the made-up texts."""
    data = []
    for text, truth in example_texts():
        spans = candidates(text, [])
        if spans:
            target = np.array([[float((*s, k) in truth) for k in range(len(LEARNED))] for s in spans])
            data.append((spans, np.array([span_features(text, *s) for s in spans]), target))
    weights = np.zeros((data[0][1].shape[1], len(LEARNED)))
    squares = np.full(weights.shape, 1e-6)
    for _ in range(steps):
        slope = -penalty * weights
        for spans, features, target in data:
            slope += features.T @ (target - span_marginals(spans, features @ weights)) / len(data)
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    return weights


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list, list]:
    """(spans of the fixed patterns, all spans), each sorted by kind and place."""
    text = text or ""
    key = lambda s: (KINDS.index(s[0]), s[1], s[2])
    base = sorted(base_spans(text), key=key)
    spans = candidates(text, base)
    if not spans:
        return base, base
    more = best_segments(spans, np.array([span_features(text, *s) for s in spans]) @ weights)
    return base, sorted([*base, *[(LEARNED[k], s, e) for s, e, k in more]], key=key)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` per document: arrays of (kind, start, end) in code points, end
    exclusive, of the fixed patterns and of everything found. Null and empty texts hold nothing; repeated
    rows give repeated results; other columns are ignored."""
    ship_library(documents.sparkSession)
    weights = trained_weights()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [find_spans(t, weights) for t in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("doc_id"), pa.array([named(f[0]) for f in found], kind),
                                pa.array([named(f[1]) for f in found], kind)], names=["doc_id", "base", "spans"])

    span = "array<struct<kind: string, start: long, end: long>>"
    return map_batches(documents.select("doc_id", "text"), find, f"doc_id long, base {span}, spans {span}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
