"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

Documents are compared as sets of five-word shingles. Equal sets collapse into one class before
anything is compared, so exact copies cost one row each. A signature has 131 slots; every shingle
visits the slots in the order of a pseudo-random permutation and offers ``rank + fraction`` to the
slot it visits at each rank, so later ranks stop as soon as every slot holds a smaller value. Slots
``(a * rank + b) mod 131`` run through all slots because 131 is prime, and any two slots get every
pair of distinct ranks equally often, which is what lowers the variance against independent hashes.

26 bands of five slots propose candidates: two sets with similarity 0.85 miss each other in every
band once in two million times, with 0.80 once in thirty thousand. Small buckets propose all their pairs. In larger
buckets, each class first takes part in its largest one alone, which proposes the strongest spanning
forests of its members under a parity sketch of the full sets, so rows grow with members and not with
pairs. Every proposed pair is checked on the full sets. As sketches only estimate, all large buckets then
propose the strongest pairs of each group still apart, without the pairs already refused, until no
pair is left that could be similar enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.graph import components
from riskloom.llm.text import map_batches, mix, window_hashes, word_hashes, words
from riskloom.session import run_folder, ship_library

SLOTS = 131
BANDS, BAND_SLOTS = 26, 5
SKETCH_BITS = 2048
SMALL_BUCKET = 8
BLOCK = 2000
FORESTS = 3
ERRORS = 4  # standard errors by which an estimate may miss the similarity asked for
_EMPTY = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased shingles; a shorter text is one shingle."""
    hashes = word_hashes(words(text, lower=True))
    return np.unique(window_hashes(hashes, min(shingle_words, len(hashes)))) if len(hashes) else hashes


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash of every set, one row each. Values hold the rank in their top 8 bits."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    out = np.full((len(sets), SLOTS), _EMPTY)
    flat = out.reshape(-1)
    stride = (mix(items ^ _STEP) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    slot = (mix(items + _STEP) % np.uint64(SLOTS)).astype(np.int64)
    for rank in range(SLOTS):
        fraction = mix(items + np.uint64(int(_STEP) * (rank + 2) % 2**64)) >> np.uint64(8)
        np.minimum.at(flat, owner * SLOTS + slot, fraction | np.uint64(rank << 56))
        unfinished = (out.max(axis=1) >> np.uint64(56)) > rank
        going = unfinished[owner]
        if not going.any():
            break
        owner, items, stride, slot = owner[going], items[going], stride[going], slot[going]
        slot = (slot + stride) % SLOTS
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    parts = signature[:, : BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(BAND_SLOTS):
        key = mix(key * _STEP + parts[:, :, i])
    return key


def _level(size: int) -> int:
    return max(0, int(size - 1).bit_length() - 10)


def parity_sketch(items: np.ndarray) -> bytes:
    """Two bit maps of element parities, over samples of about 512-1024 and half as many elements,
    so that two sets of nearly equal size always share a sampling level. The bits in which two maps
    differ tell how many elements differ."""
    level, maps = _level(len(items)), []
    spread = mix(items ^ np.uint64(0xA5A5A5A5))
    for lev in (level, level + 1):
        chosen = spread[(spread & np.uint64((1 << lev) - 1)) == 0] >> np.uint64(40)
        odd = np.bincount((chosen % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
        maps.append(np.packbits(odd.astype(np.uint8)).tobytes())
    return b"".join(maps)


def _features(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
    bands = band_keys(signatures(sets)).view(np.int64)
    full = [len(s) > 0 for s in sets]
    return pa.record_batch(
        [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
         pa.array([xxhash.xxh3_128_digest(s.tobytes()) if ok else None for s, ok in zip(sets, full)], pa.binary()),
         pa.array([b.tolist() if ok else None for b, ok in zip(bands, full)], pa.list_(pa.int64())),
         pa.array([parity_sketch(s) if ok else None for s, ok in zip(sets, full)], pa.binary())],
        names=["doc_id", "n_shingles", "node", "bands", "sketch"])


class Estimates:
    """Similarities of sets estimated from their sizes and parity sketches; -1 for pairs that lie below ``least`` by
    more than the estimate's error."""

    def __init__(self, sizes: np.ndarray, sketches: np.ndarray, least: float):
        self.sizes, self.least = sizes, least
        self.level = np.array([_level(s) for s in sizes])
        self.low, self.high = sketches[:, : SKETCH_BITS // 64], sketches[:, SKETCH_BITS // 64 :]

    def of(self, i: int) -> np.ndarray:
        """Similarity of set ``i`` with every set."""
        level = self.level
        other = np.where((level == level[i] - 1)[:, None], self.high, self.low)
        own = np.where((level == level[i] + 1)[:, None], self.high[i], self.low[i])
        differing = np.bitwise_count(other ^ own).sum(axis=1).astype(float)
        left = np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9)
        apart = -SKETCH_BITS / 2 * np.log(left) * 2.0 ** np.maximum(level, level[i])
        total = self.sizes + self.sizes[i]
        # elements that differ at the similarity asked for; sampling and shared bits make the estimate vary
        most, sampled = total * (1 - self.least) / (1 + self.least), 2.0 ** np.maximum(level, level[i])
        error = np.sqrt(most * (sampled - 1) + 2 * most**2 / SKETCH_BITS)
        possible = (abs(level - level[i]) <= 1) & (apart <= most + ERRORS * error + 1)
        return np.where(possible, (total - apart) / (total + apart), -1.0)


def spanning_pairs(sizes: np.ndarray, sketches: np.ndarray, least: float, forests: int = FORESTS) -> list[tuple[int, int]]:
    """Pairs of the strongest spanning forest by estimated similarity, then of the strongest forest among the pairs
    left, and so on, ``forests`` in all."""
    n, estimates = len(sizes), Estimates(sizes, sketches, least)
    used: list[list[int]] = [[i] for i in range(n)]
    pairs = []
    for _ in range(forests):
        before = len(pairs)
        best, parent, inside, at = np.full(n, -1.0), np.full(n, -1), np.zeros(n, bool), 0
        for _ in range(n - 1):
            inside[at] = True
            near = estimates.of(at)
            near[used[at]] = -1.0
            better = near > best
            best[better], parent[better] = near[better], at
            at_next = int(np.argmax(np.where(inside, -2.0, best)))
            if best[at_next] >= 0:
                a, b = int(parent[at_next]), at_next
                pairs.append((a, b))
                used[a].append(b)
                used[b].append(a)
            at = at_next
        if len(pairs) == before:
            break
    return pairs


def pairs_between_groups(sizes: np.ndarray, sketches: np.ndarray, least: float, group: np.ndarray,
                         refused: list[list[int]], most: int) -> list[tuple[int, int]]:
    """For every group but the largest, its ``most`` strongest pairs with members of other groups, without those
    ``refused`` (positions by member). Any pair of two groups has an end outside the largest one, so nothing is
    left when this finds nothing."""
    estimates, largest = Estimates(sizes, sketches, least), int(np.argmax(np.bincount(group)))
    found: dict[int, list[tuple[float, int, int]]] = {}
    for i in np.flatnonzero(group != largest).tolist():
        near = estimates.of(i)
        near[group == group[i]] = -1.0
        near[refused[i]] = -1.0
        possible = np.flatnonzero(near >= 0)
        strongest = possible[np.argsort(-near[possible], kind="stable")[:most]]
        both = found.get(group[i], []) + [(-near[j], i, j) for j in strongest.tolist()]
        found[group[i]] = sorted(both)[:most]
    return [(i, j) for pairs in found.values() for _, i, j in pairs]


def _propose(table: pa.Table, similarity: float, most: int) -> pa.Table:
    nodes = table.column("node").to_pylist()
    place = {x: i for i, x in enumerate(nodes)}
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(nodes), -1)
    sizes = table.column("n_shingles").to_numpy().astype(float)
    if most:
        group = np.unique(np.array([x.hex() for x in table.column("root").to_pylist()]), return_inverse=True)[1]
        refused = [[place[x] for x in others or () if x in place] for others in table.column("refused").to_pylist()]
        pairs = pairs_between_groups(sizes, sketches, similarity, group, refused, most)
    else:
        pairs = spanning_pairs(sizes, sketches, similarity)
    return pa.table({"a": pa.array([min(nodes[i], nodes[j]) for i, j in pairs], pa.binary()),
                     "b": pa.array([max(nodes[i], nodes[j]) for i, j in pairs], pa.binary())})


def shared_bands(reps: DataFrame) -> DataFrame:
    """(``node``, ``n_shingles``, ``key``, ``members``) for every band that a class shares with others."""
    rows = reps.select("node", "n_shingles", F.explode("bands").alias("key"))
    return rows.join(rows.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"), "key")


def small_bucket_pairs(bands: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of buckets up to ``SMALL_BUCKET`` members whose sizes allow the similarity."""
    return (bands.filter(F.col("members") <= SMALL_BUCKET).groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct("node", "n_shingles"))).alias("m"))
            .select(F.posexplode("m").alias("i", "x"), "m")
            .select("x", F.explode(F.expr("slice(m, i + 2, size(m))")).alias("y"))
            .filter(F.least("x.n_shingles", "y.n_shingles") >= similarity * F.greatest("x.n_shingles", "y.n_shingles"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def large_bucket_pairs(bands: DataFrame, members: DataFrame, similarity: float, most: int = 0) -> DataFrame:
    """Pairs (a, b) in larger buckets, from ``members`` (``node``, ``n_shingles``, ``sketch``, ``root``, ``refused``):
    the strongest forests or, with ``most``, that many pairs of each group with others. Buckets above ``BLOCK``
    members are compared block against block."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return (bands.filter(F.col("members") > SMALL_BUCKET)
            .select("key", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("key", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .join(members, "node")
            .groupBy("key", "i", "j").applyInArrow(lambda t: _propose(t, similarity, most), "a binary, b binary"))


def _saved(table: DataFrame) -> DataFrame:
    """The table written to the shared folder and read back, which also tells Spark its size."""
    folder = run_folder(table.sparkSession, "near-duplicate-pairs")
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def linked_classes(documents: DataFrame, classes: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """(``node``, ``root``) of every class that is linked with another."""
    similarity = percent / 100
    bands = _saved(shared_bands(reps))
    large, most = bands.filter(F.col("members") > SMALL_BUCKET), FORESTS
    members = _saved(reps.select("node", "n_shingles", "sketch").join(large.select("node"), "node", "left_semi"))
    first = members.withColumns({"root": F.col("node"), "refused": F.lit(None).cast("array<binary>")})
    # near copies share most bands; one band each links nearly all of them
    one_each = large.groupBy("node").agg(F.max(F.struct("members", "key")).alias("m")).select("node", "m.*")
    pairs = small_bucket_pairs(bands, similarity).union(large_bucket_pairs(one_each, first, similarity)).distinct()
    checked = _saved(checked_pairs(documents, classes, pairs, percent))
    while True:
        roots = components(checked.filter("linked"))
        named = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = named.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x <> y").select("key")
        no = checked.filter("not linked")
        refused = (no.select(F.col("a").alias("node"), "b").union(no.select("b", "a")).groupBy("node")
                   .agg(F.collect_set("b").alias("refused")))
        now = (members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).join(refused, "node", "left"))
        most *= 8  # few rounds, as each sends the members of large buckets to their tasks again
        pairs = _saved(large_bucket_pairs(large.join(apart, "key"), now, similarity, most).distinct())
        if pairs.isEmpty():
            return roots
        checked = checked.union(_saved(checked_pairs(documents, classes, pairs, percent)))


def _sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    raw = [shingle_set(t).tobytes() for t in batch.column("text").to_pylist()]
    return pa.record_batch([pa.array([xxhash.xxh3_128_digest(r) for r in raw], pa.binary()), pa.array(raw, pa.binary())],
                           names=["node", "items"])


def checked_pairs(documents: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs with ``linked``: whether their full sets have ``100 * intersection >= percent * union``."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # a short list of documents is sent to the texts, so that these are not shuffled
    wanted = _saved(ends.join(classes, "node").select(F.col("doc_id").alias("id")).distinct())
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sets = map_batches(texts.select("text"), _sets, "node binary, items binary").dropDuplicates(["node"])

    def overlap(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(p, q, assume_unique=True))
            keep.append(100 * both >= percent * (len(p) + len(q) - both))
        return pa.record_batch([batch.column("a"), batch.column("b"), pa.array(keep, pa.bool_())], names=["a", "b", "linked"])

    matched = (pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a")
               .join(sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b"))
    return map_batches(matched, overlap, "a binary, b binary, linked boolean")


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by at least ``percent`` percent shared five-word shingles.

    Returns one row per row of ``documents`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether the row carries that id). Texts that are null or hold no word have an empty
    set, link with nothing and are kept. Rows are judged by their own text, so repeated rows share a
    group, and a row without an id takes part but is kept only if its group has no id at all.
    """
    spark = documents.sparkSession
    ship_library(spark)
    folder = run_folder(spark, "near-duplicates")
    map_batches(documents.select("doc_id", "text"), _features,
                "doc_id long, n_shingles long, node binary, bands array<long>, sketch binary").write.parquet(folder)
    features = spark.read.parquet(folder)
    # everything but the id follows from the set, so any row of a class can stand for it
    reps = features.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")])
    classes = features.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    roots = linked_classes(documents, classes, reps, percent)
    named = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(groups, "root").select("node", "component_id")
    return (features.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
