"""Connected components of large edge lists."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of each batch: at most one edge (node, smallest node) per node."""
    for batch in batches:
        parent: dict = {}

        def find(x):
            root = x
            while parent.setdefault(root, root) != root:
                root = parent[root]
            while parent[x] != root:
                parent[x], x = root, parent[x]
            return root

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        pairs = [(x, find(x)) for x in list(parent)]
        pairs = [p for p in pairs if p[0] != p[1]]
        yield pa.record_batch([pa.array([p[0] for p in pairs], batch.schema.field("a").type),
                               pa.array([p[1] for p in pairs], batch.schema.field("a").type)], names=["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an undirected edge list with columns ``a`` and ``b``;
    ``root`` is the smallest node of the component.

    Batches of edges are first reduced to forests by union-find inside the tasks. Two steps then
    alternate until nothing changes: every node links its larger neighbours to its smallest one,
    then its smaller neighbours and itself to its smallest one. The number of rounds is
    logarithmic in the size of a component, no component meets in one task, and every round is
    a checkpoint.
    """
    kind = dict(edges.dtypes)["a"]
    current = materialize(edges.select("a", "b").filter("a <> b").mapInArrow(_forest, f"a {kind}, b {kind}").distinct())
    signature = None
    while True:
        both = current.select("a", "b").union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        floor = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(floor, "a")
        current = materialize(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
            .union(floor.select("a", F.col("m").alias("b"))).distinct())
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == signature:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b"), F.col("b")).distinct())
        signature = now
