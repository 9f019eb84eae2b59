"""Near-duplicate vectors through a forest of random projection trees.

Every tree splits the vectors again and again by a random direction at the median. Vectors close
to a split go to both sides, so close pairs rarely part, and several trees catch those that do.
Vectors are compared within leaves only, in tiles of bounded size. Each vector carries the list of
its leaves, so a pair that meets several times counts in its first leaf alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.components import components
from wxarchive.llm.shared import column, stored

SIMILARITY = 0.98
TREES = 5
#: Vectors that the splits are fitted to; all others are only sent down the trees.
SAMPLE_VECTORS = 20_000
#: Vectors in a leaf, about, and in one side of a tile at most, about.
LEAF, TILE = 1_000, 512
#: Vectors this close to a split go to both sides, in units of how far linked ones lie apart there.
SPILL = 0.5


class Split(NamedTuple):
    """A node of a tree: its direction, where it splits, and the nodes on either side; -1 ends."""

    direction: np.ndarray
    at: float
    low: int
    high: int


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spill_width(dimensions: int) -> float:
    return SPILL * np.sqrt(2 * (1 - SIMILARITY) / dimensions)


def grow(sample: np.ndarray, scale: float, rng: np.random.Generator) -> list[Split]:
    """A tree over sampled unit vectors, each of which stands for `scale` vectors."""
    nodes: list[Split] = []
    spill = spill_width(sample.shape[1])

    def add(points: np.ndarray) -> int:
        direction = rng.standard_normal(points.shape[1])
        direction /= np.linalg.norm(direction)
        along = points @ direction
        at = float(np.median(along)) if len(along) else 0.0
        low, high = points[along <= at + spill], points[along > at - spill]
        dense = max(len(low), len(high)) > 0.9 * len(points)  # a split that parts little only makes copies
        nodes.append(Split(direction, at, -1, -1))
        own = len(nodes) - 1
        if len(points) * scale <= LEAF or len(points) < 8 or dense:
            nodes[own] = Split(direction, np.inf, -1, -1)
        else:
            nodes[own] = Split(direction, at, add(low), add(high))
        return own

    add(sample)
    return nodes


def leaves(trees: list[list[Split]], vectors: np.ndarray) -> list[list[int]]:
    """The leaves of each unit vector over all trees, numbered across them, in order."""
    found: list[list[int]] = [[] for _ in vectors]
    spill, first = spill_width(vectors.shape[1]), 0
    for nodes in trees:
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            i, rows = waiting.pop()
            node = nodes[i]
            if node.low < 0:
                for r in rows:
                    found[r].append(first + i)
                continue
            along = vectors[rows] @ node.direction
            waiting += [(node.low, rows[along <= node.at + spill]), (node.high, rows[along > node.at - spill])]
        first += len(nodes)
    return [sorted(x) for x in found]


def smallest_reachable(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest of `node` that links lead to, its own included."""
    to, new = node.copy(), np.ones(len(node), bool)
    for start in np.argsort(node):
        reached = np.array([start]) if new[start] else []
        while len(reached):
            to[reached], new[reached] = node[start], False
            reached = np.flatnonzero(linked[reached].any(axis=0) & new)
    return to


def compare(tile: pd.DataFrame) -> pd.DataFrame:
    """Links within a tile: each node's number of linked vectors, and the smallest node that links lead to.

    A tile of one block compares it with itself, one of two blocks compares these with each other.
    """
    x = unit_rows(np.stack([np.frombuffer(v, np.float64) for v in tile["vector"]]))
    leaf, node, copies = tile["leaf"].iloc[0], tile["node"].to_numpy(), tile["copies"].to_numpy(np.int64)
    linked = x @ x.T >= SIMILARITY
    np.fill_diagonal(linked, False)
    if tile["low"].iloc[0] != tile["high"].iloc[0]:
        block = tile["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return pd.DataFrame({"node": [], "links": [], "to": []}).astype("int64")
    linked, node, copies = linked[np.ix_(some, some)], node[some], copies[some]
    before = [[i for i in own if i < leaf] for own in tile["leaves"].iloc[some]]
    names = {i: k for k, i in enumerate(sorted({i for own in before for i in own}))}
    met = np.zeros((len(some), len(names)), np.float32)
    for r, own in enumerate(before):
        met[r, [names[i] for i in own]] = 1
    first = linked & (met @ met.T == 0)
    return pd.DataFrame({"node": node, "links": first @ copies, "to": smallest_reachable(linked, node)})


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between vectors of the same label whose cosine reaches `SIMILARITY`.

    One row per row of `df`: `key`, `n_links` (other vectors linked directly), `component_id` (the
    smallest key reachable by links, its own included) and `kept` (whether that is its own). Vectors
    that are null, all zeros, or hold null or non-finite numbers, and those without a label, link
    with nothing. Shorter vectors count as if filled up with zeros. Equal vectors are compared once,
    for all of their rows.
    """
    values = F.transform(column(vector), lambda x: x.cast("double"))
    good = F.isnotnull("label") & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    good &= F.exists("v", lambda x: x != 0)
    base = df.select(F.monotonically_increasing_id().alias("row"), column(key).alias("key"), column(label).alias("label"), values.alias("v"))
    base = stored(base.withColumn("good", F.coalesce(good, F.lit(False))))
    usable = base.filter("good")
    classes = stored(usable.groupBy("label", "v").agg(F.min("row").alias("node"), F.count("*").alias("copies")))
    n, dimensions = classes.agg(F.count("*"), F.max(F.size("v"))).first()
    alone = base.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return alone

    def filled(series: pd.Series) -> np.ndarray:
        return np.stack([np.pad(np.asarray(v, np.float64), (0, dimensions - len(v))) for v in series])

    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS).select("v").toPandas()["v"]
    rng = np.random.default_rng(7)
    points = unit_rows(filled(sample))
    forest = df.sparkSession.sparkContext.broadcast([grow(points, n / len(points), rng) for _ in range(TREES)])

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = filled(batch["v"])
                yield batch[["label", "node", "copies"]].assign(vector=[v.tobytes() for v in x], leaves=leaves(forest.value, unit_rows(x)))

    kind = base.schema["label"].dataType.simpleString()
    sent = stored(classes.mapInPandas(routed, f"label {kind}, node long, copies long, vector binary, leaves array<int>"))
    placed = sent.withColumn("leaf", F.explode("leaves"))
    blocks = placed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / TILE).alias("blocks"))
    placed = placed.join(stored(blocks.filter("blocks > 1")), ["label", "leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = stored(tiles.groupBy("label", "leaf", "low", "high").applyInPandas(compare, "node long, links long, to long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    classes = classes.join(links, "node", "left").join(joined, "node", "left")
    classes = classes.select("label", "v", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = stored(usable.select("key", "label", "v").join(classes, ["label", "v"]).select("key", "component", "n_links"))
    smallest = members.groupBy("component").agg(F.min("key").alias("component_id"))
    members = members.join(stored(smallest), "component").select(F.col("key").alias(key), "n_links", "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))
    rest = base.filter("not good").select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    return members.union(rest)
