"""Hard negatives: for an anchor and each of its nearest neighbours of the same label, the rows of
other labels that score nearly as high.

Rows are cut by label into blocks, and a worker builds a cover tree over each. One more coordinate
first gives all vectors of a block the same length, so that inner products depend on angles alone.
From level to level a tree's nodes cover their rows within half the distance. A node's centre and
covering radius bound the scores of all rows below it: nodes that lie outside an anchor's window of
scores, or below the last place of its ranking, are skipped. The leaves that remain are taken by
falling bound, and their rows scored exactly.

Anchors are asked in blocks of bounded size, which every worker holds while it goes through trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.shared import column, stored

POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this share of the positive, in percent.
LEAST_SHARE = 80
#: Rows of a tree, about, of a leaf, and of the leaves that are scored together, at most or about.
TREE, LEAF, SLAB = 4_096, 32, 512
#: Anchors that are asked at once, and rankings that a worker handles together.
ANCHORS, TOGETHER = 8_192, 512
TREE_COLUMNS = "vectors binary, keys array<long>, depth array<int>, parent array<int>, centre array<int>, radius array<double>, first array<int>, last array<int>"


class Tree(NamedTuple):
    """Rows in the order of the leaves, and nodes by depth, each over the rows `first` up to `last`."""

    vectors: np.ndarray
    keys: np.ndarray
    depth: np.ndarray
    parent: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray


def equal_lengths(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that makes all as long as the longest."""
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)])


def cover(points: np.ndarray, centre: int, within: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres further than `within` from each other that cover all points, and each point's nearest one."""
    away = np.linalg.norm(points - points[centre], axis=1)
    centres, nearest = [centre], np.zeros(len(points), int)
    while away.max() > within:
        centres.append(int(away.argmax()))
        new = np.linalg.norm(points - points[centres[-1]], axis=1)
        nearest[new < away] = len(centres) - 1
        away = np.minimum(away, new)
    return np.array(centres), nearest


def grow(vectors: np.ndarray, keys: np.ndarray) -> Tree:
    """The cover tree of a block of rows."""
    points, order = equal_lengths(vectors), []
    nodes: list[tuple[int, int, int, float, int, int]] = []

    def add(members: np.ndarray, centre: int, depth: int, parent: int) -> None:
        away = np.linalg.norm(points[members] - points[centre], axis=1)
        own, start = len(nodes), len(order)
        nodes.append((depth, parent, centre, float(away.max()), start, start + len(members)))
        if len(members) <= LEAF or not away.max():
            order.extend(members)
            return
        centres, nearest = cover(points[members], int(away.argmin()), away.max() / 2)
        for i, c in enumerate(centres):
            add(members[nearest == i], members[c], depth + 1, own)

    add(np.arange(len(keys)), 0, 0, -1)
    by_depth = sorted(range(len(nodes)), key=lambda i: nodes[i][0])
    place = {-1: -1} | {own: i for i, own in enumerate(by_depth)}
    depth, parent, centre, radius, first, last = map(np.array, zip(*[nodes[i] for i in by_depth]))
    now = np.empty(len(keys), int)
    now[order] = np.arange(len(keys))
    return Tree(vectors[order], keys[order], depth, np.array([place[p] for p in parent]), now[centre], radius, first, last)


class Asked(NamedTuple):
    """Rankings to fill: the anchor's vector and key, and the scores that count, from `low` to `high`."""

    vectors: np.ndarray
    anchor: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray


def leaf_bounds(tree: Tree, asked: Asked, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that some ranking needs, and the most that a row of each can score; -inf where it isn't needed."""
    length = np.linalg.norm(asked.vectors, axis=1)[:, None]
    longest = np.linalg.norm(tree.vectors, axis=1).max()
    full = np.maximum(length * longest, 1e-300)
    inner = np.zeros(len(tree.depth), bool)
    inner[tree.parent[1:]] = True
    leaves, bounds = [], []
    nodes, open_ = np.array([0]), np.ones((len(asked.low), 1), bool)
    while len(nodes):
        angle = np.arccos(np.clip(asked.vectors @ tree.vectors[tree.centre[nodes]].T / full, -1, 1))
        spread = 2 * np.arcsin(np.clip(tree.radius[nodes] / max(2 * longest, 1e-300), 0, 1))
        rounding = 1e-6 * full + 1e-6
        most = full * np.cos(np.maximum(angle - spread, 0)) + rounding
        fewest = full * np.cos(np.minimum(angle + spread, np.pi)) - rounding
        open_ = open_ & (most >= np.maximum(asked.low, least)[:, None]) & (fewest <= asked.high[:, None])
        some = open_.any(axis=0)
        ends = some & ~inner[nodes]
        leaves.append(nodes[ends])
        bounds.append(np.where(open_[:, ends], most[:, ends], -np.inf))
        at = np.full(len(tree.depth), -1)
        at[nodes[some]] = np.flatnonzero(some)
        nodes = np.flatnonzero((tree.parent >= 0) & (at[tree.parent] >= 0))
        open_ = open_[:, at[tree.parent[nodes]]]
    return np.concatenate(leaves), np.concatenate(bounds, axis=1)


def best_places(rank: np.ndarray, key: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """The `best` entries of each ranking: the highest scores, equal ones by key."""
    order = np.lexsort((key, -score, rank))
    start = np.searchsorted(rank[order], rank[order])
    return order[np.arange(len(order)) - start < best]


def search(tree: Tree, asked: Asked, found: tuple[np.ndarray, ...], least: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """`found` (ranking, key, score) with the tree's rows that belong there; raises `least`, the last places."""
    leaves, bounds = leaf_bounds(tree, asked, least)
    order = np.argsort(-bounds.max(axis=0, initial=-np.inf), kind="stable")
    slabs = np.cumsum((tree.last - tree.first)[leaves[order]]) // SLAB
    for slab in np.unique(slabs):
        own = order[slabs == slab]
        some = np.flatnonzero((bounds[:, own] >= least[:, None]).any(axis=1))
        if not len(some):
            continue
        rows = np.concatenate([np.arange(tree.first[x], tree.last[x]) for x in leaves[own]])
        score = asked.vectors[some] @ tree.vectors[rows].T
        good = (score >= np.maximum(asked.low, least)[some, None]) & (score <= asked.high[some, None])
        i, j = np.nonzero(good & (asked.anchor[some, None] != tree.keys[rows]))
        found = tuple(np.concatenate(x) for x in zip(found, (some[i], tree.keys[rows[j]], score[i, j])))
        kept = best_places(*found, best)
        found = tuple(x[kept] for x in found)
        full = np.bincount(found[0], minlength=len(least)) == best
        lowest = np.full(len(least), np.inf)
        np.minimum.at(lowest, found[0], found[2])
        least[full] = lowest[full]
    return found


def rankings(trees: DataFrame, asked: Asked, best: int, same_label: bool) -> DataFrame:
    """The `best` rows for each ranking, of the anchor's label or of all others: `ranking`, `key`, `score`, `rank`."""
    shared = trees.sparkSession.sparkContext.broadcast(asked)

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        all_asked = shared.value
        least = np.full(len(all_asked.low), -np.inf)
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            for row in batch.itertuples():
                keys = np.asarray(row.keys)
                tree = Tree(np.frombuffer(row.vectors).reshape(len(keys), -1), keys, *map(np.asarray, row[4:]))
                own = np.flatnonzero((all_asked.label == row.label) == same_label)
                for part in np.array_split(own, ceil(len(own) / TOGETHER) or 1):
                    mine = np.isin(found[0], part)
                    before = (np.searchsorted(part, found[0][mine]), found[1][mine], found[2][mine])
                    last = least[part]
                    new = search(tree, Asked(*(x[part] for x in all_asked)), before, last, best)
                    least[part] = last
                    found = tuple(np.concatenate([old[~mine], x]) for old, x in zip(found, (part[new[0]], new[1], new[2])))
        yield pd.DataFrame({"ranking": found[0], "key": found[1], "score": found[2].astype(np.int64)})

    place = F.row_number().over(Window.partitionBy("ranking").orderBy(F.desc("score"), "key"))
    found = trees.mapInPandas(ranked, "ranking long, key long, score long")
    return found.withColumn("rank", place).filter(F.col("rank") <= best)


def build_trees(rows: DataFrame, dimensions: int) -> DataFrame:
    """Cover trees over all rows (key, label, vector), each over about `TREE` rows of one label."""
    blocks = stored(rows.groupBy("label").agg(F.ceil(F.count("*") / TREE).alias("blocks")))
    placed = rows.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).drop("blocks")

    def planted(block: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([np.pad(np.asarray(v, float), (0, dimensions - len(v))) for v in block["vector"]])
        tree = grow(vectors, block["key"].to_numpy())
        return pd.DataFrame([[block["label"].iloc[0], tree.vectors.tobytes(), *tree[1:]]])

    total = blocks.agg(F.sum("blocks")).first()[0]
    return stored(placed.repartition(total, "label", "block").groupBy("label", "block").applyInPandas(planted, f"label long, {TREE_COLUMNS}"))


def mine(
    df: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", share: int = LEAST_SHARE
) -> DataFrame:
    """Hard negatives of the rows where `anchor` holds, for vectors of whole numbers.

    An anchor's positives are the `POSITIVES` rows of its label with the highest inner product. For
    each, the `NEGATIVES` highest rows of other labels count that score no more than it and at least
    `share` percent of it: `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`,
    `positive_score`, `negative_score`. Equal scores go by key.

    Keys and labels are whole numbers. Rows without a key, label or vector, and those with a null or
    non-finite number, take no part. Shorter vectors count as if filled up with zeros. Repeated rows
    count each, but none is a partner of its own key. Scores are exact below 2**53.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(column(key).cast("long").alias("key"), column(label).cast("long").alias("label"),
                     column(vector).cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = stored(rows.filter(finite & F.isnotnull("key") & F.isnotnull("label")))
    anchors, dimensions = rows.agg(F.count_if("anchor"), F.max(F.size("vector"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = df.sparkSession.createDataFrame([], schema)
    if not anchors:
        return result
    trees = build_trees(rows.drop("anchor"), dimensions)
    blocks = ceil(anchors / ANCHORS)
    for n in range(blocks):
        block = rows.filter(F.col("anchor") & (F.pmod(F.xxhash64("key"), F.lit(blocks)) == n)).toPandas()
        if len(block):
            result = result.union(negatives(trees, block, dimensions, share).select(result.columns))
    return result


def negatives(trees: DataFrame, block: pd.DataFrame, dimensions: int, share: int) -> DataFrame:
    """The hard negatives of a block of anchors (key, label, vector)."""
    vectors = np.stack([np.pad(np.asarray(v, float), (0, dimensions - len(v))) for v in block["vector"]])
    keys, labels, all_ = block["key"].to_numpy(), block["label"].to_numpy(), np.full(len(block), np.inf)
    near = rankings(trees, Asked(vectors, keys, labels, -all_, all_), POSITIVES, same_label=True).toPandas()
    own, score = near["ranking"].to_numpy(), near["score"].to_numpy()
    asked = Asked(vectors[own], keys[own], labels[own], -((-share * score) // 100), score)
    found = rankings(trees, asked, NEGATIVES, same_label=False)
    pairs = pd.DataFrame({"ranking": np.arange(len(near)), "anchor_id": keys[own], "positive_id": near["key"], "positive_score": score})
    pairs = trees.sparkSession.createDataFrame(pairs, "ranking long, anchor_id long, positive_id long, positive_score long")
    return stored(found.withColumnsRenamed({"key": "negative_id", "score": "negative_score"}).join(pairs, "ranking").drop("ranking"))
