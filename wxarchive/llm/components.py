"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.shared import stored


def as_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch of links, one link from every node to the smallest that the batch connects it with."""
    for batch in batches:
        into: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := into.setdefault(x, x)) != x:
                into[x] = x = into[up]
            return x

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = sorted((root(a), root(b)))
            into[b] = a
        stars = [(root(x), x) for x in list(into)]
        yield pd.DataFrame([(a, b) for a, b in stars if a != b], columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of `links` (a, b: long).

    Each round, every node joins the neighbour that comes first, by id and in a random order by turns; the links
    between joined nodes go on to the next round. Links of a batch become stars first, which saves rounds. The number of rounds grows with the logarithm
    of the number of nodes, and no node's links have to meet in one task.
    """
    links = links.select("a", "b").filter("a != b")
    steps, turn = [], 0
    while True:
        links = links.mapInPandas(as_stars, "a long, b long")
        both = links.union(links.select("b", "a")).toDF("node", "other")
        order = lambda c: F.struct((F.xxhash64(F.lit(turn), c) if turn % 2 else F.lit(0)).alias("order"), F.col(c).alias("id"))
        joined = both.groupBy("node").agg(F.min(order("other")).alias("first"))
        joined = stored(joined.select("node", F.least("first", order("node"))["id"].alias("into")))
        steps.append(joined)
        links = links.join(joined.toDF("a", "into_a"), "a").join(joined.toDF("b", "into_b"), "b")
        links = stored(links.select(F.col("into_a").alias("a"), F.col("into_b").alias("b")).filter("a != b").distinct())
        turn += 1
        if links.isEmpty():
            break
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.toDF("into", "next"), "into", "left").select("node", F.coalesce("next", "into").alias("into"))
    found = stored(found)
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return stored(found.join(smallest, "into").select("node", "component"))
