"""Ranked lexical search: the documents that score highest for each query text.

A score is the inner product of a query's word weights and a document's impacts, in whole numbers.
Only the words of the queries count, so each document is stored once as a sparse vector over them.
Every worker then sorts the vectors it gets by length and cuts them into buckets. By the
Cauchy-Schwarz inequality, no document of a bucket can score more than the longest one's length
times the query's; once that falls below a query's current last place, the query is done with the
bucket and all after it. In the others, the documents' coordinates at the query's heaviest words
give a tighter bound, and only those that may still reach the ranking are scored exactly.

Queries are taken in blocks of bounded size, each held by every worker. Only the best documents of
each worker meet in the final ranking.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.licenses import TO_SPACES
from wxarchive.llm.shared import column, stored

BEST = 20
#: Characters of query text in a block, about.
BLOCK_CHARACTERS = 8_000_000
#: Documents in a bucket, and the query's heaviest words whose coordinates bound a score.
BUCKET, FOCUS = 2_048, 8


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any other characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode().lower().translate(TO_SPACES).split()


def impacts(counts: np.ndarray, length: np.ndarray, texts: int, total: int) -> np.ndarray:
    """The part of a score that a word adds to a document of `length` words, for a weight of one."""
    norm = 75 + (25 * length * texts) // total
    return (1_000_000_000 * counts) // (1000 * counts + 12 * norm)


class Query(NamedTuple):
    """A query's words by falling weight."""

    item: int
    terms: np.ndarray
    weights: np.ndarray


class Bucket:
    """Documents of similar length, by row and by word."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray, terms: np.ndarray, impact: np.ndarray, squares: np.ndarray):
        sizes = np.diff(starts)[rows]
        self.rows, self.squares, self.starts = rows, squares[rows], np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts[rows] - self.starts[:-1], sizes) + np.arange(self.starts[-1])
        self.terms, self.impact = terms[at], impact[at]
        by_term = np.argsort(self.terms, kind="stable")
        self.listed, self.holder = self.terms[by_term], np.repeat(np.arange(len(rows)), sizes)[by_term]
        self.listed_impact = self.impact[by_term]

    def may_reach(self, query: Query, least: int) -> np.ndarray:
        """The documents whose score may be `least` or more, by their coordinates at the heaviest words."""
        known, seen = np.zeros(len(self.rows)), np.zeros(len(self.rows))
        low = np.searchsorted(self.listed, query.terms[:FOCUS])
        high = np.searchsorted(self.listed, query.terms[:FOCUS], side="right")
        for weight, a, b in zip(query.weights[:FOCUS], low, high):
            known[self.holder[a:b]] += weight * self.listed_impact[a:b]
            seen[self.holder[a:b]] += self.listed_impact[a:b].astype(float) ** 2
        rest = np.sqrt((query.weights[FOCUS:].astype(float) ** 2).sum())
        return np.flatnonzero((known + rest * np.sqrt(np.maximum(self.squares - seen, 0))) * (1 + 1e-9) >= least)

    def scores(self, some: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for a query's weights by term."""
        sizes = self.starts[some + 1] - self.starts[some]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[some] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        sums = np.concatenate([[0], np.cumsum(dense[self.terms[at]] * self.impact[at])])
        return sums[ends] - sums[ends - sizes]


def best_of(batch: pd.DataFrame, queries: list[Query], least: np.ndarray, vocabulary: int, texts: int, total: int, best: int) -> pd.DataFrame:
    """The best documents of a batch for each query (item, key, score), if they score `least` or more.

    `least` rises to each query's last place where the batch fills its ranking.
    """
    batch = batch[batch["terms"].str.len() > 0].sort_values("key", na_position="first")
    if not len(batch):
        return pd.DataFrame({"item": [], "key": [], "score": []})
    sizes = batch["terms"].str.len().to_numpy()
    starts, terms = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(batch["terms"].to_numpy())
    impact = impacts(np.concatenate(batch["counts"].to_numpy()).astype(np.int64), np.repeat(batch["n"].to_numpy(), sizes), texts, total)
    squares = np.add.reduceat(impact.astype(float) ** 2, starts[:-1])
    order = np.argsort(-squares, kind="stable")
    buckets = [Bucket(order[i : i + BUCKET], starts, terms, impact, squares) for i in range(0, len(order), BUCKET)]
    dense, found = np.zeros(vocabulary, np.int64), []
    for i, query in enumerate(queries):
        dense[query.terms] = query.weights
        length = np.sqrt((query.weights.astype(float) ** 2).sum())
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for bucket in buckets:
            if length * np.sqrt(bucket.squares[0]) * (1 + 1e-9) < least[i]:
                break
            some = bucket.may_reach(query, least[i])
            own = bucket.scores(some, dense)
            rows, scores = np.concatenate([rows, bucket.rows[some[own >= least[i]]]]), np.concatenate([scores, own[own >= least[i]]])
            first = np.lexsort((rows, -scores))[:best]  # rows are in the order of keys
            rows, scores = rows[first], scores[first]
            if len(first) == best:
                least[i] = max(least[i], scores[-1])
        dense[query.terms] = 0
        found.append(pd.DataFrame({"item": query.item, "key": batch["key"].to_numpy()[rows], "score": scores}))
    return pd.concat(found, ignore_index=True)


def as_vectors(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's `key`, number of words `n`, and the `terms` it shares with the vocabulary with their `counts`."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def vector(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for each in batch:
                own = words(each)
                ids = [i for i in map(known.value.get, own) if i is not None]
                rows.append((len(own), *np.unique(np.array(ids, np.int32), return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select(column(key).alias("key"), vector(column(text)).alias("v")).select("key", "v.*")


def search_block(docs: DataFrame, items: pd.DataFrame, key: str, text: str, best: int) -> DataFrame:
    """The best documents for a block of items (item, words): `item`, `rank`, `key`, `score`."""
    vocabulary = {w: i for i, w in enumerate(sorted({w for own in items["words"] for w in own}))}
    vectors = stored(as_vectors(docs, key, text, vocabulary))
    texts, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    queries = []
    for item, own in zip(items["item"], items["words"]):
        weights = {i: c * floor(1000 * log((2 * texts + 2) / (2 * holders.get(i, 0) + 1))) for i, c in Counter(map(vocabulary.get, own)).items()}
        ordered = sorted(weights.items(), key=lambda x: -x[1])
        queries.append(Query(item, np.array([i for i, _ in ordered], np.int64), np.array([w for _, w in ordered], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = np.ones(len(shared.value), np.int64)
        for batch in batches:
            yield best_of(batch, shared.value, least, len(vocabulary), texts, total, best)

    found = vectors.mapInPandas(ranked, f"item long, key {vectors.schema['key'].dataType.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    return stored(found.withColumn("rank", place).filter(F.col("rank") <= best))


def search(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    best: int = BEST,
) -> DataFrame:
    """For each row of `items` its `best` documents: `item_key`, `rank` (from 1), `key`, `score`.

    The highest score comes first, equal ones by ascending key, null first. Only scores above 0
    count, so null and empty texts are neither found nor find anything. Rare words weigh more,
    repeated ones in a query count each time, and long documents get less for each. Whole texts
    count; repeated rows are ranked each, and other columns are ignored.
    """
    queries = stored(items.select(F.monotonically_increasing_id().alias("item"), column(item_key).alias("name"), column(item_text).alias("text")))
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = ceil(size / BLOCK_CHARACTERS)
    names = queries.select("item", F.col("name").alias(item_key))
    found = None
    for n in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == n).select("item", "text").toPandas()
        block["words"] = block["text"].map(words)
        own = search_block(docs, block[block["words"].str.len() > 0], key, text, best)
        found = own if found is None else found.union(own)
    if found is None:
        found = docs.select(F.lit(0).cast("long").alias("item"), column(key).alias("key"), F.lit(0).cast("long").alias("score"), F.lit(0).alias("rank")).limit(0)
    return found.join(names, "item").select(column(item_key), F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score")
