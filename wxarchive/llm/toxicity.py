"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts: one from words that mark toxic texts,
one from words of ordinary texts. A text is compressed in windows of one word with either
dictionary; how much shorter the toxic one makes a window is that word's distance. Compressed
lengths come in whole bytes, too coarse for short words, so every pair of neighbouring letters is
first written as four bytes. The largest distances of a text give its score through a logistic
curve calibrated on labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from heapq import nlargest
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.shared import column, stored

#: Labelled texts of each kind to learn from: a bounded sample, taken by the digest of their id.
SAMPLE_DOCS = 6_000
#: Words in each dictionary, at most.
TOXIC_WORDS, ORDINARY_WORDS = 800, 20_000
#: A word marks toxic texts if its share among them is so many times that among the others.
MARKING_RATIO = 20.0
#: Of a text, the largest distances that make up its score, and where they are cut off.
LARGEST, FARTHEST = 4, 24
#: The share of its length that a toxic window keeps at most.
SHORTENED = 0.75
REMEMBERED = 150_000
WORD = re.compile(r"\w+")
#: Longer unbroken runs are compressed in windows of this many letters.
WINDOW = 64


class Model(NamedTuple):
    """What scoring needs, a few hundred kB: dictionary words, most telling last, and the curve."""

    toxic: list[str]
    ordinary: list[str]
    weights: list[float]


class LetterPairs(dict):
    """Four bytes for each pair of neighbouring letters."""

    def __missing__(self, pair: str) -> bytes:
        code = self[pair] = zlib.crc32(pair.encode()).to_bytes(4, "little")
        return code


class Distances(dict):
    """How many bytes shorter the toxic dictionary makes a window, by window."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        super().__init__()
        self.pairs = LetterPairs()
        self.toxic, self.ordinary = self.compressor(toxic), self.compressor(ordinary)

    def wide(self, window: str) -> bytes:
        framed = f" {window} "
        return b"".join(map(self.pairs.__getitem__, map(add, framed, framed[1:])))

    def compressor(self, words: list[str]) -> zstandard.ZstdCompressor:
        content = b"".join(map(self.wide, words)) or b"\0" * 8
        settings = zstandard.ZstdCompressionParameters.from_level(
            19,
            strategy=zstandard.STRATEGY_BTOPT,
            search_log=3,
            target_length=8,
            min_match=3,
            window_log=21,
            write_content_size=0,
            write_checksum=0,
            write_dict_id=0,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def __missing__(self, window: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        wide = self.wide(window)
        toxic = len(self.toxic.compress(wide))
        # A window that the toxic dictionary hardly shortens is far from it, whatever the other does.
        d = len(self.ordinary.compress(wide)) - toxic if toxic < SHORTENED * len(wide) else 0
        self[window] = d
        return d

    def largest(self, text: str) -> list[int]:
        """The text's largest distances over all its windows, zeros where it has fewer."""
        words = WORD.findall(text.lower())
        if words and len(max(words, key=len)) > WINDOW:
            words = [w[i : i + WINDOW] for w in words for i in range(0, len(w), WINDOW)]
        found = nlargest(LARGEST, map(self.__getitem__, words))
        return [min(max(d, 0), FARTHEST) for d in found] + [0] * (LARGEST - len(found))


_DISTANCES: dict[int, Distances] = {}


def distances(model: Model) -> Distances:
    """The worker's distances for a model, kept between tasks."""
    key = hash((tuple(model.toxic), tuple(model.ordinary)))
    if key not in _DISTANCES:
        _DISTANCES.clear()
        _DISTANCES[key] = Distances(model.toxic, model.ordinary)
    return _DISTANCES[key]


def logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, the constant last."""
    x = np.c_[features, np.ones(len(features))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), gradient)
    return w


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model | None:
    """Learn from the labelled texts, at most `SAMPLE_DOCS` of each kind; None if a kind is missing.

    An id with several labels counts as toxic if one of them says so.
    """
    known = labels.select(column(key).alias("key"), column(label).cast("int").alias("toxic")).dropna()
    known = known.groupBy("key").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("key"), "key"
    chosen = [known.filter(F.col("toxic") == k).orderBy(*order).limit(SAMPLE_DOCS) for k in (0, 1)]
    sample = docs.select(column(key).alias("key"), column(text).alias("text")).dropna()
    sample = stored(sample.join(F.broadcast(chosen[0].union(chosen[1])), "key").select("text", "toxic"))
    counts = dict(sample.groupBy("toxic").count().collect())
    if not counts.get(0) or not counts.get(1):
        return None
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)")))).alias("word"))
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    ratio = ((F.col("toxic") + 0.5) / (counts[1] + 1)) / ((F.col("ordinary") + 0.5) / (counts[0] + 1))
    words = words.filter(F.length("word") <= WINDOW).withColumn("ratio", ratio)
    marking = words.filter((F.col("ratio") >= MARKING_RATIO) & (F.col("toxic") >= 5))
    toxic = [r.word for r in marking.orderBy(F.desc(F.col("toxic") * F.log("ratio")), "word").limit(TOXIC_WORDS).collect()]
    common = words.filter(F.col("ratio") < MARKING_RATIO / 8).orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS)
    model = Model(toxic[::-1], [r.word for r in common.select("word").collect()][::-1], [])

    @F.pandas_udf("array<int>")
    def largest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(distances(model).largest)

    found = sample.select("toxic", largest("text").alias("d")).toPandas()
    weights = logistic(np.array(found["d"].tolist(), float), found["toxic"].to_numpy(float))
    return model._replace(weights=weights.tolist())


def score(text: Column, model: Model | None) -> Column:
    """How likely a text is toxic, from 0 to 1, over the whole text. Null counts as empty.

    Without a model (no labelled texts of both kinds) every text scores 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, own = np.array(model.weights), distances(model)
        for batch in batches:
            x = np.array([own.largest(t) for t in batch], float).reshape(-1, LARGEST)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return scored(F.coalesce(text, F.lit("")))
