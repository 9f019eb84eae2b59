"""Near-duplicate texts by order min-hash.

A text's runs of five words, each labelled with its number of earlier occurrences, are all
different. A sketch takes the few that come first under a hash function and hashes them in text
order, so texts share it if they hold the same passages in the same order. Texts that share one of
several sketches are candidates, unless short signatures of their runs differ more than similar
texts can. An alignment of their labelled runs within a diagonal band verifies them: the runs that
align, over all runs of either text, must reach the similarity asked.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.components import components
from wxarchive.llm.shared import maybe_in, noted, stored, texts

WORDS_IN_RUN = 5
SIMILARITY = 0.8
#: Sketches per text and runs in each: similar texts miss all of them less than seven times in 10,000.
SKETCHES, RUNS_IN_SKETCH = 20, 5
#: Texts of up to so many runs rarely share all runs of a sketch, so they get some more of fewer runs.
SHORT, SHORT_SKETCHES, RUNS_IN_SHORT_SKETCH = 40, 10, 2
#: In the first round one text of a bucket is compared with all others in it; in each later one, up
#: to so many times more.
MORE_LEADERS = 32
#: 64-bit words in a text's signature.
SIGNATURE_WORDS = 16
REMEMBERED = 150_000
#: Letters and digits in lower case, and all bytes that aren't ASCII, make words.
TO_SPACES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
ODD = np.random.default_rng(20).integers(1, 1 << 63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = WordHashes()


def labelled_runs(text: str) -> np.ndarray:
    """64-bit hashes of the text's runs of words in text order, no two alike.

    Texts of fewer words than a run are one run; texts without words have none.
    """
    words = text.lower().encode().translate(TO_SPACES).split()
    if not words:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(WORDS_IN_RUN, len(own))
    runs = np.zeros(len(own) - width + 1, np.uint64)
    for i in range(width):
        runs = (runs ^ own[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs, kind="stable")
    same = np.r_[False, runs[order[1:]] == runs[order[:-1]]]
    if same.any():
        place = np.arange(len(runs))
        earlier = place - np.maximum.accumulate(np.where(same, 0, place))
        runs[order] += earlier.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return runs


def sketches(runs: np.ndarray) -> list[int]:
    """A bucket for each hash function: its first few runs, in text order. Short texts have more buckets."""
    out = []
    for i, odd in enumerate(ODD):
        mixed = (runs ^ (runs >> np.uint64(32))) * odd
        sizes = [(RUNS_IN_SKETCH, i)]
        if len(runs) <= SHORT and i < SHORT_SKETCHES:
            sizes.append((RUNS_IN_SHORT_SKETCH, SKETCHES + i))
        for size, seed in sizes:
            few = np.sort(np.argpartition(mixed, size - 1)[:size]) if len(runs) > size else slice(None)
            out.append(xxhash.xxh64_intdigest(runs[few].tobytes(), seed) - (1 << 63))
    return out


def signature(runs: np.ndarray) -> list[int]:
    """For each of 1,024 ranges of hashes, whether an odd number of the runs is in it, as bits.

    Two texts' signatures differ in no more bits than there are runs in only one of them.
    """
    odd = np.bincount((runs >> np.uint64(54)).astype(np.int64), minlength=SIGNATURE_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def perhaps_similar() -> Column:
    """False for pairs of `signature`, `size` and `signature_a`, `size_a` that can't reach `SIMILARITY`."""
    differing = " + ".join(f"bit_count(signature[{i}] ^ signature_a[{i}])" for i in range(SIGNATURE_WORDS))
    most = (F.col("size") + F.col("size_a")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return F.expr(differing) <= most


def candidates(own: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts and leaders that may be similar, and in how many `buckets` they met.

    `own`: bucket, node, component, signature, size, buckets (all of the node's); `leaders`: the same
    of each bucket's leaders, named `node_a` and so on, but for their buckets. However many buckets
    two texts share, only the first that one leads makes a pair of them. If the other led that
    bucket before, they have met.
    """
    led = leaders.groupBy("node_a").agg(F.collect_list("bucket").alias("led"))
    leaders = leaders.withColumnRenamed("bucket", "bucket_a").join(led, "node_a")
    shared = F.array_intersect("buckets", "led")
    apart = F.col("component") != F.col("component_a")
    met = own.join(leaders, (F.col("bucket") == F.col("bucket_a")) & apart & perhaps_similar() & (F.col("bucket") == F.array_min(shared)))
    return met.groupBy(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).agg(F.sum(F.size(shared)).alias("buckets"))


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned runs over all runs of two texts; 0 where they can't reach `SIMILARITY`.

    Similar texts leave few runs out, so no aligned pair lies farther off the diagonal than that.
    """
    total = len(a) + len(b)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6  # rounding must not narrow the band
    at_a, at_b = at_a[near], at_b[near]
    n = len(at_a)
    if n < SIMILARITY * (total - n):
        return 0.0
    at_b = at_b[np.argsort(at_a)]
    if (np.diff(at_b) < 0).any():  # some passages changed places: the longest increasing order counts
        ends: list[int] = []
        for x in at_b.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        n = len(ends)
    return n / (total - n) if total > n else 1.0


def verified(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b) whose texts are similar; `runs`: node and its labelled runs."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        as_runs = lambda x: np.frombuffer(x, np.uint64)
        return pd.Series([aligned_similarity(as_runs(x), as_runs(y)) >= SIMILARITY for x, y in zip(a, b, strict=True)], dtype=bool)

    both = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
    return both.filter(similar("runs_a", "runs_b")).select("a", "b")


def classes_between(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b) that aren't connected yet, with their classes `class_a` and `class_b`."""
    both = pairs.join(known.toDF("a", "class_a"), "a", "left").join(known.toDF("b", "class_b"), "b", "left")
    both = both.select("a", "b", F.coalesce("class_a", "a").alias("class_a"), F.coalesce("class_b", "b").alias("class_b"))
    return both.filter("class_a != class_b")


def with_links(known: DataFrame, links: DataFrame) -> DataFrame:
    """`known` (node, component) after `links` (a, b) between its classes, or texts in none, have joined them."""
    merged = components(links)
    moved = known.join(merged.toDF("component", "into"), "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return stored(moved.union(merged.join(known.select("node"), "node", "left_anti")))


def similar_classes(members: DataFrame, signatures: DataFrame, runs: DataFrame) -> DataFrame:
    """`node` and `component` of the texts similar to others in a bucket.

    `members`: bucket, node; `signatures`: node, signature, size (its number of runs), buckets.
    In each round some texts lead: each is compared with all of its bucket that isn't connected with it and hasn't
    led before. Of the pairs found, each text's likeliest is verified at once; the others wait for the
    next round, and are verified if they still join different classes. Rounds go on until the
    texts of a bucket that haven't led are all connected and no pair waits.
    """
    known = members.sparkSession.createDataFrame([], "node long, component long")
    waiting, later = members, known.toDF("a", "b")
    turn, searching = 0, not members.isEmpty()
    while True:
        chosen = later
        if searching:
            own = waiting.join(known, "node", "left").withColumn("component", F.coalesce("component", "node")).join(signatures, "node")
            slot = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(MORE_LEADERS**turn)).alias("slot")
            leaders = own.groupBy("bucket", slot).agg(F.min(F.struct("node", "component", "signature", "size")).alias("l"))
            leaders = stored(leaders.select("bucket", *(F.col(f"l.{c}").alias(f"{c}_a") for c in ("node", "component", "signature", "size"))))
            pairs = stored(candidates(own, leaders))
            likeliest = pairs.groupBy("b").agg(F.max_by("a", F.struct("buckets", "a")).alias("a")).select("a", "b")
            chosen = later.union(likeliest)
            later = pairs.select("a", "b").join(likeliest, ["a", "b"], "left_anti")
        links = stored(classes_between(verified(chosen, runs), known).select("class_a", "class_b").toDF("a", "b").distinct())
        if not links.isEmpty():
            known = with_links(known, links)
        if not searching:
            return known
        later = stored(classes_between(later, known).select("a", "b"))
        waiting = waiting.join(leaders.select("bucket", F.col("node_a").alias("node")), ["bucket", "node"], "left_anti")
        component = F.coalesce("component", "node")
        classes = waiting.join(known, "node", "left").groupBy("bucket").agg(F.min(component).alias("low"), F.max(component).alias("high"))
        waiting = stored(waiting.join(classes.filter("low != high").select("bucket"), "bucket", "left_semi"))
        turn, searching = turn + 1, not waiting.isEmpty()
        if not searching and later.isEmpty():
            return known


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its class of similar texts and whether it stays.

    Columns: `key`, `class_id` (the smallest key in the class), `class_size`, `kept` and `row`, the
    row's monotonically_increasing_id in `docs`. Case and punctuation don't count. Texts of the
    same words are similar; null texts and those without words are similar to none. One row of a
    class stays: the one with the smallest key (null last), of repeated rows one.
    """

    @F.pandas_udf("digest binary, buckets array<long>, signature array<long>, size int")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for t in batch:
                runs = labelled_runs(t)
                out.append((xxhash.xxh3_128_digest(runs.tobytes()), sketches(runs), signature(runs), len(runs)) if len(runs) else (None, None, None, 0))
            yield pd.DataFrame(out, columns=["digest", "buckets", "signature", "size"])

    # Stored, because a second read of `docs` might number its rows otherwise.
    rows = stored(texts(docs, key, text).withColumn("row", F.monotonically_increasing_id()))
    base = stored(rows.select("row", "key", sketched("text").alias("s")).select("row", "key", "s.*"))
    same = stored(base.filter("digest is not null").groupBy("digest").agg(F.min("row").alias("node")))
    signatures = base.select(F.col("row").alias("node"), "signature", "size", "buckets")
    base = stored(base.join(same, "digest", "left").select("row", "key", F.coalesce("node", "row").alias("node"), F.when(F.col("row") == F.col("node"), F.col("buckets")).alias("buckets")))
    members = base.select(F.explode("buckets").alias("bucket"), "node")
    shared = members.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = stored(members.join(shared, "bucket", "left_semi"))
    signatures = stored(signatures.join(members.select("node").distinct(), "node", "left_semi"))
    spread = F.xxhash64("node").alias("spread")
    bits = rows.sparkSession.sparkContext.broadcast(noted(members.select(spread)))

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[maybe_in(bits.value, batch["spread"].to_numpy(np.int64).view(np.uint64))]
            for at in range(0, len(batch), 256):
                own = batch.iloc[at : at + 256]
                yield pd.DataFrame({"node": own["row"], "runs": [labelled_runs(t).tobytes() for t in own["text"]]})

    runs = stored(rows.select("row", F.xxhash64("row").alias("spread"), "text").mapInPandas(runs_of, "node long, runs binary"))
    found = similar_classes(members, signatures, runs)
    classed = base.join(found, "node", "left").select("row", "key", F.coalesce("component", "node").alias("class"))
    first = F.struct(F.isnull("key"), "key", "row")
    groups = stored(classed.groupBy("class").agg(F.min(first).alias("first"), F.count("*").alias("class_size")))
    return classed.join(groups, "class").select(
        F.col("key").alias(key), F.col("first.key").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept"), "row"
    )
