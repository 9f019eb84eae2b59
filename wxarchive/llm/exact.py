"""Exact deduplication routed by counting quotient filters.

Every text has a 64-bit fingerprint. A partition's fingerprints form a counting quotient filter:
the leading bits (the quotient) name a run, the run holds the other bits (the remainders) in order,
each with its count. Filters of several partitions merge run by run without loss. Only texts whose
fingerprint occurs more than once are then compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.shared import maybe_in, noted, stored, texts

#: Fingerprints in a run, about: more of them make more runs, not longer ones.
RUN = 1 << 15
WHITE_SPACE = b"\t\n\x0b\x0c\r "
#: Texts whose bytes are handed on together.
BATCH_ROWS = 256


def bare(text: str) -> bytes:
    """A text's bytes without ASCII white space."""
    return text.encode().translate(None, WHITE_SPACE)


def counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint once, in order, with the sum of its counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][: len(fingerprints)])
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(rows: DataFrame, n_rows: int) -> DataFrame:
    """The fingerprints (column `fp`) that occur more than once, from merged quotient filters."""
    bits = max(0, int(np.ceil(np.log2(max(n_rows, 1) / RUN))))
    rest = np.uint64(64 - bits)

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            fresh = batch["fp"].to_numpy(np.int64).view(np.uint64)
            own, counts = counted(np.r_[own, fresh], np.r_[counts, np.ones(len(fresh), np.int64)])
        if not len(own):
            return
        quotients = own >> rest if bits else np.zeros(len(own), np.uint64)
        remainders = own - (quotients << rest) if bits else own
        starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]][: len(own)])
        for a, b in zip(starts, [*starts[1:], len(own)], strict=True):
            yield pd.DataFrame({"quotient": [int(quotients[a])], "remainders": [remainders[a:b].tobytes()], "counts": [counts[a:b].tobytes()]})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        remainders = np.frombuffer(b"".join(group["remainders"]), np.uint64)
        remainders, counts = counted(remainders, np.frombuffer(b"".join(group["counts"]), np.int64))
        quotient = np.uint64(group["quotient"].iloc[0]) << rest if bits else np.uint64(0)
        return pd.DataFrame({"fp": (remainders[counts > 1] + quotient).view(np.int64)})

    runs = rows.select("fp").mapInPandas(filters, "quotient long, remainders binary, counts binary")
    return runs.groupBy("quotient").applyInPandas(merged, "fp long")


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`, telling which of the equal texts stays.

    Texts are equal if they are the same without ASCII white space; a null text counts as empty,
    and empty texts are equal. The longest original stays, of these the smallest `key` (null last),
    of repeated rows one. Columns: `key`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row`,
    the row's monotonically_increasing_id in `docs`.
    """

    @F.pandas_udf("n_chars long, text_sha256 string, fp long")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(t), hashlib.sha256(b := bare(t)).hexdigest(), xxhash.xxh64_intdigest(b)) for t in batch]
            n, sha, fp = zip(*found, strict=True) if found else ((), (), ())
            yield pd.DataFrame({"n_chars": np.array(n, np.int64), "text_sha256": sha, "fp": np.array(fp, np.uint64).view(np.int64)})

    rows = texts(docs, key, text)
    base = rows.select(F.monotonically_increasing_id().alias("row"), "key", digests("text").alias("d"))
    base = stored(base.select("row", "key", "d.*"))
    bits = rows.sparkSession.sparkContext.broadcast(noted(repeated_fingerprints(base, base.count())))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                own = [bare(t) for t in batch["text"].iloc[at : at + BATCH_ROWS]]
                hits = maybe_in(bits.value, np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)))
                yield pd.DataFrame({"bare": [b for b, hit in zip(own, hits, strict=True) if hit]}, dtype=object)

    equal = rows.select("text").mapInPandas(suspects, "bare binary").groupBy("bare").count().filter("count > 1")
    equal = equal.select(F.sha2("bare", 256).alias("text_sha256"))
    first = F.struct(-F.col("n_chars"), F.isnull("key"), "key", "row")
    groups = base.groupBy("text_sha256").agg(F.count("*").alias("size"), F.min(first).alias("first")).filter("size > 1")
    # Stored first: then both sides of the last join are dealt out for it, and Spark can split a large group.
    groups = stored(groups.join(equal, "text_sha256", "left_semi"))
    out = base.join(groups, "text_sha256", "left")
    alone = F.isnull("size")
    return out.select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("first.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256",
        "row",
    )
