"""URL filtering with rules found by binary search in a sorted array of digests.

Every rule is a host and the beginning of a path. The rules' 64-bit digests are kept sorted in
one file, which Spark hands to every executor and which tasks map into memory, so its pages are
shared by all workers of a machine. A url's possible rules are looked up all at once; a hit
counts only if the rule's stored text is the one asked for, so digests that collide do no harm.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm.shared import texts

#: Urls judged at a time: their candidate rules are held in memory together.
BATCH_ROWS = 2_000


class Rule(NamedTuple):
    """What happens to urls on `host` and its subdomains whose path begins with `path`."""

    host: str
    path: str
    verdict: str


def write_index(rules: Iterable[Rule], path: str) -> None:
    """Write the rules' digest file: a header, sorted digests, text ends and the texts.

    Of rules with the same host and path the first counts.
    """
    unique: dict[str, Rule] = {}
    for rule in rules:
        unique.setdefault(f"{rule.host}\n{rule.path}", rule)
    keyed = sorted((xxhash.xxh64_intdigest(k), k, r.verdict) for k, r in unique.items())
    texts_ = [f"{k}\n{verdict}".encode() for _, k, verdict in keyed]
    lengths = sorted({len(r.path) for r in unique.values()})
    header = json.dumps({"n": len(keyed), "path_lengths": lengths}).encode()
    header += b" " * (-len(header) % 8)
    with open(path, "wb") as f:
        f.write(struct.pack("<Q", len(header)) + header)
        f.write(np.array([d for d, _, _ in keyed], "<u8").tobytes())
        f.write(np.cumsum([0, *map(len, texts_)]).astype("<u8").tobytes())
        f.write(b"".join(texts_))


class Index:
    """A digest file mapped into memory."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        at = 8 + int(raw[:8].view("<u8")[0])
        header = json.loads(raw[8:at].tobytes())
        n, self.path_lengths = header["n"], header["path_lengths"]
        self.digests = raw[at : at + 8 * n].view("<u8")
        self.ends = raw[at + 8 * n : at + 16 * n + 8].view("<u8")
        self.texts = raw[at + 16 * n + 8 :]

    def find(self, keys: list[str]) -> list[str | None]:
        """Each key's verdict, or None where no rule has exactly this host and path."""
        found: list[str | None] = [None] * len(keys)
        if not len(self.digests) or not keys:
            return found
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, digests)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests)
        for i in hits:
            k = int(at[i])
            while k < len(self.digests) and self.digests[k] == digests[i]:  # several rules may share a digest
                text = self.texts[int(self.ends[k]) : int(self.ends[k + 1])].tobytes().decode()
                key, _, verdict = text.rpartition("\n")
                if key == keys[i]:
                    found[i] = verdict
                k += 1
        return found

    def candidates(self, host: str, path: str) -> Iterator[str]:
        """Keys of all rules that could fit, the longest first; of equal length, the longer host."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        pairs = [(h, path[:n]) for h in hosts for n in self.path_lengths if n <= len(path)]
        pairs.sort(key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))
        return (f"{h}\n{p}" for h, p in pairs)


def judge(
    spark: SparkSession, pages: DataFrame, rules: Iterable[Rule], default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Every row's `key`, `host`, `path`, deciding `rule` (host and path) and `verdict`.

    The longest fitting rule decides; without one, `rule` is null and `verdict` is `default`.
    Null urls and texts without `://` have an empty host and path, which no rule fits. The rules
    are a list that the caller holds; every executor keeps the digest file on its disk. Repeated
    rows are judged each; other columns are ignored.
    """
    name = f"url-rules-{uuid4().hex}"
    write_index(rules, SparkFiles.get(name))  # in the session's own folder for files, which Spark cleans up
    spark.sparkContext.addFile(SparkFiles.get(name))
    after = F.when(F.instr("text", "://") > 0, F.expr("substring(text, instr(text, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract("after", r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = texts(pages, key, url).withColumn("after", after)
    parts = parts.select("key", host.alias("host"), F.regexp_extract("after", r"^[^/?#]*([^?#]*)", 1).alias("path"))

    @F.pandas_udf("rule string, verdict string")
    def decided(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = Index(SparkFiles.get(name))
        for hosts, paths in batches:
            out: list[tuple[str | None, str]] = []
            for at in range(0, len(hosts), BATCH_ROWS):
                own = [list(index.candidates(h, p)) for h, p in zip(hosts[at : at + BATCH_ROWS], paths[at : at + BATCH_ROWS], strict=True)]
                verdicts = iter(index.find([k for keys in own for k in keys]))
                for keys in own:
                    fitting = [(k.replace("\n", ""), v) for k, v in zip(keys, [next(verdicts) for _ in keys], strict=True) if v]
                    out.append(fitting[0] if fitting else (None, default))
            yield pd.DataFrame(out, columns=["rule", "verdict"])

    return parts.withColumn("d", decided("host", "path")).select(F.col("key").alias(key), "host", "path", "d.rule", "d.verdict")
