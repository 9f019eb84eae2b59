"""Language identification by fusing the evidence of a text, its markup and its address.

Each language's posterior combines how well the text's byte triples fit the language, what the
markup or metadata declares, and how the host's other rows are declared. Host priors are smoothed
towards those of the address suffix, and these towards all rows. Every count comes from grouped
aggregation over all rows. One more outcome is that a text is in none of these languages: its
triples then follow a flattened mean of all languages, or no pattern at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.shared import column, stored

#: Byte triples are counted in this many buckets, sent in slices.
BUCKETS, SLICE = 1 << 14, 1 << 8
#: A language needs this many triples of text that declares it, whatever its share of rows.
LEAST_TRIPLES = 500
#: Neighbouring triples overlap and say the same thing: a text weighs as so many triples at most.
TEXT_WEIGHT = 60.0
#: The share of a text that may be noise in any language, such as names and numbers.
NOISE = 0.1
#: The share of texts expected to be in none of the languages.
NONE_SHARE = 0.01
#: How often a declaration is right.
DECLARED_RIGHT = 0.9
#: Rows by which a host's prior leans towards its suffix's, and a suffix's towards that of all rows.
SMOOTHING = 10.0


def triples(text: str) -> np.ndarray:
    """Counts of the text's byte triples by bucket."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * 65_599 + raw[1:-1] * 257 + raw[2:]) * np.uint32(2_654_435_761)
    return np.bincount(mixed >> np.uint32(18), minlength=BUCKETS)


def text_model(rows: DataFrame, languages: list[str]) -> np.ndarray:
    """How much likelier each bucket is in each language than in none of them, as logarithms.

    Learnt from the rows that declare the language.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(languages), BUCKETS), np.int64)
        place = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            for text, declared in zip(batch["text"], batch["declared"], strict=True):
                sums[place[declared]] += triples(text)
        for i, own in enumerate(sums):
            if own.any():
                yield pd.DataFrame({"i": i, "part": range(BUCKETS // SLICE), "n": list(own.reshape(-1, SLICE))})

    def added(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": group["i"][:1], "part": group["part"][:1], "n": [np.sum(np.stack(group["n"]), axis=0)]})

    kind = "i int, part int, n array<long>"
    known = rows.filter(F.col("declared").isin(languages)).select("text", "declared")
    counts = np.zeros((len(languages), BUCKETS // SLICE, SLICE))
    for i, part, n in known.mapInPandas(counted, kind).groupBy("i", "part").applyInPandas(added, kind).collect():
        counts[i, part] = n
    counts = counts.reshape(len(languages), BUCKETS) + 0.5
    shares = counts / counts.sum(axis=1, keepdims=True)
    flat = np.sqrt(shares.mean(axis=0))
    none = (flat / flat.sum() + 1 / BUCKETS) / 2
    return np.log(((1 - NOISE) * shares + NOISE / BUCKETS) / none)


def identify(
    df: DataFrame, key: Column, text: Column, declared: Column, host: Column, suffix: Column
) -> DataFrame:
    """Per row `key`, `language` and `confidence`, the language's posterior probability.

    `language` is the likeliest one; if the text is rather in none of them, `confidence` is low.
    Languages are those that rows with enough text to learn from declare. A null piece of evidence counts for
    nothing: an empty text without declaration and host gets the most common language at about
    its share of all rows. If there is no such language, `language` is null and `confidence` 0.
    Texts count whole; repeated rows are judged each.
    """
    empty = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = df.select(key.alias("key"), empty(text).alias("text"), F.lower(empty(declared)).alias("declared"), empty(host).alias("host"), empty(suffix).alias("suffix"))
    by_host = stored(rows.filter("declared != ''").groupBy("host", "suffix", "declared").agg(F.count("*").alias("count"), F.sum(F.octet_length("text")).alias("triples")))
    shares = by_host.groupBy("declared").agg(F.sum("count").alias("n"), F.sum("triples").alias("triples"))
    common = sorted((r.declared, r.n) for r in shares.filter(F.col("triples") >= LEAST_TRIPLES).collect())
    if not common:
        return rows.select("key", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"))
    languages, overall = [x for x, _ in common], np.array([n for _, n in common], float)
    overall /= overall.sum()
    model = rows.sparkSession.sparkContext.broadcast(text_model(rows, languages))

    @F.pandas_udf("array<double>")
    def fits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.value
        for batch in batches:
            yield batch.map(lambda t: (table @ (n := triples(t))) * min(1.0, TEXT_WEIGHT / n.sum()) if t else np.zeros(len(table)))

    def counts(*by: str) -> DataFrame:
        own = [F.sum(F.when(F.col("declared") == x, F.col("count")).otherwise(0)) for x in languages]
        return by_host.groupBy(*by).agg(F.array(*own).alias(f"by_{by[0]}"))

    def smoothed(own: str, towards: Column) -> Column:
        n = F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.zip_with(own, towards, lambda x, p: (x + SMOOTHING * p) / (n + SMOOTHING))

    every = F.array(*map(F.lit, overall.tolist()))
    suffixes = counts("suffix").select("suffix", smoothed("by_suffix", every).alias("suffix_prior"))
    hosts = counts("host", "suffix").join(suffixes, "suffix").select("host", "suffix", smoothed("by_host", F.col("suffix_prior")).alias("prior"))
    known = F.when(F.col("declared").isin(languages), F.col("declared"))
    right, wrong = F.lit(float(np.log(DECLARED_RIGHT))), F.lit(float(np.log((1 - DECLARED_RIGHT) / max(len(languages) - 1, 1))))
    says = F.array(*[F.when(known.isNull(), 0.0).when(known == x, right).otherwise(wrong) for x in languages])
    none = F.lit(float(np.log(NONE_SHARE))) + F.when(known.isNull(), 0.0).otherwise(wrong)
    scored = rows.select("key", "host", "suffix", fits("text").alias("fit"), says.alias("says"), none.alias("none"))
    scored = scored.join(hosts, ["host", "suffix"], "left").withColumn("prior", F.coalesce("prior", every))
    logs = F.zip_with(F.zip_with("fit", "says", lambda a, b: a + b), F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b)
    scored = scored.select("key", "none", logs.alias("logs")).withColumn("best", F.array_max("logs"))
    mass = F.aggregate("logs", F.exp(F.col("none") - F.col("best")), lambda a, x: a + F.exp(x - F.col("best")))
    names = F.array(*map(F.lit, languages))
    return scored.select("key", F.element_at(names, F.array_position("logs", F.col("best")).cast("int")).alias("language"), (1 / mass).alias("confidence"))


def identify_documents(docs: DataFrame) -> DataFrame:
    """`doc_id`, `language` and `confidence` of documents that declare `lang` and come from a `source`."""
    none = F.lit(None)
    found = identify(docs, column("doc_id"), column("text"), column("lang"), column("source"), none)
    return found.withColumnRenamed("key", "doc_id")


def identify_pages(pages: DataFrame) -> DataFrame:
    """`page_id`, `language` and `confidence` of web pages, from their text, `lang` attribute and address."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1))
    found = identify(pages, column("page_id"), text, declared, host, F.substring_index(host, ".", -1))
    return found.withColumnRenamed("key", "page_id")
