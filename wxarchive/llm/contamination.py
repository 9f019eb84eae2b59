"""Passages of a benchmark found in training documents through a positional inverted index.

The index holds where in the documents every word of the benchmark stands: one posting per
occurrence, each task's share sorted by word, so that a word's list lies together. A passage is
searched from its rarest word. That word's postings give the places where the passage could begin;
those that the list of the second rarest word confirms are then checked against the lists of all
other words, each shifted by the word's place in the passage. Frequent words are looked up only
where rare ones have already agreed.

Everything is built from Spark's own functions. Joins leave it to Spark to broadcast a side, which
it does for small stored tables alone.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.shared import column, stored

#: Words of a passage; a shorter benchmark text is one passage.
PASSAGE_WORDS = 10
#: Everything that parts words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The term whose only posting in a document is the place after its last word.
END = -1


def words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def build_index(docs: DataFrame, terms: DataFrame, key: str, text: str) -> DataFrame:
    """Postings `term`, `row`, `place` of the words in `terms` (word, term), over whole texts.

    `row` numbers the rows of `docs`. The posting of the term `END`, whose word is empty, holds a
    row's number of words and is the only one with its `key`.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        column(key).alias("key"),
        F.array_append(words(column(text)), F.lit("")).alias("words"),
    )
    each = texts.select("row", "key", F.posexplode("words").alias("place", "word"))
    found = each.join(terms, "word")
    return stored(found.select("term", "row", "place", F.when(F.col("term") == END, F.col("key")).alias("key")).sortWithinPartitions("term"))


def passages(items: DataFrame, terms: DataFrame, counts: DataFrame, length: int) -> DataFrame:
    """All runs of `length` words of each item (item, words): `passage`, `item`, `size` and `lists`.

    `lists` names the passage's words from the rarest to the most frequent, by `term`, with their
    `offset` from its first word. Passages with a word that no document has are left out.
    """
    each = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    each = each.join(terms, "word").join(counts, "term", "left").fillna(0, "count")
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, length - 1)
    lists = each.withColumn("lists", F.array_sort(F.collect_list(F.struct("count", "at", "term")).over(ahead)))
    lists = lists.filter((F.col("at") <= F.greatest(F.col("n") - length, F.lit(0))) & (F.col("lists")[0]["count"] > 0))
    shifted = F.transform("lists", lambda x: F.struct(x["term"].alias("term"), (x["at"] - F.col("at")).alias("offset")))
    return stored(lists.select(F.monotonically_increasing_id().alias("passage"), "item", F.size("lists").alias("size"), shifted.alias("lists")))


def confirmed(found: DataFrame, known: DataFrame, postings: DataFrame, first: int, last: int, slack: int) -> DataFrame:
    """The places in `found` (passage, row, start) where the words `first` to `last` agree, too, rarest first."""
    asked = found.join(known.select("passage", "size", F.slice("lists", first + 1, last - first).alias("lists")), "passage")
    short = asked.filter(F.col("size") <= first).select(found.columns)
    asked = asked.select(*found.columns, F.size("lists").alias("needed"), F.explode("lists").alias("word"))
    place = F.col("start") + F.col("word.offset")
    asked = asked.select(*found.columns, "needed", "word.offset", F.col("word.term").alias("term"), place.alias("place"))
    if slack:
        asked = asked.withColumn("place", F.explode(F.sequence(F.col("place") - slack, F.col("place") + slack)))
    agreed = asked.join(postings.drop("key"), ["term", "row", "place"]).groupBy(*found.columns, "needed")
    agreed = agreed.agg(F.count_distinct("offset").alias("agreed")).filter("agreed = needed")
    return stored(agreed.select(found.columns).union(short))


def occurrences(known: DataFrame, postings: DataFrame, length: int, slack: int = 0) -> DataFrame:
    """Where the passages stand in the documents: `passage`, `row` and `start`.

    With `slack`, words may stand up to so many places off, counted from the rarest one.
    """
    rarest = known.select("passage", F.col("lists")[0]["term"].alias("term"), F.col("lists")[0]["offset"].alias("offset"))
    found = stored(postings.join(rarest, "term").select("passage", "row", (F.col("place") - F.col("offset")).alias("start")))
    second = known.select(F.get("lists", F.lit(1))["term"].alias("term")).distinct()
    found = confirmed(found, known, postings.join(stored(second), "term", "left_semi"), 1, 2, slack)
    rows = stored(found.select("row").distinct())
    return confirmed(found, known, postings.join(rows, "row", "left_semi"), 2, length, slack)


def contaminated_words(spans: DataFrame) -> DataFrame:
    """`n_hit`: how many places of each row lie in any of its spans (start, end)."""
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))
    return spans.distinct().select("row", F.greatest(new, F.lit(0)).alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    length: int = PASSAGE_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Per row of `docs` its `key`, `n_words`, `n_hit` (words inside a passage of an item) and `items`.

    `items` lists the keys of the items with a passage in the row, as sorted strings, each once; an
    item without a key isn't named. Null and empty texts have no words and match nothing. Repeated
    rows are searched each, and other columns are ignored. An empty benchmark hits nothing.
    """
    kept = stored(items.select(F.monotonically_increasing_id().alias("item"), column(item_key).cast("string").alias("name"), words(column(item_text)).alias("words")))
    terms = kept.select(F.explode("words").alias("word")).distinct()
    end = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END).cast("long").alias("term"))
    terms = stored(terms.select("word", F.monotonically_increasing_id().alias("term")).union(end))
    postings = build_index(docs, terms, key, text)
    known = passages(kept, terms, postings.groupBy("term").count(), length)
    places = occurrences(known, postings, length, slack).join(known.select("passage", "item", "size"), "passage")
    places = places.join(kept.select("item", "name"), "item")
    spans = places.select("row", F.greatest("start", F.lit(0)).alias("start"), (F.col("start") + F.col("size")).alias("end"))
    named = places.groupBy("row").agg(F.array_sort(F.collect_set("name")).alias("items"))
    rows = postings.filter(F.col("term") == END).select("row", "key", F.col("place").cast("long").alias("n_words"))
    found = rows.join(stored(contaminated_words(spans).join(named, "row")), "row", "left")
    none = F.array().cast("array<string>")
    return found.select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
