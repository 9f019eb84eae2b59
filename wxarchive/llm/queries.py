"""Jobs over a folder of tables: each applies one operator to a whole table, with its usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm import (
    bpe,
    class_model,
    contamination,
    exact,
    hard_negatives,
    language,
    licenses,
    near_texts,
    near_vectors,
    packing,
    ranked_search,
    toxicity,
    urls,
)

#: Texts are joined by this token when packed.
END_ID = 2
URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of several parts, by the checksum of its id; never for null."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE tokens and decode them again; digests of both."""
    vocabulary = bpe.broadcast_vocabulary(spark, vocabulary_file("byte_bpe_50k.json"))
    docs = table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("t"))
    return docs.select(
        "doc_id",
        (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; a checksum stands for each piece's ids."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page by the rules for hosts and paths."""
    return urls.judge(spark, table(spark, folder, "pages"), URL_RULES)


def license_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and rights statements in every document, with the phrases that always count."""
    found = licenses.scan(table(spark, folder, "documents"))
    base = F.filter("detections", lambda d: d["always"])
    starts = F.transform(base, lambda d: d["start"])
    labels = lambda ds: F.array_join(F.array_sort(F.array_distinct(F.transform(ds, lambda d: d["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, having learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit(docs, table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and how sure it is."""
    return language.identify_documents(table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    return language.identify_pages(table(spark, folder, "pages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents that differ in white space alone stays."""
    return exact.deduplicate(table(spark, folder, "documents")).drop("row")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and which of them stays."""
    return near_texts.near_duplicates(table(spark, folder, "documents")).drop("row")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learnt from four fifths of them."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scored = class_model.score(docs, ~held_out)
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 1).alias("held_out"), *scored.columns[1:])


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to nearly equal ones of its label."""
    return near_vectors.near_duplicates(table(spark, folder, "embeddings"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, a part of the labels having been changed."""
    key, scaled = F.col("vec_id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    label = F.when(key % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").select("vec_id", label.alias("label"), scaled.alias("embedding"))
    return hard_negatives.mine(vectors, key % 100 == 0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that score highest for each benchmark text."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages of the benchmark; a digest stands for their items."""
    found = contamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
