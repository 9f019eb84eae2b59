"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm import exact, language, near_texts, packing, queries, toxicity
from wxarchive.llm.shared import stored, unused_name

TOXIC = 0.5
#: A document's language counts as unknown if none is at least this likely.
LEAST_CONFIDENCE = 0.5


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number for each row, and that column's name.

    It is stored, so that all steps of a stage see the same numbers, however Spark splits the table.
    """
    number = unused_name(docs, "number")
    return stored(docs.withColumn(number, F.monotonically_increasing_id())), number


def without(rows: DataFrame, number: str, rejected: DataFrame) -> DataFrame:
    """`rows` without those whose number is in the only column of `rejected`, and without the numbers."""
    return rows.join(rejected.toDF(number), number, "left_anti").drop(number)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by a model of the folder's labelled documents.

    Null and empty texts stay; repeated rows are judged alike.
    """
    labels = queries.table(spark, sf_dir, "labels")
    labels = labels.filter(~queries.in_fold(F.col("doc_id"), 5, 0))
    model = toxicity.fit(queries.table(spark, sf_dir, "documents"), labels)
    return docs.filter(toxicity.score(F.col("text"), model) < TOXIC)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, and those without any text to tell it from."""
    rows, number = numbered(docs)
    found = language.identify(rows, F.col(number), F.col("text"), F.col("lang"), F.col("source"), F.lit(None))
    rejected = found.filter((F.col("confidence") < LEAST_CONFIDENCE) & F.isnotnull("language"))
    return without(rows, number, rejected.select("key"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of the documents that differ in white space alone: the longest, then the first row.

    Null and empty texts are equal, so one of them stays.
    """
    rows, number = numbered(docs)
    return without(rows, number, exact.deduplicate(rows, key=number).filter("not kept").select(number))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, the first row. Texts without words are copies of none."""
    rows, number = numbered(docs)
    return without(rows, number, near_texts.near_duplicates(rows, key=number).filter("not kept").select(number))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of equal length, with their token ids; null counts as empty."""
    return packing.pack(docs, queries.vocabulary_file("word_bpe_49k.json"), queries.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the stored result of the one before."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
