"""The stream queries end with the same rows as the batch jobs over the same landed files."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from wxarchive.plans import reports
from wxarchive.plans.inputs import ArchiveInputs
from wxarchive.sources.observations import RAW_COLUMNS
from wxarchive.streaming import jobs


def as_multiset(df):
    return Counter(tuple(r) for r in df.drop("ingested_at").collect())


def test_stream_equals_batch_load(spark, small):
    batch = ArchiveInputs(spark, small).weather()
    streamed = jobs.stream_observations(spark, small)
    assert as_multiset(streamed) == as_multiset(batch)
    assert streamed.where("ingested_at IS NULL").count() == 0


def test_restart_equals_batch_load(spark, small):
    assert as_multiset(jobs.restart_stream_after_stop(spark, small)) == as_multiset(ArchiveInputs(spark, small).weather())


def test_running_counts_equal_batch_counts(spark, small):
    batch = ArchiveInputs(spark, small).weather().groupBy("element", F.year("date").alias("year")).count()
    expected = {(r[0], r[1]): r[2] for r in batch.collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.streaming_observation_counts(spark, small).collect()}
    assert got == expected


def test_valid_stream_equals_valid_rows(spark, small):
    assert as_multiset(jobs.streaming_valid_observations(spark, small)) == as_multiset(
        reports.valid_observations(spark, small)
    )


def test_upsert_stream_equals_batch_current_state(spark, small):
    got = as_multiset(jobs.streaming_upsert_observations(spark, small))
    expected = as_multiset(reports.current_observations(spark, small))
    assert got == expected
    assert all(n == 1 for n in got.values())


def test_staging_does_not_sort_rows_by_file(spark, scratch_dir):
    """Even if Spark wouldn't broadcast the file listing by itself, made-up rows of two files stay in turns."""
    spark.range(2).selectExpr(
        "concat(id, '.csv') AS file_path", "'ID' AS header", "TIMESTAMP '2024-01-01' AS file_modification_time", "TIMESTAMP '2025-01-01' AS landed_at"
    ).write.parquet(f"{scratch_dir}/landed_files.parquet")
    texts = [f"CAST(id AS STRING) AS {c}" for c in RAW_COLUMNS]
    rows = spark.range(100, numPartitions=1).selectExpr(*texts, "concat(id % 2, '.csv') AS file_path")
    rows.write.parquet(f"{scratch_dir}/observation_rows.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.stage(spark, scratch_dir, f"{scratch_dir}/staging")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    staged = spark.read.parquet(f"{scratch_dir}/staging").where("has_row")
    assert [r["id"] for r in staged.collect()] == [str(i) for i in range(100)]
