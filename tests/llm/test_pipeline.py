"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "river stone cloud amber winter market garden silver thunder paper orange violet harbour lantern".split()


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    # Copies, near copies, and missing texts, in several files.
    rows = [(i, prose(i // 2) + " " * (i % 2)) for i in range(80)] + [(100 + i, prose(1000 + i) + " end") for i in range(20)]
    rows += [(200 + i, prose(1000 + i) + " other end") for i in range(20)] + [(300, None), (301, ""), (None, prose(77))]
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source", "1 number").repartition(6).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("stage, stay", [(corpus_pipeline.drop_exact_duplicates, 82), (corpus_pipeline.drop_near_duplicates, 63)])
def test_one_of_each_group_stays_however_the_table_is_split(spark, docs, stage, stay):
    kept = stage(spark, docs, "")
    spark.conf.set("spark.sql.files.minPartitionNum", "12")
    try:
        assert kept.columns == docs.columns
        texts = [r["text"] for r in kept.collect()]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    normal = {" ".join((t or "").replace("other end", "end").split()) for t in texts}
    assert len(texts) == stay and {prose(i) for i in range(40)} <= normal
    assert {prose(1000 + i) + " end" for i in range(20)} <= normal
