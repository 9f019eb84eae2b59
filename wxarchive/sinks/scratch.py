"""Intermediate results that several later steps read, kept in the folder that the cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame


def checkpoint_root(spark) -> str:
    """The shared checkpoint folder in ``spark.checkpoint.dir``; where unset, one inside the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints").rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared folder and read back, so that it is computed once."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/steps/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
