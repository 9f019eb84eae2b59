"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one inside its warehouse."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        )
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet to a new shared folder and read back.

    Later steps then neither repeat its work nor depend on the executors that did it. The
    folder lives as long as the checkpoint folder, because lazy results still read it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Columns `key` and `text` alone; a null text counts as empty."""
    return df.select(column(key).alias("key"), F.coalesce(column(text), F.lit("")).alias("text"))


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Ids are noted by their leading bits in a map of so many bits: 4 MB, whatever the data's size.
MAP_BITS = 25


def noted(ids: DataFrame) -> np.ndarray:
    """A bit map of the 64-bit values in the only column of `ids`, for `maybe_in`."""
    at = F.shiftrightunsigned(ids.columns[0], 64 - MAP_BITS) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(at)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)))
    bits = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for bucket, own in maps.toLocalIterator():
        bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(own, np.uint8)
    return bits


def maybe_in(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for 64-bit values that are certainly not among those noted in `bits`."""
    at = values.astype(np.uint64, copy=False) >> np.uint64(64 - MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
