"""Compaction of the fact table: the files of single loads are merged and clustered by date and station.

The merged rows are written to a new folder and checked; then one ledger entry replaces those of the
merged loads. Until then, and if anything fails, readers see the old files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.sinks import tables as store

#: Rows of one year up to which they share one file; beyond, files hold about half to all of that.
FILE_ROWS = 1_000_000


def clustered(rows: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """Rows partitioned so that every year of date makes one file, or several if it is large.

    Files of a year hold a range of stations each. A station's rows of one year stay together: it
    has few for every day. Rows are sorted by station and date, so files, and row groups in them,
    can be skipped by both.
    """
    keys = [F.year("date").alias("year"), F.col("station_id").alias("station")]
    stations = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    of_year = Window.partitionBy("year")
    total = F.sum("n").over(of_year)
    before = F.sum("n").over(of_year.orderBy("station").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    part = F.floor(before * F.ceil(total / file_rows) / total).cast("int")
    stations = stations.select("year", "station", total.alias("total"), part.alias("part"))
    slices = stations.groupBy("year", "part").count().count()
    large = stations.where(F.col("total") > file_rows)
    same = F.year("date").eqNullSafe(F.col("year")) & F.col("station_id").eqNullSafe(F.col("station"))
    placed = rows.join(large, same, "left").withColumn("_year", F.year("date")).withColumn("_part", F.coalesce("part", F.lit(0)))
    placed = placed.repartitionByRange(max(slices, 1), "_year", "_part").sortWithinPartitions("_year", "station_id", "date")
    return placed.select(rows.columns)


def compact(wh: store.Warehouse, spec: tables.TableSpec = tables.WEATHER, file_rows: int = FILE_ROWS) -> bool:
    """Merge all loads of a fact table; False if there is nothing to merge.

    Loads that arrive meanwhile are kept as they are. If another compaction comes first, its result
    stays and this one's is not used.
    """
    ledger = store.ledger_spec(spec)
    load_id = store.next_load(wh, spec)
    store.settle_loads(wh, spec)
    loads = sorted(wh.loads(spec.name))
    if len(loads) < 2:
        return False
    merged = F.col(store.LOAD_ID).isin(loads)
    rows = wh.spark.table(wh.name(spec.name)).where(merged).select(*spec.columns)
    files = wh.spark.table(wh.name(ledger.name)).where(merged).select("file_path", "row_count")
    folder = wh.new_folder(spec.name)
    clustered(rows, file_rows).write.parquet(folder)
    written = wh.spark.read.schema(spec.schema).parquet(folder).count()
    if written != rows.count():
        raise RuntimeError(f"compaction wrote {written} rows of {spec.name}, not as many as there are")
    while not store.enter(wh, spec, files, load_id, folder, replaces=tuple(loads), claim=True):
        load_id = store.next_load(wh, spec)
        store.settle_loads(wh, spec)
        if not set(loads) <= wh.loads(spec.name):
            return False
    store.settle_loads(wh, spec)
    return True


def files_by_year(wh: store.Warehouse, spec: tables.TableSpec = tables.WEATHER) -> DataFrame:
    """Per year of date (NULL too): rows, loads that brought them, and data files that hold them."""
    table = wh.spark.table(wh.name(spec.name))
    rows = table.select(F.year("date").alias("year"), "ingested_at", F.col("_metadata.file_path").alias("file"))
    few = rows.groupBy("year", "ingested_at", "file").agg(F.count(F.lit(1)).alias("n"))
    return few.groupBy("year").agg(
        F.sum("n").alias("row_count"), F.size(F.collect_set("ingested_at")).cast("bigint").alias("load_count"),
        F.size(F.collect_set("file")).cast("bigint").alias("file_count"),
    )
