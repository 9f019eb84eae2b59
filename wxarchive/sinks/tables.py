"""Publishing tables: dimension refreshes, fact appends and the clustered fact layout.

Tables live in a database of the session catalog, as external Parquet tables. Every write goes to a
new folder under ``root``, which defaults to ``<spark.sql.warehouse.dir>/<database>.db``; only then
is the table, or a partition of it, pointed there. So a write that fails leaves the old rows in
place, comments and tags stay, and jobs that run at the same time never share a folder. The catalog
alone knows which folders are current: tables last as long as it does.

The fact table is partitioned by load. A ledger with the same partitions lists the files that each
load took. Adding a load's partition to the ledger is what makes it count: the catalog lets only one
job add a partition, so of two loads that chose their files at the same time one has to choose again.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.functions.parsing import not_null
from wxarchive.operators.sizing import tasks_for

LOAD_ID = "load_id"


def sql_string(text: str) -> str:
    """A Spark SQL string literal for arbitrary text: backslashes and quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def load_partition(load_id: str) -> str:
    return f"PARTITION ({LOAD_ID} = {sql_string(load_id)})"


@dataclass
class Warehouse:
    """Where the published tables live: a catalog database and a storage root."""

    spark: SparkSession
    database: str = "weather_archive"
    root: str | None = None

    def __post_init__(self) -> None:
        if self.root is None:
            base = self.spark.conf.get("spark.sql.warehouse.dir")
            self.root = f"{base.rstrip('/')}/{self.database}.db"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def new_folder(self, table: str) -> str:
        """An unused folder for the next contents of a table."""
        return f"{self.location(table)}/{uuid4().hex}"

    def ensure(
        self,
        spec: tables.TableSpec,
        partition_by: tuple[str, ...] = (),
        partition_types: dict[str, str] | None = None,
    ) -> str:
        """Create the table if it is missing, with its declared schema and comment."""
        name, types = self.name(spec.name), partition_types or {}
        if self.spark.catalog.tableExists(f"{self.database}.{spec.name}"):
            return name
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        columns = ", ".join([spec.ddl, *(f"{p} {types.get(p, 'STRING')}" for p in partition_by)])
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        try:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{parts} "
                f"COMMENT {sql_string(spec.comment)} LOCATION {sql_string(self.new_folder(spec.name))}"
            )
        except AnalysisException:  # another job created it at the same moment
            if not self.spark.catalog.tableExists(f"{self.database}.{spec.name}"):
                raise
        return name

    def loads(self, table: str) -> set[str]:
        """The loads of a table that the catalog knows."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return {r[0].split("=", 1)[1] for r in rows}

    def add_load(self, table: str, load_id: str, folder: str) -> bool:
        """Register a load's folder; False, and nothing done, if the load exists."""
        try:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {load_partition(load_id)} LOCATION {sql_string(folder)}")
        except AnalysisException:
            if load_id not in self.loads(table):
                raise
            return False
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        return True

    def drop_loads(self, table: str, load_ids: set[str]) -> None:
        """Hide loads from readers, all at once; their files stay."""
        if load_ids:
            parts = ", ".join(map(load_partition, sorted(load_ids)))
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {parts}")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def switch(self, table: str, folders: dict[str | None, str]) -> None:
        """Point a table (key None) or partitions of it (keys such as ``year = 2001``) to written folders."""
        for part, folder in folders.items():
            where = "" if part is None else f" PARTITION ({part})"
            if part is not None:
                self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS{where} LOCATION {sql_string(folder)}")
            self.spark.sql(f"ALTER TABLE {self.name(table)}{where} SET LOCATION {sql_string(folder)}")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def table(self, spec: tables.TableSpec) -> DataFrame:
        """The published columns of a table (partition and helper columns left out)."""
        self.spark.sql(f"REFRESH TABLE {self.name(spec.name)}")
        return self.spark.table(self.name(spec.name)).select(*spec.columns)


def conform(df: DataFrame, spec: tables.TableSpec) -> DataFrame:
    """Hold rows to the declared column order and types, and to the NOT NULL columns."""
    cols = []
    for fld in spec.schema.fields:
        c = F.col(fld.name).cast(fld.dataType)
        if fld.name in spec.not_null:
            c = not_null(c, f"{spec.name}.{fld.name}")
        cols.append(c.alias(fld.name))
    return df.select(*cols)


def refresh_table(wh: Warehouse, spec: tables.TableSpec, df: DataFrame) -> DataFrame:
    """Replace a dimension's contents, keeping its comments and tags. Returns the table.

    If the new rows can't be written, the table keeps its old ones.
    """
    wh.ensure(spec)
    folder = wh.new_folder(spec.name)
    conform(df, spec).write.parquet(folder)
    wh.switch(spec.name, {None: folder})
    return wh.table(spec)


# ---------------------------------------------------------------------------------------
# The fact table
# ---------------------------------------------------------------------------------------


def ledger_spec(spec: tables.TableSpec) -> tables.TableSpec:
    """The file ledger of a fact-shaped table.

    ``folder`` is where the load's rows are, ``replaces`` the loads that were merged into it.
    """
    return tables.TableSpec(
        name=f"{spec.name}_files",
        ddl="file_path STRING, row_count BIGINT, folder STRING, replaces ARRAY<STRING>",
        comment=f"Ledger of observation files taken by each load of {spec.name}.",
        key=("file_path",),
    )


def ensure_weather(wh: Warehouse, spec: tables.TableSpec = tables.WEATHER) -> None:
    wh.ensure(spec, partition_by=(LOAD_ID,))
    wh.ensure(ledger_spec(spec), partition_by=(LOAD_ID,))


def write_partition(wh: Warehouse, spec: tables.TableSpec, df: DataFrame, load_id: str) -> None:
    """Write rows as partition ``load_id`` of a table, replacing that partition if it exists."""
    wh.ensure(spec, partition_by=(LOAD_ID,))
    folder = wh.new_folder(spec.name)
    conform(df, spec).write.parquet(folder)
    wh.switch(spec.name, {f"{LOAD_ID} = {sql_string(load_id)}": folder})


def next_load(wh: Warehouse, spec: tables.TableSpec = tables.WEATHER) -> str:
    """The id after those of all numbered loads.

    Ask for it before reading what has been loaded: if another job finishes a load in between, it
    takes this id, and ``write_load`` with ``claim`` won't succeed.
    """
    ensure_weather(wh, spec)
    numbers = [int(x[5:]) for x in wh.loads(ledger_spec(spec).name) if x.startswith("load-")]
    return f"load-{max(numbers, default=0) + 1:09d}"


def write_load(
    wh: Warehouse,
    weather_rows: DataFrame,
    load_id: str,
    spec: tables.TableSpec = tables.WEATHER,
    files: DataFrame | None = None,
    claim: bool = False,
) -> bool:
    """Write one load of weather rows and enter it in the ledger.

    Each file holds a range of stations and dates, sorted, so Parquet statistics skip files and
    row groups for station and date filters. ``files`` (``file_path``) lists what the load takes,
    so that files without rows count as taken, too. Writing the same ``load_id`` again replaces it;
    with ``claim`` it does nothing, and the result is False.
    """
    ensure_weather(wh, spec)
    folder = wh.new_folder(spec.name)
    keys = ["station_id", "date"]
    ranges = conform(weather_rows, spec).repartitionByRange(tasks_for(weather_rows), *keys)
    ranges.sortWithinPartitions(*keys).write.parquet(folder)
    written = wh.spark.read.schema(spec.schema).parquet(folder)
    ledger = written.groupBy(F.col("source_file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("row_count"))
    if files is not None:
        ledger = files.select("file_path").join(ledger, "file_path", "left").fillna(0, "row_count")
    return enter(wh, spec, ledger, load_id, folder, claim=claim)


def enter(
    wh: Warehouse, spec: tables.TableSpec, files: DataFrame, load_id: str, folder: str, replaces: tuple[str, ...] = (), claim: bool = False
) -> bool:
    """Make a written load count: its ledger first, then its rows. False if ``claim`` comes too late."""
    ledger = ledger_spec(spec)
    merged = F.array(*map(F.lit, replaces)).cast("array<string>")
    rows = files.select("file_path", "row_count", F.lit(folder).alias("folder"), merged.alias("replaces"))
    listed = wh.new_folder(ledger.name)
    conform(rows, ledger).coalesce(1).write.parquet(listed)
    if not wh.add_load(ledger.name, load_id, listed):
        if claim:
            return False
        wh.switch(ledger.name, {f"{LOAD_ID} = {sql_string(load_id)}": listed})
    wh.switch(spec.name, {f"{LOAD_ID} = {sql_string(load_id)}": folder})
    return True


def settle_loads(wh: Warehouse, spec: tables.TableSpec = tables.WEATHER) -> None:
    """Finish what jobs that were cut short had entered in the ledger, but not in the fact table.

    Loads that aren't in the ledger yet may still be running, and are left alone.
    """
    ensure_weather(wh, spec)
    ledger = ledger_spec(spec).name
    listed, shown = wh.loads(ledger), wh.loads(spec.name)
    if len(listed) < 2 and listed == shown:
        return
    entries = wh.spark.table(wh.name(ledger)).groupBy(LOAD_ID).agg(F.first("folder"), F.first("replaces")).collect()
    for load_id, folder, _ in entries:
        if load_id in listed - shown:
            wh.switch(spec.name, {f"{LOAD_ID} = {sql_string(load_id)}": folder})
    replaced = {old for _, _, merged in entries for old in merged} & listed
    wh.drop_loads(spec.name, replaced)
    wh.drop_loads(ledger, replaced)


def loaded_file_paths(wh: Warehouse, spec: tables.TableSpec = tables.WEATHER) -> DataFrame:
    """Paths of files already taken by any load (from the ledger, not the fact table)."""
    ensure_weather(wh, spec)
    return wh.table(ledger_spec(spec)).select("file_path").distinct()


def log_rejected(wh: Warehouse, files: DataFrame, load_id: str) -> None:
    """Record the files whose header lacks a required column, leaving out those of other loads.

    ``files`` is a file listing with header check.
    """
    name = wh.ensure(tables.REJECTED_FILES, partition_by=(LOAD_ID,))
    known = wh.spark.table(name).where(F.col(LOAD_ID) != load_id)
    bad = files.where(~F.col("loadable")).join(known, "file_path", "left_anti")
    write_partition(wh, tables.REJECTED_FILES, bad, load_id)


# ---------------------------------------------------------------------------------------
# Clustered layout for range reads
# ---------------------------------------------------------------------------------------


def write_clustered(df: DataFrame, path: str, by: tuple[str, ...] = ("station_id", "date")) -> None:
    """Write rows partitioned by year of ``date``, sorted by ``by`` inside each file.

    Range partitioning on (year, station_id, date) gives each task a contiguous key
    range, so every year folder gets few files with tight min/max statistics, and a
    station with a large share of the rows is split across tasks by date.
    """
    with_year = df.withColumn("year", F.year("date"))
    keys = ["year", *by]
    (
        with_year.repartitionByRange(tasks_for(df), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """Read a clustered folder back, with ``year`` as an int partition column."""
    ddl = schema_ddl or (tables.WEATHER.ddl + ", year INT")
    return spark.read.schema(ddl).parquet(path)


def read_date_range(spark: SparkSession, path: str, first: str, last: str, station_id: str | None = None) -> DataFrame:
    """Rows of a clustered folder in [first, last]; the year predicate prunes folders."""
    df = read_clustered(spark, path)
    cond = (
        F.col("year").between(int(first[:4]), int(last[:4]))
        & (F.col("date") >= F.lit(first).cast("date"))
        & (F.col("date") <= F.lit(last).cast("date"))
    )
    if station_id is not None:
        cond = cond & (F.col("station_id") == station_id)
    return df.where(cond)
