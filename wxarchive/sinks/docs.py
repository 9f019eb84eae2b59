"""Table documentation: comments, tags and the data dictionary.

These touch only catalog metadata. The documentation rows (one per table or
column, a few dozen) are read on the driver because each one becomes one DDL
statement; no table data passes through the driver.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wxarchive import tables
from wxarchive.sinks.tables import Warehouse, sql_string

STATUS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("status", StringType()),
])


class InvalidParameter(ValueError):
    """A tag or name parameter is not made of letters, digits, '_' or '-'."""


def document_tables(wh: Warehouse, docs: DataFrame) -> DataFrame:
    """Apply a documentation table (table_name, column_name, comment) to the published tables.

    One status row per documentation row; a NULL column_name is the table's own comment. The rows
    are first matched with the columns that the catalog has: those without a comment or a column
    to put it on are 'skipped'. The others become one statement each, a table's own comment before
    its columns'. A failing column statement is 'error' and the rest still runs; a failing table
    comment raises.
    """
    rows = docs.select("table_name", "column_name", "comment").collect()
    columns = {name: set(wh.spark.table(wh.name(name)).columns) for name in {r["table_name"] for r in rows}}
    status = []
    for name, column, comment in sorted(rows, key=lambda r: (r["table_name"], r["column_name"] or "")):
        known = column is None or column in columns[name]
        status.append((name, column, set_comment(wh, name, column, comment) if known and comment is not None else "skipped"))
    return wh.spark.createDataFrame(status, STATUS_SCHEMA)


def set_comment(wh: Warehouse, table: str, column: str | None, comment: str) -> str:
    """Put a comment on a table (no column) or one of its columns; 'applied' or 'error'."""
    if column is None:
        wh.spark.sql(f"COMMENT ON TABLE {wh.name(table)} IS {sql_string(comment)}")
        return "applied"
    try:
        wh.spark.sql(f"ALTER TABLE {wh.name(table)} ALTER COLUMN `{column}` COMMENT {sql_string(comment)}")
    except AnalysisException:
        return "error"
    return "applied"


def require_plain(parameters: dict[str, str]) -> dict[str, str]:
    """`parameters`, if every name and value consists of ASCII letters, digits, '_' and '-'."""
    plain = set(ascii_letters + digits + "_-")
    wrong = [k for k, v in parameters.items() if not k or not v or not plain.issuperset(k + v)]
    if wrong:
        raise InvalidParameter(f"only letters, digits, '_' and '-' are allowed: {', '.join(map(repr, wrong))}")
    return parameters


def tag_table(spark: SparkSession, table: str, tags: dict[str, str]) -> str:
    """Set ``tag.<name>`` properties on one table; return 'ok' or 'failed' (never raises on the table)."""
    props = ", ".join(f"{sql_string('tag.' + k)} = {sql_string(v)}" for k, v in require_plain(tags).items())
    try:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
        return "ok"
    except Exception:
        return "failed"


def tag_tables(
    wh: Warehouse,
    table_names: tuple[str, ...],
    managed_by: str,
    dir_name: str,
    area: str = "sources",
) -> DataFrame:
    """Set the managed_by, area and dir_name tags on each table; report 'ok' or 'failed' per table.

    Parameters are validated before any change; a failure on one table is reported
    and the others proceed. Tags are table properties under a ``tag.`` prefix.
    """
    tags = require_plain({"managed_by": managed_by, "area": area, "dir_name": dir_name})
    out = [(t, tag_table(wh.spark, wh.name(t), tags)) for t in table_names]
    return wh.spark.createDataFrame(out, "table_name string, status string")


def table_tags(wh: Warehouse, table: str) -> dict[str, str]:
    """The ``tag.`` properties of a table, without the prefix."""
    rows = wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name(table)}").collect()
    return {r["key"][4:]: r["value"] for r in rows if r["key"].startswith("tag.")}


def data_dictionary(wh: Warehouse, specs: tuple[tables.TableSpec, ...] = tables.PUBLISHED) -> DataFrame:
    """Every declared column of the published tables with its type, comment and OK / MISSING."""
    out = []
    for spec in specs:
        schema = {f.name: f for f in wh.spark.table(wh.name(spec.name)).schema.fields}
        for column in spec.columns:
            fld = schema.get(column)
            if fld is None:
                continue
            comment = fld.metadata.get("comment")
            status = "OK" if comment else "MISSING"
            out.append((spec.name, column, fld.dataType.simpleString(), comment, status))
    return wh.spark.createDataFrame(
        out, "table_name string, column_name string, data_type string, comment string, status string"
    )
