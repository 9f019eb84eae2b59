"""One row per key from dimension rows that may repeat a key.

The dimension files can list a code or a station id more than once. Joins and
reports use the line that sorts first (binary order of the raw line) for each key,
so the answer does not depend on file order. Picking it is a grouped ``min`` of a
struct whose first field is the raw line: a partial aggregate, no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_line_per_key(rows: DataFrame, key: str, line: str = "line") -> DataFrame:
    """Keep, for each non-NULL ``key``, the row whose ``line`` sorts first; drop ``line``."""
    others = [c for c in rows.columns if c not in (key, line)]
    picked = rows.groupBy(key).agg(F.min(F.struct(F.col(line), *[F.col(c) for c in others])).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def station_rows(stations_with_line: DataFrame) -> DataFrame:
    """One row per station_id, from station rows carrying their raw ``line``."""
    out = first_line_per_key(stations_with_line, "station_id")
    return out.select(
        "station_id", "country_code", "latitude", "longitude", "elevation",
        "state_code", "station_name", "gsn_flag", "hcn_crn_flag", "wmo_id",
    )


def country_names(countries_with_line: DataFrame) -> DataFrame:
    """``country_code, country``: one name per code."""
    return first_line_per_key(countries_with_line, "country_code").select("country_code", "country")


def state_names(states_with_line: DataFrame) -> DataFrame:
    """``state_code, state``: one name per code. The empty code is dropped: it names no state."""
    return (
        first_line_per_key(states_with_line, "state_code")
        .where(F.col("state_code") != "")
        .select("state_code", "state")
    )
