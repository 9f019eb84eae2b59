"""Checks of temperatures that passed the archive's own quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.parsing import is_blank


def recheck_temperatures(
    current: DataFrame, lowest: int = -900, highest: int = 600, stuck_rows: int = 20, jump: int = 250
) -> DataFrame:
    """Daily highs and lows (tenths of a degree C) with ``new_flag``, NULL for those without a finding.

    ``current`` has one row per station, date and element. The checks run in this order, each on the
    rows that no earlier one flagged: ``X`` values out of bounds; ``K`` at least ``stuck_rows``
    successive rows with the same value; ``T`` a jump by ``jump`` or more from both neighbouring
    days, in the same direction; ``I`` a high below the low of the same day, where both are flagged.
    """
    value, date = F.col("data_value"), F.col("date")
    rows = current.where(F.col("element").isin("TMAX", "TMIN") & value.isNotNull() & is_blank(F.col("q_flag")))
    rows = rows.withColumn("new_flag", F.when((value < lowest) | (value > highest), "X"))
    # Flagged rows form window partitions of their own, so the others don't see them.
    unflagged = F.col("new_flag").isNull()

    def flag(rows: DataFrame, letter: str, found) -> DataFrame:
        return rows.withColumn("new_flag", F.coalesce("new_flag", F.when(found, letter)))

    series = Window.partitionBy("station_id", "element", unflagged)
    changed = (value != F.lag(value).over(series.orderBy("date"))).cast("int")
    rows = rows.withColumn("_change", F.coalesce(changed, F.lit(0)))
    rows = rows.withColumn("_run", F.sum("_change").over(series.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)))
    run = Window.partitionBy("station_id", "element", unflagged, "_run")
    rows = flag(rows.withColumn("_rows", F.count(F.lit(1)).over(run)), "K", F.col("_rows") >= stuck_rows)

    day = series.orderBy("date")
    before = F.when(F.datediff(date, F.lag(date).over(day)) == 1, value - F.lag(value).over(day))
    after = F.when(F.datediff(F.lead(date).over(day), date) == 1, value - F.lead(value).over(day))
    rows = rows.withColumn("_before", before).withColumn("_after", after)
    both = F.col("_before").isNotNull() & F.col("_after").isNotNull()  # least and greatest skip NULL
    rows = flag(rows, "T", both & ((F.least("_before", "_after") >= jump) | (F.greatest("_before", "_after") <= -jump)))

    same_day = Window.partitionBy("station_id", "date", unflagged)
    of = lambda element: F.max(F.when(F.col("element") == element, value)).over(same_day)
    rows = flag(rows.withColumn("_below", of("TMAX") < of("TMIN")), "I", F.col("_below"))
    return rows.select(*current.columns, "new_flag")
