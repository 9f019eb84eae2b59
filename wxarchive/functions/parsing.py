"""Column expressions that turn raw text into typed values, strictly or leniently.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Strict parsing does not depend on the session's ANSI setting: it parses
leniently and raises an error for any non-NULL text that did not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_field(line: Column, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based) of a line, '' past its end."""
    return F.substring(line, start, length)


def fixed_text(line: Column, start: int, length: int) -> Column:
    """A fixed-width text field with surrounding spaces removed (tabs are kept)."""
    return F.trim(fixed_field(line, start, length))


def is_blank(text: Column) -> Column:
    """True for NULL, empty or space-only text."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def lenient_double(text: Column) -> Column:
    """Decimal text as a double, surrounding spaces allowed; NULL when it is not a finite number."""
    return F.when(text.rlike(r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"), text.try_cast("double"))


def lenient_int(text: Column) -> Column:
    """Text as an int; NULL when blank, malformed or out of range."""
    return text.try_cast("int")


def lenient_long(text: Column) -> Column:
    """Integer text (optional sign, digits only) as a 64-bit integer; NULL otherwise or on overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def lenient_compact_date(text: Column) -> Column:
    """``yyyyMMdd`` text as a date; NULL unless it is exactly eight digits naming a real day."""
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def strict(parsed: Column, text: Column, what: str) -> Column:
    """Raise when non-NULL ``text`` gave a NULL ``parsed`` value; otherwise pass ``parsed`` through."""
    message = F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def not_null(value: Column, what: str) -> Column:
    """Raise when ``value`` is NULL, else pass it through (a NOT NULL constraint)."""
    return F.when(value.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {what}"))).otherwise(value)
