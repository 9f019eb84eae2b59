"""Readable labels for codes, as literal-map lookups that stay JVM-side."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxarchive import codes
from wxarchive.functions.parsing import is_blank


def code_map(mapping: dict[str, str]) -> Column:
    """A literal MAP column of code -> label."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict[str, str], code: Column) -> Column:
    """Label of a code, NULL for an unknown or NULL code (case-sensitive)."""
    return F.when(code.isNotNull(), F.try_element_at(code_map(mapping), code))


def element_label(element: Column) -> Column:
    return lookup(codes.ELEMENT_LABELS, element)


def m_flag_label(flag: Column) -> Column:
    return F.when(is_blank(flag), F.lit(codes.M_FLAG_BLANK_LABEL)).otherwise(lookup(codes.M_FLAG_LABELS, flag))


def q_flag_label(flag: Column) -> Column:
    return F.when(is_blank(flag), F.lit(codes.Q_FLAG_BLANK_LABEL)).otherwise(lookup(codes.Q_FLAG_LABELS, flag))


def s_flag_label(flag: Column) -> Column:
    return F.when(is_blank(flag), F.lit(None).cast("string")).otherwise(lookup(codes.S_FLAG_LABELS, flag))


def network_name(network_code: Column) -> Column:
    return lookup(codes.NETWORK_NAMES, network_code)
