"""Report layouts applied as one wide ``select``.

Building a 105- or 180-column report in a single projection (rather than a loop of
``withColumn``) keeps the plan flat and lets Catalyst prune every export column the
layout does not use. Columns are built from Spark SQL text, one parsed expression each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.functions.parse import (
    cast_date_sql,
    ident,
    iso_prefix_date_sql,
    iso_wall_timestamp_sql,
    strict_date_sql,
    to_bool_sql,
    to_float_sql,
    to_int_sql,
)
from crmlake.operators.joins import attr_name

READERS: dict[str, Callable[[str], str]] = {
    "text": lambda x: x,
    "int": to_int_sql,
    "float": to_float_sql,
    "bool": to_bool_sql,
    "date": strict_date_sql,
    "iso_date": iso_prefix_date_sql,
    "iso_ts": iso_wall_timestamp_sql,
    "cast_date": cast_date_sql,
}


def source_sql(source: str) -> str:
    """An export field, or ``role.Field`` for a looked-up attribute, as SQL text."""
    if "." in source:
        role, field = source.split(".", 1)
        return ident(attr_name(role, field))
    return ident(source)


def layout_sql(layout: Sequence[tuple[str, str, str]]) -> list[str]:
    """Typed, aliased SQL expressions of a ``(output, source, kind)`` layout."""
    return [f"{READERS[kind](source_sql(source))} AS {ident(output)}" for output, source, kind in layout]


def layout_columns(layout: Sequence[tuple[str, str, str]]) -> list[Column]:
    return [F.expr(e) for e in layout_sql(layout)]


def project_layout(df: DataFrame, layout: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Apply a report layout in one projection."""
    return df.selectExpr(*layout_sql(layout))


def project_aliases(df: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Ordered ``(source, alias)`` projection; one source may appear under several aliases."""
    return df.selectExpr(*[f"{ident(src)} AS {ident(dst)}" for src, dst in spec])
