"""Row and cell cleaning of exported tables.

The lake stores every cell as text and writes a missing cell as a marker (``None``);
readers turn the marker back into NULL. ``lake_view`` gives, without a round trip through
storage, exactly what landing an export and reading it back yields.

Exports are wide (up to 166 columns), so every operator here builds its per-column
expressions as Spark SQL text in one ``selectExpr`` / ``expr`` call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from crmlake.functions.parse import ident
from crmlake.functions.rules import text_literal


def _string_columns(df: DataFrame, subset: Sequence[str] | None) -> list[str]:
    names = subset if subset is not None else df.columns
    types = dict(df.dtypes)
    return [c for c in names if types[c] == "string"]


def any_filled_sql(names: Sequence[str]) -> str:
    """SQL that is true when at least one listed cell is not NULL."""
    return f"coalesce({', '.join(ident(n) for n in names)}) IS NOT NULL"


def blank_row(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True for rows whose every listed cell is NULL (all columns by default)."""
    names = list(subset) if subset is not None else df.columns
    return F.expr(f"NOT ({any_filled_sql(names)})")


def drop_blank_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every listed cell is NULL; ``''`` and markers count as values."""
    names = list(subset) if subset is not None else df.columns
    return df.where(any_filled_sql(names))


def restore_nulls(df: DataFrame, token: str = "None", subset: Sequence[str] | None = None) -> DataFrame:
    """Whole-cell, case-sensitive ``token`` -> NULL in every string column (keys included)."""
    targets = set(_string_columns(df, subset))
    tok = text_literal(token)
    return df.selectExpr(
        *[f"nullif({ident(c)}, {tok}) AS {ident(c)}" if c in targets else ident(c) for c in df.columns]
    )


def mark_missing(df: DataFrame, token: str = "None", subset: Sequence[str] | None = None) -> DataFrame:
    """Every cell as text, NULL written as ``token``: the lake's storage format.

    Booleans are written ``True``/``False``; other values keep Spark's text form.
    """
    names = set(subset if subset is not None else df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    tok = text_literal(token)
    exprs = []
    for c in df.columns:
        q = ident(c)
        if c not in names:
            exprs.append(q)
            continue
        if isinstance(types[c], BooleanType):
            text = f"CASE WHEN {q} THEN 'True' WHEN NOT {q} THEN 'False' END"
        elif isinstance(types[c], StringType):
            text = q
        else:
            text = f"CAST({q} AS STRING)"
        exprs.append(f"coalesce({text}, {tok}) AS {q}")
    return df.selectExpr(*exprs)


def normalize_missing(df: DataFrame, blanks: Sequence[str] = (), subset: Sequence[str] | None = None) -> DataFrame:
    """Give missing cells one representation: the listed blank texts (e.g. ``''``) -> NULL."""
    if not blanks:
        return df
    targets = set(_string_columns(df, subset))
    listed = ", ".join(text_literal(b) for b in blanks)
    return df.selectExpr(
        *[
            f"CASE WHEN {ident(c)} IN ({listed}) THEN NULL ELSE {ident(c)} END AS {ident(c)}" if c in targets else ident(c)
            for c in df.columns
        ]
    )


def lake_view(df: DataFrame, token: str = "None") -> DataFrame:
    """An export as its lake snapshot reads back: blank rows gone, the marker read as NULL."""
    return restore_nulls(drop_blank_rows(df), token)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Simultaneous rename; unknown keys are ignored and unmapped columns kept."""
    return df.selectExpr(*[f"{ident(c)} AS {ident(mapping.get(c, c))}" for c in df.columns])
