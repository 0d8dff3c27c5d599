"""Lookup joins: left outer equi-joins of a fact table to lookup tables on one text key.

A NULL or dangling key keeps the fact row with NULL attributes; a lookup key present
k times yields k rows. Looked-up attributes are added as ``<role>__<field>`` so that one
lookup table can be joined in several roles without ambiguous names.

Scale notes. The join strategy is left to Spark: lookups whose size Spark can check
(file statistics, or AQE's runtime shuffle sizes) below the broadcast threshold are
broadcast, larger ones are sort-merge joined, and AQE splits skewed partitions of the
fact side (a hot account or owner). Optional roles leave most keys NULL, which would
send all those rows to one reducer; ``spread_by`` replaces a NULL key by a per-row
surrogate that can never match, so those rows spread over all partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.functions.parse import ident


def attr_name(role: str, field: str) -> str:
    """Column name of a looked-up attribute."""
    return f"{role}__{field}"


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fk: str,
    role: str,
    attrs: Sequence[str],
    key: str = "Id",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``attrs`` of the ``dim`` row whose ``key`` equals ``fact[fk]`` (left outer).

    The lookup side and the join condition are written as SQL text, so each lookup adds
    three plan steps (project, join, drop) however wide the fact table is.
    """
    key_col = f"__{role}_key"
    lookup = dim.selectExpr(f"{ident(key)} AS {ident(key_col)}", *[f"{ident(a)} AS {ident(attr_name(role, a))}" for a in attrs])
    probe = ident(fk)
    if spread_by:
        salt = f"concat(char(0), CAST(xxhash64({', '.join(ident(c) for c in spread_by)}) AS STRING))"
        cond = F.expr(f"coalesce({probe}, {salt}) = {ident(key_col)} AND {probe} IS NOT NULL")
    else:
        cond = F.expr(f"{probe} = {ident(key_col)}")
    return fact.join(lookup, cond, "left").drop(key_col)


def role_lookups(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    roles: Sequence[tuple],
    key: str = "Id",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Apply several lookups in order. ``roles`` holds ``(role, fk, dim_name, attrs)``."""
    out = fact
    for role, fk, dim_name, attrs in roles:
        out = lookup_join(out, dims[dim_name], fk, role, attrs, key=key, spread_by=spread_by)
    return out


def same_key_join(left: DataFrame, right: DataFrame, key: str, role: str, attrs: Sequence[str]) -> DataFrame:
    """Left join on equal key text in both tables (e.g. ``Id`` to ``Id`` across objects)."""
    return lookup_join(left, right, key, role, attrs, key=key)


def matched_flag(left: DataFrame, right: DataFrame, left_key: str, right_key: str, name: str) -> DataFrame:
    """``left`` with a boolean column telling whether any ``right`` row has an equal key.

    A left semi-join view that keeps every left row once, whatever the right multiplicity.
    """
    keys = right.select(F.col(right_key).alias("__match_key")).where(F.col("__match_key").isNotNull()).distinct()
    joined = left.join(keys, left[left_key] == keys["__match_key"], "left")
    return joined.withColumn(name, F.col("__match_key").isNotNull()).drop("__match_key")
