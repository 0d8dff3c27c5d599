"""Business rules of the contact report, as general Column operators.

Each rule takes its vocabulary as data, so the same operator serves other picklists or
organisation maps; the report's own vocabularies live in ``crmlake.plans.vocabulary``.
All comparisons are exact and case-sensitive. Inputs are column names; each rule is
built as one Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlake.functions.parse import ident


def text_literal(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values: Iterable[str]) -> str:
    return ", ".join(text_literal(v) for v in values)


def display_name_sql(first: str, last: str) -> str:
    joined = f"concat(trim({last}), ', ', trim({first}))"
    return f"CASE WHEN {first} IS NOT NULL AND {last} IS NOT NULL THEN btrim({joined}, ',') ELSE '' END"


def display_name(first: str, last: str) -> Column:
    """``Last, First`` with spaces (U+0020 only) trimmed from each part and every leading and
    trailing comma stripped from the joined text; ``''`` when either part is NULL."""
    return F.expr(display_name_sql(ident(first), ident(last)))


def consolidate_category_sql(x: str, arms: Sequence[tuple[str, object, str | None]], default: str) -> str:
    parts = []
    for kind, values, label in arms:
        if kind == "in":
            parts.append(f"WHEN {x} IN ({_in_list(values)}) THEN {text_literal(label)}")
        elif kind == "null":
            parts.append(f"WHEN {x} IS NULL THEN {text_literal(label)}")
        elif kind == "like_all":
            cond = " AND ".join(f"{x} LIKE {text_literal(p)}" for p in values)
            parts.append(f"WHEN {cond} THEN {text_literal(label)}")
        elif kind == "keep":
            parts.append(f"WHEN {x} IN ({_in_list(values)}) THEN {x}")
        else:
            raise ValueError(f"unknown rule arm kind {kind!r}")
    return f"CASE {' '.join(parts)} ELSE {text_literal(default)} END"


def consolidate_category(c: str, arms: Sequence[tuple[str, object, str | None]], default: str) -> Column:
    """First matching arm wins; no match gives ``default``.

    Arm kinds: ``("in", values, label)`` exact membership, ``("null", None, label)`` a NULL
    input, ``("like_all", patterns, label)`` every SQL LIKE pattern matches, and
    ``("keep", values, None)`` membership that keeps the input value itself.
    """
    return F.expr(consolidate_category_sql(ident(c), arms, default))


def default_if_null(c: str, value: str) -> Column:
    """``value`` where the input is NULL; empty and padded text are kept as they are."""
    return F.expr(f"coalesce({ident(c)}, {text_literal(value)})")


def canonical_label_sql(x: str, aliases: Mapping[str, str], prefix: str) -> str:
    arms = " ".join(f"WHEN {x} = {text_literal(k)} THEN {text_literal(v)}" for k, v in aliases.items())
    label = f"CASE {arms} ELSE {x} END" if arms else x
    return f"CASE WHEN {x} IS NOT NULL THEN concat({text_literal(prefix)}, {label}) END"


def canonical_label(c: str, aliases: Mapping[str, str], prefix: str) -> Column:
    """``prefix`` plus the alias target of the input, or the input itself when unmapped.

    NULL stays NULL.
    """
    return F.expr(canonical_label_sql(ident(c), aliases, prefix))


def in_service_flag_sql(
    status: str,
    fee: str,
    hold_end: str,
    active: Iterable[str],
    on_hold: Iterable[str],
    fee_charged: str,
    excluded: str,
    category: str | None = None,
) -> str:
    excluded_col = fee if category is None else category
    counts = f"({fee} = {text_literal(fee_charged)} OR ({excluded_col} <> {text_literal(excluded)} AND {hold_end} IS NOT NULL))"
    cond = f"{status} IN ({_in_list(active)}) OR ({status} IN ({_in_list(on_hold)}) AND {counts})"
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS INT)"


def in_service_flag(
    status: str,
    fee: str,
    hold_end: str,
    active: Iterable[str],
    on_hold: Iterable[str],
    fee_charged: str,
    excluded: str,
    category: str | None = None,
) -> Column:
    """1 when a contact is in service, else 0 (never NULL).

    In service means an active status, or an on-hold status whose hold is charged
    (``fee == fee_charged``), or whose fee column is set, is not the excluded label and has
    an end date. ``category`` names a separate column to compare with ``excluded``; by
    default the fee column itself is compared, as the report does.
    """
    return F.expr(
        in_service_flag_sql(
            ident(status),
            ident(fee),
            ident(hold_end),
            active,
            on_hold,
            fee_charged,
            excluded,
            None if category is None else ident(category),
        )
    )
