"""SQL text pieces for the reference queries that check the jobs (DuckDB dialect).

Each reference query is written against the raw export tables registered as views under
their export names. These helpers spell the lenient readers and the lake view in SQL so
that the reference queries state the same rules as the Spark code, independently.
"""

from __future__ import annotations

from collections.abc import Sequence


def q(name: str) -> str:
    """Quoted identifier."""
    return '"' + name.replace('"', '""') + '"'


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def to_int(x: str) -> str:
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN "
        f"TRY_CAST((CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN '0' "
        f"ELSE regexp_extract({t}, '^([+-]?)', 1) || regexp_extract({t}, '^[+-]?([0-9]*)', 1) END) AS INTEGER) END)"
    )


def to_float(x: str, dtype: str = "FLOAT") -> str:
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({t}), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST({t} AS {dtype}) END)"
    )


def to_bool(x: str) -> str:
    t = f"lower({trim_ws(x)})"
    return (
        f"(CASE WHEN {t} IN ('true', 't', 'yes', 'y', '1') THEN TRUE "
        f"WHEN {t} IN ('false', 'f', 'no', 'n', '0') THEN FALSE END)"
    )


def strict_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({x}, 1, 4) <> '0000' "
        f"THEN TRY_CAST({x} AS DATE) END)"
    )


def iso_prefix_date(x: str) -> str:
    return strict_date(f"substr({x}, 1, 10)")


def iso_wall_timestamp(x: str) -> str:
    head = f"substr({x}, 1, 19)"
    return (
        f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND substr({head}, 1, 4) <> '0000' "
        f"THEN TRY_CAST(replace({head}, 'T', ' ') AS TIMESTAMP) END)"
    )


def restored(x: str, token: str = "None") -> str:
    """The lake marker read back as NULL."""
    return f"NULLIF({x}, '{token}')"


def lake_select(table: str, fields: Sequence[str], keep: Sequence[str] | None = None) -> str:
    """SELECT of a table as its lake snapshot reads back: blank rows dropped, marker as NULL.

    ``keep`` limits the output columns (all ``fields`` by default); the blank-row test
    always looks at every field.
    """
    out = keep if keep is not None else fields
    cols = ", ".join(f"{restored(q(c))} AS {q(c)}" for c in out)
    any_set = " OR ".join(f"{q(c)} IS NOT NULL" for c in fields)
    return f"SELECT {cols} FROM {table} WHERE {any_set}"
