"""Lenient readers of exported text.

CRM exports carry every value as text: whole floats printed as ``3.0``, padded numbers,
thousands separators, ISO timestamps with offsets, and junk. The reports type these
columns on read. Every reader is one native Spark SQL expression (no Python UDF), so it
stays inside whole-stage code generation, and each yields NULL for text it cannot read
instead of failing the job, whatever the session's ANSI setting.

Readers take a column name. The ``*_sql`` builders take Spark SQL text and return Spark
SQL text; wide reports build all their columns from that text, because one parsed
expression per column is far cheaper to construct than a tree of Column objects.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The words a boolean reader accepts (compared trimmed and lower-cased).
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# White space removed by the numeric readers: blank, tab, line feed, vertical tab, form feed, carriage return.
_WS = "concat(' ', char(9), char(10), char(11), char(12), char(13))"


def ident(name: str) -> str:
    """A column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _words(words: tuple[str, ...]) -> str:
    return ", ".join(f"'{w}'" for w in words)


def trim_ws_sql(x: str) -> str:
    return f"btrim({x}, {_WS})"


def to_int_sql(x: str) -> str:
    t = trim_ws_sql(x)
    whole = (
        f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN '0' "
        f"ELSE concat(regexp_extract({t}, '^([+-]?)', 1), regexp_extract({t}, '^[+-]?([0-9]*)', 1)) END"
    )
    return f"CASE WHEN {t} RLIKE '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$' THEN try_cast({whole} AS INT) END"


def to_float_sql(x: str, dtype: str = "float") -> str:
    t = trim_ws_sql(x)
    return (
        f"CASE WHEN {t} RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$' "
        f"OR lower({t}) RLIKE '^(nan|[+-]?inf|[+-]?infinity)$' THEN try_cast({t} AS {dtype}) END"
    )


def to_bool_sql(x: str) -> str:
    t = f"lower({trim_ws_sql(x)})"
    return f"CASE WHEN {t} IN ({_words(TRUE_WORDS)}) THEN true WHEN {t} IN ({_words(FALSE_WORDS)}) THEN false END"


# Year 0000 does not exist in the calendar; every date reader rejects it.
_NO_YEAR_ZERO = "(?!0000)"


def strict_date_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE '^{_NO_YEAR_ZERO}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' THEN try_cast({x} AS DATE) END"


def iso_prefix_date_sql(x: str) -> str:
    return strict_date_sql(f"substring({x}, 1, 10)")


def iso_wall_timestamp_sql(x: str) -> str:
    head = f"substring({x}, 1, 19)"
    return (
        f"CASE WHEN {head} RLIKE '^{_NO_YEAR_ZERO}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\\\z' "
        f"THEN try_cast({head} AS TIMESTAMP) END"
    )


def cast_date_sql(x: str) -> str:
    t = trim_ws_sql(x)
    pattern = f"'(?s)^{_NO_YEAR_ZERO}([0-9]{{4}})(-([0-9]{{1,2}})(-([0-9]{{1,2}}))?)?([T ].*)?$'"
    y = f"regexp_extract({t}, {pattern}, 1)"
    m = f"lpad(coalesce(nullif(regexp_extract({t}, {pattern}, 3), ''), '1'), 2, '0')"
    d = f"lpad(coalesce(nullif(regexp_extract({t}, {pattern}, 5), ''), '1'), 2, '0')"
    return f"CASE WHEN {t} RLIKE {pattern} THEN try_cast(concat({y}, '-', {m}, '-', {d}) AS DATE) END"


def trim_ws(c: str) -> Column:
    """Strip leading and trailing white space (blank, tab, line breaks)."""
    return F.expr(trim_ws_sql(ident(c)))


def to_int(c: str) -> Column:
    """32-bit integer from text, truncating any fraction toward zero.

    ``'3'``, ``'3.0'``, ``'3.7'`` and ``' 3 '`` give 3, ``'-3.7'`` gives -3 and ``'.5'`` gives 0.
    Exponents, ``nan``, separators, empty text and values outside the 32-bit range give NULL.
    """
    return F.expr(to_int_sql(ident(c)))


def to_float(c: str, dtype: str = "float") -> Column:
    """Floating-point number from a decimal numeral (``'1e3'``, ``' -2.5 '``), as ``dtype``.

    ``nan``, ``inf`` and ``infinity`` in any case give the special values. Money written with
    symbols or separators (``'$1,000'``, ``'85%'``) gives NULL. The default 32-bit float keeps
    the report's storage type, so 1234567.89 reads as 1234567.875.
    """
    return F.expr(to_float_sql(ident(c), dtype))


def to_bool(c: str) -> Column:
    """Boolean from yes/no words, trimmed and case-insensitive; other text gives NULL."""
    return F.expr(to_bool_sql(ident(c)))


def strict_date(c: str) -> Column:
    """Date from exactly ``yyyy-MM-dd`` text naming a real calendar day, else NULL."""
    return F.expr(strict_date_sql(ident(c)))


def iso_prefix_date(c: str) -> Column:
    """Calendar date of an ISO timestamp: its first 10 characters read strictly."""
    return F.expr(iso_prefix_date_sql(ident(c)))


def iso_wall_timestamp(c: str) -> Column:
    """Wall-clock time to the second of an ISO timestamp; fraction and offset are dropped.

    ``2024-03-05T23:30:15.987-0800`` gives 2024-03-05 23:30:15 in a UTC session; a date
    alone or an impossible time gives NULL.
    """
    return F.expr(iso_wall_timestamp_sql(ident(c)))


def cast_date(c: str) -> Column:
    """Format-free date of trimmed text: a four-digit year, optionally ``-M`` and ``-d`` (one
    or two digits; missing parts are 1), optionally followed by ``T`` or a space and any
    time text. ``2024-03-05T23:30:15.987-0800`` gives 2024-03-05, ``2024-3`` 2024-03-01;
    impossible days, signed or five-digit years and other text give NULL."""
    return F.expr(cast_date_sql(ident(c)))


def days_ago(n: int, as_of: str | _dt.date | None = None) -> Column:
    """The date ``n`` days before ``as_of`` (default: the session's current date)."""
    base = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.date_sub(base, n)
