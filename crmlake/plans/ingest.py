"""Landing exports in the lake: all-text Parquet snapshots that replace the previous one.

Every landed column is text and a missing cell is written as the marker ``None``. Object
extracts keep the listed fields and drop wholly blank rows. Spreadsheet tabs arrive as
positional grids (``sheet``, ``row_no``, cells); all tabs are read and reshaped together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parse import ident, trim_ws_sql
from crmlake.functions.rules import text_literal
from crmlake.operators.cleaning import drop_blank_rows, mark_missing, restore_nulls
from crmlake.operators.grid import cell_columns, cells, column_fill
from crmlake.plans import common
from crmlake.plans.layouts import (
    CONTACT_FIELDS,
    OPPORTUNITY_FIELDS,
    ROSTER_HEADER,
    ROSTER_LABELS,
    SCORECARD_COUNTS,
    SCORECARD_LABELS,
)
from crmlake.plans.vocabulary import NULL_TOKEN
from crmlake.session import scratch_path, stored
from crmlake.sources.lake import lake_overwrite, lake_scan, read_csv_export, read_export
from crmlake.sources.sheets import read_sheet_csv

# --- object extracts --------------------------------------------------------------------


def land_object(extract: DataFrame, fields: list[str], token: str = NULL_TOKEN) -> DataFrame:
    """The listed fields, wholly blank rows dropped, missing cells written as ``token``."""
    return mark_missing(drop_blank_rows(extract.select(*fields)), token)


def ingest_contacts(spark: SparkSession, folder: str, lake_path: str) -> DataFrame:
    """Land the contact export's 166 fields; returns the landed snapshot."""
    lake_overwrite(land_object(read_export(spark, folder, common.CONTACTS), CONTACT_FIELDS), lake_path)
    return lake_scan(spark, lake_path)


def ingest_opportunities(spark: SparkSession, folder: str, lake_path: str) -> DataFrame:
    """Land the opportunity export's 122 fields; returns the landed snapshot."""
    lake_overwrite(land_object(read_export(spark, folder, common.OPPORTUNITIES), OPPORTUNITY_FIELDS), lake_path)
    return lake_scan(spark, lake_path)


def ingest_contacts_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_contacts(spark, folder, scratch_path(spark, "lake-contacts"))


def ingest_opportunities_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_opportunities(spark, folder, scratch_path(spark, "lake-opportunities"))


def snapshot_profile(snapshot: DataFrame, name: str, token: str = NULL_TOKEN) -> DataFrame:
    """Per field of a landed snapshot: its rows, missing cells, and characters in the others.

    One pass, which reduces each task's rows to one before the shuffle.
    """
    counts = []
    for i, field in enumerate(snapshot.columns):
        cell, missing = ident(field), f"{ident(field)} = {text_literal(token)}"
        counts += [f"count_if({missing}) AS m{i}", f"coalesce(sum(if({missing}, 0, char_length({cell}))), 0) AS n{i}"]
    totals = snapshot.selectExpr("count(*) AS row_count", *counts)
    fields = ", ".join(
        f"struct({text_literal(name)} AS object, {text_literal(field)} AS field, row_count, m{i} AS missing, n{i} AS characters)"
        for i, field in enumerate(snapshot.columns)
    )
    return totals.selectExpr(f"inline(array({fields}))")


def land_csv_exports(spark: SparkSession, exports: dict[str, str], lake_root: str, line_sep: str | None = None) -> DataFrame:
    """Land each object's CSV pages as one snapshot under ``lake_root``; returns what arrived per field.

    ``exports`` maps object names to the folders of their pages.
    """
    profiles = []
    for name, path in exports.items():
        pages = read_csv_export(spark, path, line_sep)
        lake_overwrite(land_object(pages, pages.columns), f"{lake_root}/{name}")
        profiles.append(snapshot_profile(lake_scan(spark, f"{lake_root}/{name}"), name))
    return reduce(DataFrame.union, profiles)


# --- access roster ----------------------------------------------------------------------


def roster_header_check(grid: DataFrame, expected: list[str] = ROSTER_HEADER) -> DataFrame:
    """Per tab: whether row 0 carries exactly the expected labels, data rows, blank rows."""
    cols = cell_columns(grid)
    header_ok = None
    for i, c in enumerate(cols):
        cond = F.col(c).eqNullSafe(F.lit(expected[i] if i < len(expected) else None))
        header_ok = cond if header_ok is None else header_ok & cond
    flags = grid.groupBy("sheet").agg(
        F.max(F.when(F.col("row_no") == 0, header_ok)).alias("h"),
        F.count(F.when(F.col("row_no") >= 1, F.lit(1))).alias("data_rows"),
        F.count(F.when((F.col("row_no") >= 1) & F.expr(f"coalesce({', '.join(ident(c) for c in cols)}) IS NULL"), F.lit(1))).alias("blank_rows"),
    )
    return flags.select("sheet", F.coalesce("h", F.lit(False)).alias("header_ok"), "data_rows", "blank_rows")


def require_roster_headers(grid: DataFrame, expected: list[str] = ROSTER_HEADER) -> None:
    """Fail when any tab lacks the expected header, naming the tabs."""
    bad = roster_header_check(grid, expected).where(~F.col("header_ok")).select("sheet").collect()
    if bad:
        raise ValueError("roster tabs without the expected header: " + ", ".join(r[0] for r in bad))


def roster_rows(grid: DataFrame, expected: list[str] = ROSTER_HEADER) -> DataFrame:
    """Data rows of every tab under lake column names, blank rows dropped (not yet marked)."""
    cols = cell_columns(grid)
    names = [ROSTER_LABELS.get(label, label) for label in expected]
    data = grid.where(F.col("row_no") >= 1)
    data = drop_blank_rows(data, cols)
    return data.select("sheet", "row_no", *[F.col(c).alias(n) for c, n in zip(cols, names)])


def land_access_roster(grid: DataFrame) -> DataFrame:
    """Check every tab's header, then land the data rows as all-text columns."""
    require_roster_headers(grid)
    rows = roster_rows(grid)
    return mark_missing(rows, NULL_TOKEN, subset=[c for c in rows.columns if c not in ("sheet", "row_no")])


def ingest_access_roster(spark: SparkSession, folder: str, lake_path: str) -> DataFrame:
    lake_overwrite(land_access_roster(read_export(spark, folder, common.ROSTER_GRID)), lake_path)
    return lake_scan(spark, lake_path)


def ingest_access_roster_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_access_roster(spark, folder, scratch_path(spark, "lake-access-roster"))


def roster_header_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return roster_header_check(read_export(spark, folder, common.ROSTER_GRID))


# --- scorecard ----------------------------------------------------------------------------

SCORECARD_HEADER_ROW = 1
SCORECARD_FIRST_DATA_ROW = 3


def count_text_sql(x: str) -> str:
    """SQL: a count cell as an integer; NULL gives 0, integral text (``6``, ``6.0``) its
    value, anything else NULL."""
    t = trim_ws_sql(x)
    return (
        f"CASE WHEN {x} IS NULL THEN 0 WHEN {t} RLIKE '^[0-9]+([.]0*)?$' "
        f"THEN try_cast(regexp_extract({t}, '^([0-9]+)', 1) AS INT) END"
    )


def metric_positions(grid: DataFrame) -> DataFrame:
    """Per tab, the cell position of each metric label in the header row, when that
    column is kept (it holds a value from the sub-header row down)."""
    header = cells(grid, F.col("row_no") == SCORECARD_HEADER_ROW)
    fill = column_fill(grid, SCORECARD_HEADER_ROW + 1).where("kept").select("sheet", "position")
    labelled = header.join(fill, ["sheet", "position"]).where(F.col("value").isin(*SCORECARD_LABELS))
    pivot = labelled.groupBy("sheet").agg(
        *[F.min(F.when(F.col("value") == label, F.col("position"))).alias(name) for label, name in SCORECARD_LABELS.items()]
    )
    return grid.select("sheet").distinct().join(pivot, "sheet", "left")


def scorecard_rows(grid: DataFrame) -> DataFrame:
    """Note-level rows of every tab with counts parsed and ratios copied as text.

    The job fails, naming the column, when a tab lacks a count column or a count cell is
    not integral: ``raise_error`` runs inside the scan, so no extra pass is needed.
    """
    cols = cell_columns(grid)
    pos = metric_positions(grid)
    data = grid.where((F.col("row_no") >= SCORECARD_FIRST_DATA_ROW) & F.col("c0").isNotNull()).join(pos, "sheet", "left")
    arr = F.array(*[F.col(c) for c in cols])
    staged = data.select(
        "sheet",
        "row_no",
        F.col("c0").alias("note_id"),
        F.col("c2").alias("note_section"),
        F.col("c3").alias("dataset"),
        *[F.col(name).alias(f"{name}_pos") for name in SCORECARD_LABELS.values()],
        *[F.element_at(arr, F.col(name) + 1).alias(f"{name}_cell") for name in SCORECARD_LABELS.values()],
    )
    metrics = []
    for label, name in SCORECARD_LABELS.items():
        cell = F.col(f"{name}_cell")
        if name in SCORECARD_COUNTS:
            missing = F.raise_error(F.concat(F.lit(f"scorecard column {name} ({label}) is missing in tab "), F.col("sheet")))
            bad = F.raise_error(F.concat(F.lit(f"scorecard column {name} ({label}) holds a non-integral count: "), cell))
            parsed = F.expr(count_text_sql(ident(f"{name}_cell")))
            value = F.when(F.col(f"{name}_pos").isNull(), missing.cast("int")).otherwise(F.coalesce(parsed, bad.cast("int")))
            metrics.append(value.alias(name))
        else:
            metrics.append(cell.alias(name))
    return staged.select("sheet", "row_no", "note_id", "note_section", "dataset", *metrics)


def land_scorecard(grid: DataFrame) -> DataFrame:
    rows = scorecard_rows(grid)
    text = [c for c in rows.columns if c not in ("sheet", "row_no")]
    return mark_missing(rows, NULL_TOKEN, subset=text)


def ingest_scorecard(spark: SparkSession, folder: str, lake_path: str) -> DataFrame:
    lake_overwrite(land_scorecard(read_export(spark, folder, common.SCORECARD_GRID)), lake_path)
    return lake_scan(spark, lake_path)


def ingest_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_scorecard(spark, folder, scratch_path(spark, "lake-scorecard"))


SCORECARD_WIDTH = 10


def land_csv_roster(spark: SparkSession, tabs: str, lake_root: str, line_sep: str | None = None) -> DataFrame:
    """Land the CSV tabs of a folder as the ``access_roster`` snapshot; returns their cells as read."""
    grid = stored(read_sheet_csv(spark, tabs, len(ROSTER_HEADER), line_sep), "roster-tabs")
    lake_overwrite(land_access_roster(grid), f"{lake_root}/access_roster")
    return grid


def ingest_csv_tabs(spark: SparkSession, roster: str, scorecard: str, lake_root: str, line_sep: str | None = None) -> DataFrame:
    """Land the CSV tabs of the two folders as ``access_roster`` and ``scorecard`` snapshots.

    Returns the cells of both grids as read, title and header rows included.
    """
    grids = {
        "roster": land_csv_roster(spark, roster, lake_root, line_sep),
        "scorecard": stored(read_sheet_csv(spark, scorecard, SCORECARD_WIDTH, line_sep), "scorecard-tabs"),
    }
    lake_overwrite(land_scorecard(grids["scorecard"]), f"{lake_root}/scorecard")
    tagged = [rows.select(F.lit(name).alias("grid"), "*") for name, rows in grids.items()]
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True)


def lake_snapshot_overwrite(spark: SparkSession, folder: str, lake_path: str | None = None, landings: int = 2) -> DataFrame:
    """Land the contact export ``landings`` times into one lake dataset; the read-back holds
    the latest landing only (each landing replaces the dataset whole)."""
    path = lake_path or scratch_path(spark, "lake-contacts-overwrite")
    for _ in range(landings):
        lake_overwrite(land_object(read_export(spark, folder, common.CONTACTS), CONTACT_FIELDS), path)
    return lake_scan(spark, path)


def restore_null_tokens(spark: SparkSession, folder: str, lake_path: str | None = None) -> DataFrame:
    """Land the opportunity export, then read the snapshot back with the marker turned into
    NULL in every column, keys included."""
    landed = ingest_opportunities(spark, folder, lake_path or scratch_path(spark, "lake-opportunities"))
    return restore_nulls(landed, NULL_TOKEN)


def _landing_sql(table: str, fields: list[str]) -> str:
    cols = ", ".join(f"coalesce(\"{c}\", 'None') AS \"{c}\"" for c in fields)
    filled = ", ".join(f'"{c}"' for c in fields)
    return f"SELECT {cols} FROM {table} WHERE coalesce({filled}) IS NOT NULL"


CONTACT_LANDING_SQL = _landing_sql("crm_contacts", CONTACT_FIELDS)
OPPORTUNITY_LANDING_SQL = _landing_sql("crm_opportunities", OPPORTUNITY_FIELDS)
