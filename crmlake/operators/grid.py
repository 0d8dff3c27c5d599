"""Spreadsheet tabs as positional grids: ``(sheet, row_no, c0 ... cN)``.

Row order is carried as data (``row_no``), so positional steps (skip the title row,
promote the next row to labels, drop columns empty below the header) are ordinary
filters, grouped aggregations and joins keyed by ``sheet``; every tab is processed in
parallel and nothing depends on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def cell_columns(grid: DataFrame) -> list[str]:
    """The cell columns ``c0 ... cN`` in position order."""
    cells = [c for c in grid.columns if c.startswith("c") and c[1:].isdigit()]
    return sorted(cells, key=lambda c: int(c[1:]))


def cells(grid: DataFrame, where=None) -> DataFrame:
    """One row per cell: ``(sheet, row_no, position, value)``."""
    cols = cell_columns(grid)
    rows = grid if where is None else grid.where(where)
    arr = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(cols)])
    return rows.select("sheet", "row_no", F.inline(arr))


def promote_header(grid: DataFrame, header_row: int = 1) -> DataFrame:
    """Labels by position from each tab's header row, and the count of rows below it.

    One row per ``(sheet, position)``: the header cell's exact text (NULL where empty) and
    ``data_rows``, the tab's rows after the header.
    """
    labels = cells(grid, F.col("row_no") == header_row).select("sheet", "position", F.col("value").alias("label"))
    last = len(cell_columns(grid)) - 1
    positions = grid.select("sheet").distinct().select("sheet", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("position"))
    below = grid.where(F.col("row_no") > header_row).groupBy("sheet").agg(F.count(F.lit(1)).alias("data_rows"))
    out = positions.join(labels, ["sheet", "position"], "left").join(below, "sheet", "left")
    return out.select("sheet", "position", "label", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"))


def column_fill(grid: DataFrame, from_row: int) -> DataFrame:
    """Per tab and cell column: non-NULL cells in rows ``row_no >= from_row``, whether the
    column is kept (any such cell), and its position among the kept columns."""
    cols = cell_columns(grid)
    counts = grid.where(F.col("row_no") >= from_row).groupBy("sheet").agg(*[F.count(c).alias(c) for c in cols])
    sheets = grid.select("sheet").distinct()
    counts = sheets.join(counts, "sheet", "left")
    arr = F.array(*[F.struct(F.lit(i).alias("position"), F.coalesce(F.col(c), F.lit(0)).alias("filled_cells")) for i, c in enumerate(cols)])
    long = counts.select("sheet", F.inline(arr)).withColumn("kept", F.col("filled_cells") > 0)
    w = Window.partitionBy("sheet").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept_before = F.sum(F.col("kept").cast("int")).over(w)
    return long.select(
        "sheet",
        F.col("position").cast("int").alias("position"),
        F.col("filled_cells").cast("bigint").alias("filled_cells"),
        "kept",
        F.when(F.col("kept"), (kept_before - 1).cast("int")).alias("new_position"),
    )


def label_positions(fill: DataFrame, header: DataFrame, prefix: str = "cols_") -> DataFrame:
    """Final names of each tab's kept columns.

    Kept columns sharing the label of the first kept column (NULL and blank labels count
    as equal) are named ``prefix`` + their new position; the others keep their label.
    """
    kept = fill.where("kept").join(header.select("sheet", "position", "label"), ["sheet", "position"], "left")
    norm = F.when(F.trim(F.col("label")) != "", F.col("label")).otherwise("")
    first = kept.where(F.col("new_position") == 0).select("sheet", norm.alias("first_label"))
    named = kept.join(first, "sheet", "left")
    name = F.when(norm == F.col("first_label"), F.concat(F.lit(prefix), F.col("new_position").cast("string"))).otherwise(F.col("label"))
    return named.select("sheet", "new_position", name.alias("name"))
