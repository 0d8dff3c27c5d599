"""Spreadsheet tabs exported as CSV files, read as positional grids.

Each file is one tab. The grid keeps the tab name (the file name without extension), the
0-based row position within the file, and the cells as ``c0 ... c<width-1>`` text. The
width is passed explicitly because the CSV reader drops cells beyond the schema. Empty
cells, quoted or not, read as NULL; zero-length lines are skipped by the reader.

Row order is recovered per file: with ``multiLine`` each file is read by a single task in
order, so numbering rows by ``monotonically_increasing_id`` within the file gives the file
order. Many tabs are read in parallel; a tab is one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from crmlake.operators.cleaning import normalize_missing
from crmlake.sources.lake import CSV_CELLS


def _decoded_name():
    """The file name without URI escapes (``%20`` -> blank); ``+`` stays a plus sign."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_sheet_csv(spark: SparkSession, paths: str | Sequence[str], width: int, line_sep: str | None = None) -> DataFrame:
    """``(sheet, row_no, c0 ... c<width-1>)`` for every row of every CSV tab.

    Spark finds out how lines end; name it with ``line_sep`` where cells hold other line breaks.
    """
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(width)])
    lines = {"lineSep": line_sep} if line_sep else {}
    raw = spark.read.schema(schema).options(header=False, **CSV_CELLS, **lines).csv(paths if isinstance(paths, str) else list(paths))
    tagged = raw.select(
        F.regexp_extract(_decoded_name(), r"^(.+?)(\.[^.]*)?$", 1).alias("sheet"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_seq"),
        *[F.col(f"c{i}") for i in range(width)],
    )
    order = Window.partitionBy("_file").orderBy("_seq")
    grid = tagged.select("sheet", (F.row_number().over(order) - 1).cast("int").alias("row_no"), *schema.names)
    return normalize_missing(grid, [""], subset=schema.names)
