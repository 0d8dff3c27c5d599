"""Export files and lake snapshots.

Exports are Parquet files named after the object they hold (``crm_contacts.parquet``) in
one folder, or paged CSV files with a header line. A lake dataset is a Parquet folder that
each landing replaces whole, named after its object as well (``crm_contacts``). So jobs can
read a folder of exports and a lake alike.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crmlake.operators.cleaning import normalize_missing
from crmlake.session import scratch_path

#: CSV as spreadsheets and CRM exports write it: cells with commas, quotes or line breaks are
#: quoted, and quotes inside them doubled. Backslashes and outer spaces are plain text.
CSV_CELLS = {"multiLine": True, "quote": '"', "escape": '"'}


def export_path(folder: str, name: str) -> str:
    """Location of the export ``name`` inside an export folder."""
    return os.path.join(folder, f"{name}.parquet")


def published(spark: SparkSession, path: str) -> list[str]:
    """The complete datasets at ``path``, which may hold wildcards, in the order of their names.

    A landing that is under way or was cut short has no success mark yet.
    """
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    found = mark.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(mark)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def read_export(spark: SparkSession, folder: str, name: str, fields: Sequence[str] | None = None) -> DataFrame:
    """The listed fields of one exported object (all fields when ``fields`` is None).

    If ``folder`` is a lake, its snapshot of the object is read, markers included. Selecting
    fields here lets the scan read only those Parquet columns.
    """
    snapshot = os.path.join(folder, name)
    df = spark.read.parquet(snapshot if published(spark, snapshot) else export_path(folder, name))
    return df.select(*fields) if fields is not None else df


def read_csv_export(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """All CSV pages of one exported object as text, empty cells as NULL.

    Every page begins with the same header line. A page is read by one task, because a line
    break may lie inside a cell. Spark finds out how lines end; name it with ``line_sep``
    where cells hold other line breaks.
    """
    lines = {"lineSep": line_sep} if line_sep else {}
    return normalize_missing(spark.read.options(header=True, **CSV_CELLS, **lines).csv(path), [""])


def lake_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file of a lake dataset."""
    return spark.read.parquet(path)


def lake_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace a lake dataset with a full snapshot (no emptiness check)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def lake_replace(df: DataFrame, path: str) -> None:
    """Replace a lake dataset with a snapshot made from the dataset itself.

    The snapshot is first written to the shared workspace, where a complete version remains if
    the replacement is cut short, and is removed from there afterwards.
    """
    spark, made = df.sparkSession, scratch_path(df.sparkSession, "next-snapshot")
    df.write.parquet(made)
    lake_overwrite(spark.read.schema(df.schema).parquet(made), path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(made)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
