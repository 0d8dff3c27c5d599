"""Input tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import crmlake

#: Bytes of a batch of rows that a Python task gets at once. By default it gets 10,000 texts, up to 64 MB, of
#: which both sides hold copies. This leaves room for the ids beside 4 MB of text.
BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": str(15 << 18)}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    find_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_library(spark: SparkSession) -> None:
    """Let Python tasks import this library from where the session imported it, and read texts in small batches.

    The first matters on one machine, where the library may lie anywhere; the machines of a
    cluster have it installed.
    """
    for name, value in BATCH.items():
        spark.conf.set(name, value)
    root = str(Path(crmlake.__file__).parents[1])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
