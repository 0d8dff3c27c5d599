"""Loading reports into warehouse tables.

A target is either a JDBC table (``url`` set) or a table of the Spark catalog stored as
Parquet under a path of the caller's choice. Both support the two load styles the
reports use: truncate-and-reload, which replaces the rows but keeps the table's
definition (and, over JDBC, its indexes), and append, which adds every row with no key
and no de-duplication.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class WarehouseTable:
    """Where a report is loaded.

    ``table`` is the JDBC table or catalog table name. With ``url`` set the load goes over
    JDBC with ``properties`` (user, password, driver) and optional ``batch_size`` and
    ``num_partitions`` (the number of parallel connections). Without ``url`` the table
    lives in the session catalog, its files under ``path``.
    """

    table: str
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    batch_size: int | None = None
    num_partitions: int | None = None


def _jdbc_writer(df: DataFrame, target: WarehouseTable):
    writer = df.write.format("jdbc").option("url", target.url).option("dbtable", target.table)
    for key, value in target.properties.items():
        writer = writer.option(key, value)
    if target.batch_size:
        writer = writer.option("batchsize", str(target.batch_size))
    if target.num_partitions:
        writer = writer.option("numPartitions", str(target.num_partitions))
    return writer


def _ensure_catalog_table(spark: SparkSession, df: DataFrame, target: WarehouseTable) -> None:
    if not spark.catalog.tableExists(target.table):
        spark.catalog.createTable(target.table, path=target.path, source="parquet", schema=df.schema)


def truncate_load(df: DataFrame, target: WarehouseTable) -> None:
    """Empty the table and insert ``df``; the table definition is kept. Empty input leaves
    the table empty."""
    if target.url:
        _jdbc_writer(df, target).option("truncate", "true").mode("overwrite").save()
        return
    _ensure_catalog_table(df.sparkSession, df, target)
    df.write.insertInto(target.table, overwrite=True)


def append(df: DataFrame, target: WarehouseTable) -> None:
    """Insert every row of ``df``; reruns add the rows again."""
    if target.url:
        _jdbc_writer(df, target).mode("append").save()
        return
    _ensure_catalog_table(df.sparkSession, df, target)
    df.write.insertInto(target.table, overwrite=False)


def write_if_nonempty(df: DataFrame, target: WarehouseTable, probe: DataFrame | None = None) -> bool:
    """Append ``df`` only when it has rows; returns whether anything was written.

    ``probe`` may name a cheaper frame with the same emptiness (for a chain of left
    joins, the filtered fact table) so the check does not run the joins.
    """
    if (probe if probe is not None else df).isEmpty():
        return False
    append(df, target)
    return True


def read_table(spark: SparkSession, target: WarehouseTable) -> DataFrame:
    """The table's current rows."""
    if target.url:
        reader = spark.read.format("jdbc").option("url", target.url).option("dbtable", target.table)
        for key, value in target.properties.items():
            reader = reader.option(key, value)
        return reader.load()
    spark.catalog.refreshTable(target.table)
    return spark.table(target.table)
