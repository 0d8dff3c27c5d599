"""Bursts of work on each deal, kept up to date while sales activities arrive.

Two activities of a deal belong together if they started less than ``gap_hours`` apart, or if a
chain of others links them. Activities that started in the same period of that length always do.
So each micro-batch only stores the sums of its activities by deal and period, however late they
come, and readers add up these sums and link neighbouring periods. Nothing is kept in memory
between batches, and a busy deal has one row for each period, not for each activity.

Each micro-batch has a folder of its own, which a replay after a failure replaces. Every
``FOLD_EVERY``-th one also takes over the sums stored before it, so readers never go further back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from crmlake.sources.lake import published

#: After how many micro-batches the sums are written whole.
FOLD_EVERY = 20
GAP_HOURS = 24
SUMS = "opportunity_id string, period long, first_start timestamp, last_start timestamp, activities long, minutes long"


def _added_up(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"),
        F.sum("activities").alias("activities"), F.sum("minutes").alias("minutes"),
    )


def _stored_sums(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The sums that make up the table, or made it up before a batch."""
    folders = {int(path.rsplit("-", 1)[1]): path for path in published(spark, f"{table_path}/batch-*")}
    batches = [batch for batch in folders if before is None or batch < before]
    whole = max(batches, default=0) // FOLD_EVERY * FOLD_EVERY
    paths = [folders[batch] for batch in batches if batch >= whole]
    return spark.read.schema(SUMS).parquet(*paths) if paths else spark.createDataFrame([], SUMS)


def activity_bursts_stream(
    activities: DataFrame, table_path: str, checkpoint: str, gap_hours: int = GAP_HOURS, available_now: bool = True
) -> StreamingQuery:
    """Start the job. Activities count whatever their type and result; those without a start are left out."""
    start = F.unix_micros("started_at")
    period = start - F.pmod(start, F.lit(gap_hours * 3_600_000_000))
    single = activities.where("started_at is not null").select(
        "opportunity_id", period.alias("period"), F.col("started_at").alias("first_start"), F.col("started_at").alias("last_start"),
        F.lit(1).cast("long").alias("activities"), F.coalesce(F.col("minutes").cast("long"), F.lit(0)).alias("minutes"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id % FOLD_EVERY == 0:
            batch = batch.unionByName(_stored_sums(batch.sparkSession, table_path, before=batch_id))
        _added_up(batch, "opportunity_id", "period").write.mode("overwrite").parquet(f"{table_path}/batch-{batch_id:012d}")

    writer = single.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_activity_bursts(spark: SparkSession, table_path: str, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per burst: its deal, first and last start, number of activities, and their minutes.

    ``gap_hours`` must be that of the stream.
    """
    periods = _added_up(_stored_sums(spark, table_path), "opportunity_id", "period")
    order = Window.partitionBy("opportunity_id").orderBy("period")
    pause = F.unix_micros("first_start") - F.unix_micros(F.lag("last_start").over(order))
    begins = F.coalesce(pause >= gap_hours * 3_600_000_000, F.lit(True)).cast("long")
    numbered = periods.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(order))
    return _added_up(numbered, "opportunity_id", "burst").drop("burst")
