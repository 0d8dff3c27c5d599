"""The opportunity change feed as a Structured Streaming query.

Two continuous jobs read the feed as a stream (any micro-batch split, stops and restarts
allowed) and keep their results in Parquet tables that each micro-batch upserts:

* current state: for every opportunity, the winning change (latest ``modified_at``, ties
  to the larger ``update_id``); a winning delete removes the opportunity;
* daily change counts: changes and deletes per modification day and stage.

Every micro-batch writes the keys it changed into its own ``batch_id`` partition, replacing
that partition when a batch is replayed, so a replay after a failure neither loses nor
double-applies a change. Readers take, per key, the most recent batch's value. The state job
is an aggregation in update mode whose state has one entry per opportunity; every
``FOLD_EVERY``-th of its batches writes the whole table anew, so readers never go further back.
The counts keep no state in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmlake.operators.changes import live_rows

STATE_VALUES = ["op", "stage_name", "amount", "probability", "close_date", "owner_id"]
#: After how many micro-batches the state table is written whole.
FOLD_EVERY = 20
STATE_COLUMNS = ["opportunity_id", "stage_name", "amount", "probability", "close_date", "owner_id", "modified_at", "update_id"]


def read_feed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of Parquet files, in arrival order of the files."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _batch_writer(table_path: str, *parts: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", *parts)
            .parquet(table_path)
        )

    return write


def _latest_winners(rows: DataFrame) -> DataFrame:
    """Per opportunity, what the most recent batch wrote."""
    values = [c for c in rows.columns if c not in ("opportunity_id", "batch_id")]
    latest = rows.groupBy("opportunity_id").agg(F.max(F.struct("batch_id", *values)).alias("r"))
    return latest.select("opportunity_id", *[f"r.{c}" for c in values])


def opportunity_state_stream(updates: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the current-state job; each micro-batch upserts the opportunities it touched."""
    best = F.max(F.struct("modified_at", "update_id", *STATE_VALUES)).alias("w")
    winners = updates.groupBy("opportunity_id").agg(best).select(
        "opportunity_id", *[F.col(f"w.{c}").alias(c) for c in ("modified_at", "update_id", *STATE_VALUES)]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FOLD_EVERY == 0:
            earlier = batch.sparkSession.read.parquet(table_path).where(F.col("batch_id").between(batch_id - FOLD_EVERY, batch_id - 1))
            batch = _latest_winners(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id))))
        _batch_writer(table_path)(batch, batch_id)

    writer = winners.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_opportunity_state(spark: SparkSession, table_path: str) -> DataFrame:
    """Live opportunities: the winners since the table was last written whole, deletes removed."""
    rows = spark.read.parquet(table_path)
    last = rows.agg(F.max("batch_id")).first()[0]
    state = _latest_winners(rows.where(F.col("batch_id") >= last - last % FOLD_EVERY))
    return live_rows(state).select(*STATE_COLUMNS)


def daily_change_counts_stream(updates: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the daily-count job: distinct changes and deletes per UTC day and stage.

    Each micro-batch stores its changes by day, then counts the days it touched anew from
    all that is stored of them. A change counts once however often and however late it is
    delivered, nothing is kept in memory between batches, and a replayed batch replaces
    what it wrote before.
    """
    # The UTC calendar day of the instant, independent of the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("modified_at") / 86_400_000_000).cast("int"))
    changes = updates.select("update_id", day.alias("day"), "stage_name", (F.lower("op") == "delete").alias("deleted"))

    def count_days(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(f"{table_path}/changes", "day")(batch.dropDuplicates(["update_id"]), batch_id)
        seen = batch.sparkSession.read.parquet(f"{table_path}/changes")
        touched = seen.where(F.col("batch_id") == batch_id).select("day").distinct()
        once = seen.join(touched, "day", "left_semi").dropDuplicates(["day", "update_id"])
        counts = once.groupBy("day", "stage_name").agg(F.count("*").alias("changes"), F.count_if("deleted").alias("deletes"))
        _batch_writer(f"{table_path}/counts")(counts, batch_id)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_days)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_change_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Per day, the counts of the most recent batch that touched it."""
    rows = spark.read.parquet(f"{table_path}/counts")
    latest = rows.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["day", "batch_id"]).select("day", "stage_name", "changes", "deletes")
