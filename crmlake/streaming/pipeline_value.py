"""Open deals and their value per stage, kept up to date while the change feed arrives.

A table remembers the winning change of each opportunity (latest ``modified_at``, ties to the larger
``update_id``). When another change wins, the old one is taken out of its stage's totals and the new
one is added, so no total is ever counted again from the start. Repeated deliveries and late changes
that are older than the winning one correct nothing.

Every micro-batch writes the winners that it changed, and the totals of all stages, made from those of
the batch before, in folders of its own. A batch that is replayed after a failure replaces what it had
written. Every ``FOLD_EVERY``-th batch writes all winners, so none looks further back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmlake.sources.lake import published
from crmlake.streaming.feed_state import FOLD_EVERY

CLOSED_STAGES = ("Closed Won", "Closed Lost")
TOTALS = "stage_name string, deals long, valued long, amount double"


def _correct_winners(batch: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Store the winners that a batch changes, each with the change that won before."""
    spark, last = batch.sparkSession, max(batch_id - 1, 0)
    folders = published(spark, f"{table_path}/winners/batch-*")
    folders = [path for path in folders if last - last % FOLD_EVERY <= int(path.rsplit("-", 1)[1]) < batch_id]
    changes = batch.select("opportunity_id", "change", F.lit(None).cast(batch.schema["change"].dataType).alias("before"))
    if folders:
        changes = changes.union(spark.read.schema(changes.schema).parquet(*folders).select("opportunity_id", "change", F.col("change").alias("before")))
    winners = changes.groupBy("opportunity_id").agg(F.max("change").alias("change"), F.max("before").alias("before"))
    if batch_id % FOLD_EVERY:
        winners = winners.where("not change <=> before")
    path = f"{table_path}/winners/batch-{batch_id:012d}"
    winners.write.mode("overwrite").parquet(path)
    return spark.read.schema(winners.schema).parquet(path).where("not change <=> before")


def _latest_totals(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The totals published last, or last before a batch."""
    done = [path for path in published(spark, f"{table_path}/batch-*") if before is None or int(path.rsplit("-", 1)[1]) < before]
    return spark.read.schema(TOTALS).parquet(done[-1]) if done else spark.createDataFrame([], TOTALS)


def pipeline_value_stream(updates: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the job. An amount that is null or not finite adds nothing to its stage's value."""
    finite = ~F.isnan("amount") & (F.abs("amount") < float("inf"))
    # A deal whose stage is not known is open; a deleted one is not.
    is_open = (F.lower("op") != "delete") & F.coalesce(~F.col("stage_name").isin(*CLOSED_STAGES), F.lit(True))
    change = F.struct("modified_at", "update_id", is_open.alias("open"), "stage_name", F.when(finite, F.col("amount")).alias("amount"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        corrected = _correct_winners(batch, table_path, batch_id)
        totals = _latest_totals(batch.sparkSession, table_path, before=batch_id)
        for winner, sign in (("before", -1), ("change", 1)):
            valued = F.when(F.col("amount").isNotNull(), sign).otherwise(0)
            amount = sign * F.coalesce("amount", F.lit(0.0))
            totals = totals.union(corrected.select(f"{winner}.*").where("open").select("stage_name", F.lit(sign), valued, amount))
        totals = totals.groupBy("stage_name").agg(*[F.sum(c).alias(c) for c in ("deals", "valued", "amount")]).where("deals > 0")
        totals.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/batch-{batch_id:012d}")

    writer = updates.select("opportunity_id", change.alias("change")).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_pipeline_value(spark: SparkSession, table_path: str) -> DataFrame:
    """Open deals and their value per stage after the latest micro-batch."""
    # Taking amounts out again leaves rounding errors, which would show where none is left.
    amount = F.when(F.col("valued") > 0, F.col("amount")).otherwise(0.0)
    return _latest_totals(spark, table_path).select("stage_name", "deals", amount.alias("amount"))
