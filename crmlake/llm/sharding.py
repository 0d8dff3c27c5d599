"""Training shards that all carry the corpus mixture.

Rows are shuffled by a seeded hash and ranked within their source. A row's rank divided by
the size of its source is its fractional rank; sorting the whole corpus by it interleaves
the sources in proportion, so every consecutive cut holds the same mixture.

Neither a large source nor the corpus is ever sorted in one task: both orders are cut into
equal slices (of the hash, and of the fractional rank), sorted slice by slice, and joined
to the number of rows in earlier slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm.storage import table
from crmlake.session import stored

#: Slices per sorted order; a slice of 30 billion rows then has about 7 million.
SLICES = 4096


def interleave_shards(
    rows: DataFrame, n_shards: int, key: str = "doc_id", source: str = "source", seed: int = 17
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in the shard).

    Shard sizes differ by one row at most, and each source has its corpus share in every
    shard, to within a row. The result depends on the rows and the seed only, not on their
    order or partitions. A null source is a source of its own; null keys and repeated rows
    each keep their own slot; an empty table stays empty. Input columns named ``shard`` or
    ``slot`` are replaced; all others are carried along.
    """
    carried = [c for c in rows.columns if c not in ("shard", "slot")]
    width = F.lit(2**64 // SLICES)
    mixed = rows.select(
        F.struct(*carried).alias("row"),
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("order"),
        F.xxhash64(*carried).alias("tie"),
    ).withColumn("slice", F.floor(F.col("order") / width).cast("int"))

    sizes = (
        rows.select(F.col(source).alias("source"), F.xxhash64(F.lit(seed), F.col(key)).alias("order"))
        .groupBy("source", F.floor(F.col("order") / width).cast("int").alias("slice"))
        .count()
    )
    of_source = Window.partitionBy("source")
    sizes = sizes.select(
        F.col("source").alias("s_source"),
        F.col("slice").alias("s_slice"),
        F.coalesce(F.sum("count").over(of_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("count").over(of_source).alias("total"),
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("order", "tie")
    ranked = mixed.withColumn("rank", F.row_number().over(in_slice)).join(
        sizes, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("slice") == F.col("s_slice"))
    )
    share = (F.col("before") + F.col("rank") - F.lit(0.5)) / F.col("total")
    ranked = stored(
        ranked.select("row", "order", "tie", share.alias("share"), F.floor(share * SLICES).cast("int").alias("slice")),
        "shard-ranks",
    )

    everything = Window.orderBy("slice")
    starts = ranked.groupBy("slice").count()
    starts = starts.select(
        "slice",
        F.coalesce(F.sum("count").over(everything.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("count").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    place = Window.partitionBy("slice").orderBy("share", "order", "tie")
    placed = (
        ranked.withColumn("n", F.row_number().over(place))
        .join(F.broadcast(starts), "slice")  # SLICES rows at most
        .withColumn("place", F.col("before") + F.col("n") - 1)
        .withColumn("shard", F.expr(f"cast(place * {int(n_shards)} div total as int)"))
    )
    first = f"((shard * total + {int(n_shards) - 1}) div {int(n_shards)})"
    return placed.select("row.*", "shard", F.expr(f"place - {first}").alias("slot"))


def write_shards(rows: DataFrame, path: str, n_shards: int, **options: object) -> None:
    """Write the texts shard by shard, each folder ``shard=N`` in slot order."""
    placed = interleave_shards(rows, n_shards, **options)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in 40 shards, with size and checksum of each text.

    Only ids, sources and the two digests travel; the texts stay where they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = interleave_shards(rows, n_shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
