"""Jobs over the opportunity change feed: de-duplication, keyed merge, lateness, stage
history and delivery-lag percentiles.

The feed repeats some deliveries verbatim (same ``update_id``); every job counts a change
once. Ordered per-opportunity scans are split by time bucket (one hour by default) with a
small per-bucket carry table, and the keyed merge and rollups use grouped aggregation with
map-side combining, so the hot opportunity of the enterprise account (about a tenth of all
changes) never lands in a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlake.functions.parse import iso_wall_timestamp, strict_date, to_float
from crmlake.operators.changes import live_rows, merge_changes
from crmlake.plans import common
from crmlake.session import scratch_path
from crmlake.sources.lake import lake_overwrite, lake_scan, published, read_export

#: Width of the time buckets that ordered scans of one opportunity are split into. Results
#: are the same for every width; an hour keeps the busiest opportunity's buckets small.
BUCKET_SECONDS = 3600
STATE_COLUMNS = ["opportunity_id", "stage_name", "amount", "probability", "close_date", "owner_id", "modified_at", "update_id"]


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, common.UPDATES)


def dedupe_update_deliveries(updates: DataFrame) -> DataFrame:
    """Each change once (repeated deliveries are identical rows with the same update_id)."""
    return updates.dropDuplicates(["update_id"])


def dedupe_update_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_update_deliveries(feed(spark, folder))


DEDUPE_UPDATE_DELIVERIES_SQL = "SELECT DISTINCT * FROM opportunity_updates"


def _state_input(updates: DataFrame) -> DataFrame:
    return updates.select("opportunity_id", "op", *[c for c in STATE_COLUMNS if c not in ("opportunity_id",)])


def upsert_opportunity_updates(updates: DataFrame, state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge changes into the keyed state; returns ``(state with tombstones, live rows)``."""
    merged = merge_changes(state, _state_input(updates))
    return merged, live_rows(merged).select(*STATE_COLUMNS)


def upsert_opportunity_updates_job(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Merge the feed into the keyed table at ``state_path`` (a new one if not given); its live rows."""
    path = state_path or scratch_path(spark, "opportunity-state")
    return live_rows(merge_into_table(spark, path, feed(spark, folder))).select(*STATE_COLUMNS)


def merge_into_table(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge changes into the table at ``path`` and return its new state, deletes included.

    Each merge publishes a whole new version in a folder beside the earlier ones. A version counts
    once it is complete, so neither a reader nor the next merge takes what a failed merge left.
    Merges of one table run one after another.
    """
    done = {int(found.rsplit("=", 1)[1].split("-")[0]): found for found in published(spark, f"{path}/version=*")}
    latest = max(done, default=0)
    state = spark.read.parquet(done[latest]) if done else None
    merged, _ = upsert_opportunity_updates(updates, state)
    version = f"{path}/version={latest + 1}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(version)
    return spark.read.parquet(version)


UPSERT_OPPORTUNITY_UPDATES_SQL = """
SELECT opportunity_id, stage_name, amount, probability, close_date, owner_id, modified_at, update_id
FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY modified_at DESC, update_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM opportunity_updates))
WHERE rn = 1 AND lower(op) <> 'delete'
"""


def opportunity_snapshot_merge(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """The opportunity snapshot refreshed with the feed's winning changes.

    For each Id in either input: the winning change's values when it is newer than the
    snapshot's modification time (or that is unknown, or the Id is only in the feed),
    else the snapshot's; Ids whose newer winning change is a delete are dropped.
    """
    snap = snapshot.select(
        F.col("Id").alias("opportunity_id"),
        F.lit(True).alias("s_present"),
        F.col("StageName").alias("s_stage"),
        to_float("Amount", "double").alias("s_amount"),
        to_float("Probability", "double").alias("s_probability"),
        strict_date("CloseDate").alias("s_close_date"),
        F.col("OwnerId").alias("s_owner"),
        iso_wall_timestamp("LastModifiedDate").alias("s_modified"),
    ).dropDuplicates(["opportunity_id"])
    win = state.select(
        "opportunity_id",
        F.lower("op").alias("f_op"),
        F.col("stage_name").alias("f_stage"),
        F.col("amount").alias("f_amount"),
        F.col("probability").alias("f_probability"),
        F.col("close_date").alias("f_close_date"),
        F.col("owner_id").alias("f_owner"),
        F.col("modified_at").alias("f_modified"),
    )
    both = snap.join(win, "opportunity_id", "full_outer")
    has_snap = F.coalesce(F.col("s_present"), F.lit(False))
    feed_newer = F.col("f_op").isNotNull() & (~has_snap | F.col("s_modified").isNull() | (F.col("f_modified") > F.col("s_modified")))
    use_feed = feed_newer & (F.col("f_op") != "delete")
    dropped = feed_newer & (F.col("f_op") == "delete")
    kept = both.where(~dropped & (has_snap | use_feed))

    def pick(f: str, s: str):
        return F.when(use_feed, F.col(f)).otherwise(F.col(s))

    return kept.select(
        "opportunity_id",
        pick("f_stage", "s_stage").alias("stage_name"),
        pick("f_amount", "s_amount").alias("amount"),
        pick("f_probability", "s_probability").alias("probability"),
        pick("f_close_date", "s_close_date").alias("close_date"),
        pick("f_owner", "s_owner").alias("owner_id"),
        pick("f_modified", "s_modified").alias("modified"),
        F.when(use_feed, F.lit("feed")).otherwise(F.lit("snapshot")).alias("origin"),
    )



def opportunity_snapshot_merge_job(spark: SparkSession, folder: str, lake_path: str | None = None) -> DataFrame:
    """Writes the refreshed snapshot as a new lake version and returns it."""
    state, _ = upsert_opportunity_updates(feed(spark, folder))
    merged = opportunity_snapshot_merge(common.opportunities(spark, folder), state)
    path = lake_path or scratch_path(spark, "opportunity-snapshot-merged")
    lake_overwrite(merged, path)
    return lake_scan(spark, path)


def _bucketed_once(changes: DataFrame, bucket_seconds: int) -> DataFrame:
    """Changes tagged with their time bucket, partitioned by (opportunity, bucket), each
    change once.

    Repeated deliveries are identical rows, so they share the opportunity and bucket and
    are removed inside that partitioning; the windows and per-bucket aggregates that
    follow reuse it instead of shuffling again.
    """
    tagged = changes.withColumn("bucket", F.floor(F.unix_micros("modified_at") / (bucket_seconds * 1_000_000)))
    return tagged.repartition("opportunity_id", "bucket").dropDuplicates(["opportunity_id", "bucket", "update_id"])


def late_update_report(updates: DataFrame, max_lag_seconds: int = 3600, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Changes delivered more than ``max_lag_seconds`` after they happened, or after a newer
    change of the same opportunity had already arrived (``out_of_order``).

    ``out_of_order`` compares each change with the earliest delivery among the
    opportunity's strictly newer changes. The ordered scan is split by time bucket so one
    very busy opportunity is spread over many tasks: within a bucket a range window
    (strictly newer times only) gives the running minimum; across buckets the minimum of
    every later bucket comes from a small per-bucket table.
    """
    micros = F.unix_micros("modified_at")
    keyed = _bucketed_once(updates.select("update_id", "opportunity_id", "modified_at", "received_at"), bucket_seconds)
    within = Window.partitionBy("opportunity_id", "bucket").orderBy((-micros).alias("k")).rangeBetween(Window.unboundedPreceding, -1)
    later_buckets = Window.partitionBy("opportunity_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = keyed.groupBy("opportunity_id", "bucket").agg(F.min("received_at").alias("bucket_min"))
    per_bucket = per_bucket.select("opportunity_id", "bucket", F.min("bucket_min").over(later_buckets).alias("later_min"))
    scanned = keyed.withColumn("within_min", F.min("received_at").over(within)).join(per_bucket, ["opportunity_id", "bucket"])
    earliest_newer = F.least(F.col("within_min"), F.col("later_min"))
    lag = F.floor((F.unix_micros("received_at") - micros) / 1_000_000).cast("bigint")
    flagged = scanned.select(
        "update_id",
        "opportunity_id",
        "modified_at",
        "received_at",
        lag.alias("lag_seconds"),
        F.coalesce(earliest_newer < F.col("received_at"), F.lit(False)).alias("out_of_order"),
    )
    return flagged.where((F.col("lag_seconds") > max_lag_seconds) | F.col("out_of_order"))


def late_update_report_job(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Writes the late changes to their own quarantine table and returns them."""
    path = quarantine_path or scratch_path(spark, "quarantine-late-updates")
    lake_overwrite(late_update_report(feed(spark, folder)), path)
    return lake_scan(spark, path)


LATE_UPDATE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT update_id, opportunity_id, modified_at, received_at FROM opportunity_updates),
f AS (
  SELECT c.*, CAST(floor((epoch_us(received_at) - epoch_us(modified_at)) / 1000000.0) AS BIGINT) AS lag_seconds,
         EXISTS (SELECT 1 FROM c d WHERE d.opportunity_id = c.opportunity_id AND d.modified_at > c.modified_at
                 AND d.received_at < c.received_at) AS out_of_order
  FROM c)
SELECT update_id, opportunity_id, modified_at, received_at, lag_seconds, out_of_order FROM f
WHERE lag_seconds > 3600 OR out_of_order
"""


def opportunity_stage_history(updates: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each opportunity's ordered stage changes with the previous stage and time in it.

    A change is kept when its stage differs from the previous change's (the previous kept
    change always carries that same stage). The ordered scan runs per opportunity and
    time bucket, so a very busy opportunity is spread over many tasks; what crosses a
    bucket boundary (the last stage, the count of kept changes, the last kept time) comes
    from a small per-bucket table scanned per opportunity.
    """
    ups = updates.where((F.lower("op") == "upsert") & F.col("stage_name").isNotNull())
    rows = _bucketed_once(ups.select("opportunity_id", "update_id", "stage_name", "modified_at"), bucket_seconds)
    in_bucket = Window.partitionBy("opportunity_id", "bucket").orderBy("modified_at", "update_id")
    by_bucket = Window.partitionBy("opportunity_id").orderBy("bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)

    last_stage = rows.groupBy("opportunity_id", "bucket").agg(F.max(F.struct("modified_at", "update_id", "stage_name")).alias("last"))
    last_stage = last_stage.select("opportunity_id", "bucket", F.lag("last.stage_name").over(by_bucket).alias("carry_stage"))
    marked = rows.withColumn("prev_in", F.lag("stage_name").over(in_bucket)).join(last_stage, ["opportunity_id", "bucket"])
    marked = marked.withColumn("prev", F.when(F.col("prev_in").isNull(), F.col("carry_stage")).otherwise(F.col("prev_in")))
    kept = marked.where(F.col("prev").isNull() | (F.col("prev") != F.col("stage_name")))

    per_bucket = kept.groupBy("opportunity_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("modified_at", "update_id")).alias("last")
    )
    per_bucket = per_bucket.select(
        "opportunity_id",
        "bucket",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.lag("last.modified_at").over(by_bucket).alias("carry_time"),
    )
    numbered = kept.join(per_bucket, ["opportunity_id", "bucket"]).select(
        "*",
        (F.row_number().over(in_bucket) + F.col("offset")).cast("int").alias("seq"),
        F.coalesce(F.lag("modified_at").over(in_bucket), F.col("carry_time")).alias("prev_time"),
    )
    seconds = F.floor((F.unix_micros("modified_at") - F.unix_micros("prev_time")) / 1_000_000).cast("bigint")
    return numbered.select(
        "opportunity_id", "seq", "stage_name", F.col("prev").alias("prev_stage"), "modified_at", seconds.alias("seconds_in_prev")
    )


def opportunity_stage_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return opportunity_stage_history(feed(spark, folder))


STAGE_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM opportunity_updates WHERE lower(op) = 'upsert' AND stage_name IS NOT NULL),
m AS (SELECT *, lag(stage_name) OVER (PARTITION BY opportunity_id ORDER BY modified_at, update_id) AS prev FROM u),
k AS (SELECT * FROM m WHERE prev IS NULL OR prev <> stage_name)
SELECT opportunity_id,
       CAST(row_number() OVER (PARTITION BY opportunity_id ORDER BY modified_at, update_id) AS INTEGER) AS seq,
       stage_name, prev AS prev_stage, modified_at,
       CAST(floor((epoch_us(modified_at) - epoch_us(lag(modified_at) OVER (PARTITION BY opportunity_id ORDER BY modified_at, update_id))) / 1000000.0) AS BIGINT) AS seconds_in_prev
FROM k
"""


def stage_transition_counts(history: DataFrame) -> DataFrame:
    """How often each stage-to-stage move happens, and in how many opportunities."""
    moves = history.where(F.col("seq") > 1)
    return moves.groupBy(F.col("prev_stage").alias("from_stage"), F.col("stage_name").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("opportunity_id").alias("opportunities")
    )


def stage_transition_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return stage_transition_counts(opportunity_stage_history(feed(spark, folder)))


STAGE_TRANSITION_COUNTS_SQL = f"""
SELECT prev_stage AS from_stage, stage_name AS to_stage, COUNT(*) AS transitions, COUNT(DISTINCT opportunity_id) AS opportunities
FROM ({STAGE_HISTORY_SQL}) h WHERE seq > 1 GROUP BY 1, 2
"""


def update_lag_percentiles(updates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delivery lag (seconds, with fractions) per source system: median, 90th and 99th
    percentile (rank error 1/accuracy) and the exact maximum."""
    changes = dedupe_update_deliveries(updates)
    lag = ((F.unix_micros("received_at") - F.unix_micros("modified_at")) / 1_000_000.0).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    agg = changes.select("source_system", lag).groupBy("source_system").agg(
        F.count(F.lit(1)).alias("changes"), q.alias("q"), F.max("lag").alias("max_lag")
    )
    return agg.select("source_system", "changes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_lag")


def update_lag_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return update_lag_percentiles(feed(spark, folder))


def _opp_lake_sql() -> str:
    from crmlake.plans.opportunities import OPP_LAKE_SQL

    return OPP_LAKE_SQL


def _snapshot_merge_sql() -> str:
    from crmlake.plans import sqltext as S

    return f"""
WITH s AS (SELECT DISTINCT ON (Id) Id AS s_id, StageName AS s_stage, {S.to_float('Amount', 'DOUBLE')} AS s_amount,
                  {S.to_float('Probability', 'DOUBLE')} AS s_probability, {S.strict_date('CloseDate')} AS s_close_date,
                  OwnerId AS s_owner, {S.iso_wall_timestamp('LastModifiedDate')} AS s_modified, TRUE AS has_s
           FROM ({_opp_lake_sql()}) o),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY modified_at DESC, update_id DESC) AS rn
                     FROM (SELECT DISTINCT * FROM opportunity_updates)) WHERE rn = 1),
j AS (SELECT s.*, w.*, coalesce(s.has_s, FALSE) AS snap,
             w.opportunity_id IS NOT NULL AND (s.has_s IS NULL OR s.s_modified IS NULL OR w.modified_at > s.s_modified) AS feed_newer
      FROM s FULL OUTER JOIN w ON s.s_id = w.opportunity_id),
k AS (SELECT *, feed_newer AND lower(op) <> 'delete' AS use_feed FROM j WHERE NOT (feed_newer AND lower(op) = 'delete'))
SELECT CASE WHEN snap THEN s_id ELSE opportunity_id END AS opportunity_id,
       CASE WHEN use_feed THEN stage_name ELSE s_stage END AS stage_name,
       CASE WHEN use_feed THEN amount ELSE s_amount END AS amount,
       CASE WHEN use_feed THEN probability ELSE s_probability END AS probability,
       CASE WHEN use_feed THEN close_date ELSE s_close_date END AS close_date,
       CASE WHEN use_feed THEN owner_id ELSE s_owner END AS owner_id,
       CASE WHEN use_feed THEN modified_at ELSE s_modified END AS modified,
       CASE WHEN use_feed THEN 'feed' ELSE 'snapshot' END AS origin
FROM k WHERE snap OR use_feed
"""


OPPORTUNITY_SNAPSHOT_MERGE_SQL = _snapshot_merge_sql()
