"""Jobs over the past of opportunities: every version with its validity period, the deals
open at each month end, and open deals that nobody works on.

Instants are UTC; months and days follow the session clock, which ``build_session`` sets to UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlake.operators.joins import attr_name, lookup_join
from crmlake.plans import common, feed
from crmlake.session import scratch_path
from crmlake.sources.lake import lake_overwrite, lake_scan, read_export

#: The values whose change opens a new version.
TRACKED = ["stage_name", "amount", "probability", "close_date", "owner_id"]
CLOSED_STAGES = ("Closed Won", "Closed Lost")


def is_open() -> Column:
    """True unless the stage is a closed one; an unknown stage counts as open."""
    return F.coalesce(~F.col("stage_name").isin(*CLOSED_STAGES), F.lit(True))


def opportunity_dimension_history(updates: DataFrame, bucket_seconds: int = feed.BUCKET_SECONDS) -> DataFrame:
    """One row per version of an opportunity, valid from ``valid_from`` until before ``valid_to``.

    Of changes at the same instant the one with the largest ``update_id`` counts. A version
    ends when a tracked value changes or the opportunity is deleted. The ordered scans run
    per opportunity and time bucket; the state before a bucket and the first change after it
    come from small tables with one row per bucket, so a very busy opportunity is spread
    over many tasks.
    """
    gone = F.lower("op") == "delete"
    state = F.struct(gone.alias("gone"), *[F.when(~gone, F.col(c)).alias(c) for c in TRACKED])
    bucket = F.floor(F.unix_micros("modified_at") / (bucket_seconds * 1_000_000))
    rows = updates.select("opportunity_id", bucket.alias("bucket"), "modified_at", "update_id", state.alias("state"))
    rows = rows.repartition("opportunity_id", "bucket").groupBy("opportunity_id", "bucket", "modified_at")
    rows = rows.agg(F.max_by("state", "update_id").alias("state"))

    inside = Window.partitionBy("opportunity_id", "bucket").orderBy("modified_at")
    buckets = Window.partitionBy("opportunity_id").orderBy("bucket")
    last = rows.groupBy("opportunity_id", "bucket").agg(F.max_by("state", "modified_at").alias("last"))
    last = last.select("opportunity_id", "bucket", F.lag("last").over(buckets).alias("carried"))
    before = F.coalesce(F.lag("state").over(inside), F.col("carried"))
    turns = rows.join(last, ["opportunity_id", "bucket"]).withColumn("before", before)
    turns = turns.where(~F.col("state").eqNullSafe(F.col("before")))

    first = turns.groupBy("opportunity_id", "bucket").agg(F.min("modified_at").alias("first"))
    first = first.select("opportunity_id", "bucket", F.lead("first").over(buckets).alias("later"))
    until = F.coalesce(F.lead("modified_at").over(inside), F.col("later"))
    versions = turns.join(first, ["opportunity_id", "bucket"]).withColumn("valid_to", until).where(~F.col("state.gone"))
    return versions.select(
        "opportunity_id",
        F.col("modified_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"state.{c}") for c in TRACKED],
    )


def opportunity_dimension_history_job(spark: SparkSession, folder: str, lake_path: str | None = None) -> DataFrame:
    """Writes the versions as a lake table and returns it."""
    path = lake_path or scratch_path(spark, "opportunity-versions")
    lake_overwrite(opportunity_dimension_history(feed.feed(spark, folder)), path)
    return lake_scan(spark, path)


OPPORTUNITY_DIMENSION_HISTORY_SQL = """
WITH c AS (SELECT opportunity_id, modified_at, lower(op) = 'delete' AS gone, stage_name, amount, probability, close_date, owner_id
           FROM opportunity_updates
           QUALIFY row_number() OVER (PARTITION BY opportunity_id, modified_at ORDER BY update_id DESC) = 1),
s AS (SELECT *, CASE WHEN gone THEN 'gone' ELSE to_json([stage_name, amount::VARCHAR, probability::VARCHAR, close_date::VARCHAR, owner_id])::VARCHAR END AS state
      FROM c),
t AS (SELECT * FROM s
      QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY opportunity_id ORDER BY modified_at)),
v AS (SELECT *, lead(modified_at) OVER (PARTITION BY opportunity_id ORDER BY modified_at) AS valid_to FROM t)
SELECT opportunity_id, modified_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       stage_name, amount, probability, close_date, owner_id
FROM v WHERE NOT gone
"""


def activities_by_stage(activities: DataFrame, versions: DataFrame, bucket_seconds: int = 24 * feed.BUCKET_SECONDS) -> DataFrame:
    """Every activity with the stage that its deal was in when it started.

    ``version_from`` tells since when the valid version of the deal holds. Both are null if no
    version was valid: before the first one, after a delete, or for an unknown deal.

    Activities and versions are put in one order of time, and each activity takes the last
    version before it. That happens per opportunity and time bucket; the version that a bucket
    begins with comes from a small table, so a very busy opportunity is spread over many tasks.
    """
    own = ["activity_id", "activity_type", "minutes"]
    version = F.struct("valid_from", "valid_to", "stage_name")
    nothing = [F.lit(None).cast(activities.schema[c].dataType).alias(c) for c in own]
    begun = versions.select("opportunity_id", F.col("valid_from").alias("started_at"), version.alias("version"), *nothing)
    worked = activities.select("opportunity_id", "started_at", F.lit(None).cast(begun.schema["version"].dataType).alias("version"), *own)
    bucket = F.floor(F.unix_micros("started_at") / (bucket_seconds * 1_000_000))
    rows = begun.union(worked).withColumn("bucket", bucket)

    buckets = Window.partitionBy("opportunity_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("opportunity_id", "bucket").agg(F.max("version").alias("last"))
    last = last.select("opportunity_id", "bucket", F.last("last", ignorenulls=True).over(buckets).alias("carried"))
    # A version counts from its first instant on, so it comes before activities of that instant.
    inside = Window.partitionBy("opportunity_id", "bucket").orderBy("started_at", F.col("version").isNull())
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("latest", F.last("version", ignorenulls=True).over(inside)).where("version is null")
    rows = rows.join(last, ["opportunity_id", "bucket"]).withColumn("latest", F.coalesce("latest", "carried"))
    valid = F.col("latest.valid_to").isNull() | (F.col("started_at") < F.col("latest.valid_to"))
    return rows.select(
        "activity_id", "opportunity_id", "activity_type", "started_at", "minutes",
        F.when(valid, F.col("latest.stage_name")).alias("stage_name"),
        F.when(valid, F.col("latest.valid_from")).alias("version_from"),
    )


def activities_by_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    versions = opportunity_dimension_history_job(spark, folder)
    return activities_by_stage(read_export(spark, folder, common.ACTIVITIES), versions)


ACTIVITIES_BY_STAGE_SQL = f"""
SELECT a.activity_id, a.opportunity_id, a.activity_type, a.started_at, a.minutes, v.stage_name, v.valid_from AS version_from
FROM deal_activities a LEFT JOIN ({OPPORTUNITY_DIMENSION_HISTORY_SQL}) v
  ON v.opportunity_id = a.opportunity_id AND v.valid_from <= a.started_at AND (v.valid_to IS NULL OR a.started_at < v.valid_to)
"""


def open_deals_by_month_end(versions: DataFrame) -> DataFrame:
    """Open deals and their value per stage at each month end that the versions reach.

    Versions are first summed by the months in which they begin and end, so only that small
    table is spread over the months between.
    """
    ends = versions.agg(F.max(F.trunc("valid_from", "month"))).first()[0]
    month = F.trunc("valid_from", "month")
    until = F.coalesce(F.add_months(F.trunc("valid_to", "month"), -1), F.lit(ends).cast("date"))
    held = versions.where(is_open()).select("stage_name", "amount", month.alias("since"), F.least(until, F.lit(ends).cast("date")).alias("until"))
    held = held.where("since <= until").groupBy("stage_name", "since", "until")
    held = held.agg(F.count("*").alias("deals"), F.sum("amount").alias("amount"))
    months = held.select("stage_name", "deals", "amount", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month"))
    return months.groupBy(F.last_day("month").alias("month_end"), "stage_name").agg(F.sum("deals").alias("deals"), F.sum("amount").alias("amount"))


def open_deals_by_month_end_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_deals_by_month_end(opportunity_dimension_history_job(spark, folder))


OPEN_DEALS_BY_MONTH_END_SQL = f"""
WITH v AS ({OPPORTUNITY_DIMENSION_HISTORY_SQL}),
m AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)::TIMESTAMP), date_trunc('month', max(valid_from)::TIMESTAMP), INTERVAL 1 MONTH)) AS month FROM v)
SELECT last_day(month) AS month_end, stage_name, COUNT(*) AS deals, SUM(amount) AS amount
FROM m JOIN v ON valid_from::TIMESTAMP < month + INTERVAL 1 MONTH
    AND (valid_to IS NULL OR valid_to::TIMESTAMP >= month + INTERVAL 1 MONTH)
WHERE stage_name IS NULL OR stage_name NOT IN ('Closed Won', 'Closed Lost')
GROUP BY 1, 2
"""


def pipeline_bridge_by_month(versions: DataFrame) -> DataFrame:
    """How the value of open deals moved from one month end to the next, a row for each month.

    ``opening + added + changed - won - lost - removed`` is ``closing``. ``versions`` are those of
    ``opportunity_dimension_history``. Amounts that are null or not finite count as 0, and what
    comes and goes within a month does not show. A version takes part in two months only, the first
    whose end it holds at and the first whose end it does not, however long it lasts between them.
    """
    first, last = versions.agg(F.min(F.trunc("valid_from", "month")), F.max(F.trunc("valid_from", "month"))).first()
    if first is None:
        first, last = _dt.date(1970, 2, 1), _dt.date(1970, 1, 1)
    value = F.when(~F.isnan("amount") & (F.abs("amount") < float("inf")), F.col("amount")).otherwise(0.0)
    since, gone = F.trunc("valid_from", "month"), F.trunc("valid_to", "month")
    held = versions.select("opportunity_id", is_open().alias("open"), F.col("stage_name").alias("stage"), value.alias("value"), since.alias("since"), gone.alias("gone"))
    held = held.where("gone is null or since < gone")

    state = F.struct("open", "stage", "value")
    comes, goes = F.struct(F.col("since").alias("month"), state.alias("now")), F.struct(F.col("gone").alias("month"), F.lit(None).alias("now"))
    turns = held.select("opportunity_id", state.alias("state"), F.explode(F.array(comes, goes)).alias("turn")).where(F.col("turn.month") <= F.lit(last))
    before = F.max(F.when(F.col("turn.now").isNull(), F.col("state"))).alias("before")
    turns = turns.groupBy("opportunity_id", F.col("turn.month").alias("month")).agg(before, F.max("turn.now").alias("now"))

    was, now = F.coalesce("before.open", F.lit(False)), F.coalesce("now.open", F.lit(False))
    old, new = F.col("before.value"), F.col("now.value")

    def total(condition: Column, amount: Column, name: str) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0.0)).alias(name)

    moves = turns.groupBy("month").agg(
        total(~was & now, new, "added"),
        total(was & now, new - old, "changed"),
        total(was & (F.col("now.stage") == "Closed Won"), old, "won"),
        total(was & (F.col("now.stage") == "Closed Lost"), old, "lost"),
        total(was & F.col("now").isNull(), old, "removed"),
    )
    # Sums by first and last month are few, so only they are spread over the months between.
    until = F.coalesce(F.least(F.add_months("gone", -1), F.lit(last)), F.lit(last)).alias("until")
    spans = held.where("open").groupBy("since", until).agg(F.sum("value").alias("value"))
    closing = spans.select("value", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month")).groupBy("month").agg(F.sum("value").alias("closing"))
    months = versions.sparkSession.range((last.year - first.year) * 12 + last.month - first.month + 1)
    months = months.select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))
    rows = months.join(moves, "month", "left").join(closing, "month", "left").na.fill(0.0)
    opening = F.lag("closing", 1, 0.0).over(Window.orderBy("month")).alias("opening")
    return rows.select(F.last_day("month").alias("month_end"), opening, "added", "changed", "won", "lost", "removed", "closing")


def pipeline_bridge_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline_bridge_by_month(opportunity_dimension_history_job(spark, folder))


PIPELINE_BRIDGE_BY_MONTH_SQL = f"""
WITH v AS ({OPPORTUNITY_DIMENSION_HISTORY_SQL}),
m AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)::TIMESTAMP), date_trunc('month', max(valid_from)::TIMESTAMP), INTERVAL 1 MONTH)) AS month FROM v),
s AS (SELECT month, opportunity_id, coalesce(stage_name, '') AS stage, CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS value,
             coalesce(stage_name, '') NOT IN ('Closed Won', 'Closed Lost') AS open
      FROM m JOIN v ON valid_from::TIMESTAMP < month + INTERVAL 1 MONTH
          AND (valid_to IS NULL OR valid_to::TIMESTAMP >= month + INTERVAL 1 MONTH)),
p AS (SELECT month + INTERVAL 1 MONTH AS month, opportunity_id, stage, value, open FROM s),
b AS (SELECT month, p.value AS old, s.value AS new, coalesce(p.open, false) AS was, coalesce(s.open, false) AS now, s.stage
      FROM s FULL JOIN p USING (month, opportunity_id))
SELECT last_day(month) AS month_end, coalesce(SUM(old) FILTER (WHERE was), 0) AS opening,
       coalesce(SUM(new) FILTER (WHERE now AND NOT was), 0) AS added, coalesce(SUM(new - old) FILTER (WHERE now AND was), 0) AS changed,
       coalesce(SUM(old) FILTER (WHERE was AND stage = 'Closed Won'), 0) AS won,
       coalesce(SUM(old) FILTER (WHERE was AND stage = 'Closed Lost'), 0) AS lost,
       coalesce(SUM(old) FILTER (WHERE was AND stage IS NULL), 0) AS removed, coalesce(SUM(new) FILTER (WHERE now), 0) AS closing
FROM m LEFT JOIN b USING (month) GROUP BY month
"""


def idle_open_deals(deals: DataFrame, activities: DataFrame, users: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Open deals without an activity in the ``days`` days before the start of ``as_of``.

    ``deals`` are the rows of ``opportunity_snapshot_merge``. Activities that start later
    don't count, and deals without any are listed with a null ``last_activity``.
    """
    now = F.lit(f"{as_of} 00:00:00 UTC").cast("timestamp")
    latest = activities.where(F.col("started_at") < now).groupBy("opportunity_id").agg(F.max("started_at").alias("last_activity"))
    passed = F.floor((F.unix_micros(now) - F.unix_micros("last_activity")) / 86_400_000_000).cast("int")
    idle = deals.where(is_open()).join(latest, "opportunity_id", "left").withColumn("idle_days", passed)
    idle = idle.where(F.col("last_activity").isNull() | (F.col("idle_days") >= days))
    named = lookup_join(idle, users, "owner_id", "owner", ["Name"], spread_by=["opportunity_id"])
    owner = F.col(attr_name("owner", "Name")).alias("owner_name")
    return named.select("opportunity_id", "owner_id", owner, "stage_name", "amount", "last_activity", "idle_days")


def idle_open_deals_job(spark: SparkSession, folder: str, as_of: str | _dt.date | None = None, days: int = 30) -> DataFrame:
    deals = feed.opportunity_snapshot_merge_job(spark, folder)
    users = common.lookup_table(spark, folder, common.USERS)
    return idle_open_deals(deals, read_export(spark, folder, common.ACTIVITIES), users, common.run_date(spark, as_of), days)


IDLE_OPEN_DEALS_SQL = f"""
WITH a AS (SELECT opportunity_id, max(started_at) AS last_activity FROM deal_activities
           WHERE started_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1)
SELECT d.opportunity_id, d.owner_id, NULLIF(u.Name, 'None') AS owner_name, d.stage_name, d.amount, a.last_activity,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(a.last_activity)) / 86400000000.0) AS INTEGER) AS idle_days
FROM ({feed.OPPORTUNITY_SNAPSHOT_MERGE_SQL}) d LEFT JOIN a USING (opportunity_id) LEFT JOIN crm_users u ON u.Id = d.owner_id
WHERE (d.stage_name IS NULL OR d.stage_name NOT IN ('Closed Won', 'Closed Lost'))
  AND (a.last_activity IS NULL OR a.last_activity <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 720 HOUR)
"""
