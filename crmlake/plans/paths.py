"""The ways that deals take to their end: orders of stages that many deals go through, and what
each type of sales activity adds to won deals.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlake.functions.parse import trim_ws
from crmlake.plans import common, feed, models
from crmlake.session import stored
from crmlake.sources.lake import read_export

#: Stage changes of one deal that are scanned together. Results are the same for every number.
CHUNK = 4096


def _next_stages(course: DataFrame, stages: list[str], chunk: int) -> DataFrame:
    """For each place in a deal's course, where each of ``stages`` comes next, as ``(stage, at)``.

    Place 0 lies before the first stage. A course is scanned in chunks, and what follows after a
    chunk comes from a table with one row for each, so a very long course is spread over tasks.
    """
    starts = course.where("seq = 1").select("opportunity_id", F.lit(0).alias("seq"), F.lit(None).cast("string").alias("stage_name"))
    rows = course.select("opportunity_id", "seq", "stage_name").union(starts)
    rows = rows.withColumn("chunk", F.floor(F.col("seq") / chunk)).repartition("opportunity_id", "chunk")
    found = [F.min(F.when(F.col("stage_name") == stage, F.col("seq"))) for stage in stages]
    names = [f"next_{i}" for i in range(len(stages))]

    after = Window.partitionBy("opportunity_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("opportunity_id", "chunk").agg(*[f.alias(n) for f, n in zip(found, names)])
    chunks = chunks.select("opportunity_id", "chunk", *[F.min(n).over(after).alias(f"later_{n}") for n in names])
    inside = Window.partitionBy("opportunity_id", "chunk").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("opportunity_id", "chunk", "seq", *[f.over(inside).alias(n) for f, n in zip(found, names)])
    steps = [F.struct(F.lit(s).alias("stage"), F.coalesce(n, f"later_{n}").alias("at")) for s, n in zip(stages, names)]
    reachable = F.filter(F.array(*steps), lambda step: step["at"].isNotNull())
    return rows.join(chunks, ["opportunity_id", "chunk"]).select("opportunity_id", "seq", reachable.alias("steps"))


def common_stage_paths(history: DataFrame, min_share: float = 0.02, chunk: int = CHUNK) -> DataFrame:
    """Paths of two or more stages that at least ``min_share`` of all deals follow, and their win rate.

    ``history`` are the rows of ``opportunity_stage_history``. A deal follows a path if it goes
    through its stages in this order, with any others between them; it counts once however often
    it does. A deal is won if its last stage is ``Closed Won``.

    Paths grow by one stage at a time from those that enough deals follow, because no longer path
    can have more. Of each deal and path only the place where the deal first completes it is kept.
    """
    course = stored(history.select("opportunity_id", "seq", "stage_name"), "stage-courses")
    minimum = max(1, math.ceil(Decimal(str(min_share)) * course.where("seq = 1").count()))
    deals = course.groupBy("opportunity_id").agg((F.max_by("stage_name", "seq") == "Closed Won").alias("won"))
    seen = course.groupBy("stage_name").agg(F.countDistinct("opportunity_id").alias("deals")).where(F.col("deals") >= minimum)
    stages = sorted(row.stage_name for row in seen.collect())
    nothing = F.array().cast("array<string>")
    levels = [deals.limit(0).select(nothing.alias("path"), F.lit(0).cast("long").alias("deals"), F.lit(0).cast("long").alias("won"))]
    if stages:
        steps = stored(_next_stages(course, stages, chunk), "next-stages")
        reached = deals.select("opportunity_id", "won", F.lit(0).alias("seq"), nothing.alias("path"))
        while True:
            grown = reached.join(steps, ["opportunity_id", "seq"]).select("opportunity_id", "won", "path", F.explode("steps").alias("step"))
            grown = grown.select("opportunity_id", "won", F.col("step.at").alias("seq"), F.concat("path", F.array("step.stage")).alias("path"))
            grown = stored(grown, "followed-paths")
            counts = grown.groupBy("path").agg(F.count("*").alias("deals"), F.count_if("won").alias("won"))
            counts = stored(counts.where(F.col("deals") >= minimum), "common-paths")
            if counts.isEmpty():
                break
            levels.append(counts)
            reached = grown.join(counts.select("path"), "path")
    paths = reduce(DataFrame.union, levels).where(F.size("path") > 1)
    return paths.withColumn("win_rate", F.col("won") / F.col("deals"))


def common_stage_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    return common_stage_paths(feed.opportunity_stage_history(feed.feed(spark, folder)))


def _activity_moves(activities: DataFrame, closed: DataFrame, bucket_seconds: int) -> DataFrame:
    """How often closed deals move from one state to the next: ``before``, ``after``, ``won``, ``n``.

    A null ``before`` is the start. A null ``after`` is the end, which ``won`` tells apart.
    """
    kind = F.lower(trim_ws("activity_type")).alias("kind")
    bucket = F.floor(F.unix_micros("started_at") / (bucket_seconds * 1_000_000)).alias("bucket")
    rows = activities.select("opportunity_id", "activity_id", "started_at", kind, bucket).join(closed.select("opportunity_id"), "opportunity_id", "left_semi")
    rows = rows.repartition("opportunity_id", "bucket")
    last = rows.groupBy("opportunity_id", "bucket").agg(F.max(F.struct("started_at", "activity_id", "kind")).alias("last"))
    carried = F.lag("last.kind").over(Window.partitionBy("opportunity_id").orderBy("bucket"))
    inside = Window.partitionBy("opportunity_id", "bucket").orderBy("started_at", "activity_id")
    rows = rows.withColumn("previous", F.lag("kind").over(inside)).join(last.withColumn("carried", carried).drop("last"), ["opportunity_id", "bucket"])
    moves = rows.groupBy(F.coalesce("previous", "carried").alias("before"), F.col("kind").alias("after")).agg(F.count("*").alias("n"))
    final = last.groupBy("opportunity_id").agg(F.max("last")["kind"].alias("before"))
    ends = closed.join(final, "opportunity_id", "left").groupBy("before", "won").agg(F.count("*").alias("n"))
    return moves.withColumn("won", F.lit(None).cast("boolean")).unionByName(ends, allowMissingColumns=True)


def activity_credit(activities: DataFrame, closed: DataFrame, bucket_seconds: int = 24 * feed.BUCKET_SECONDS) -> DataFrame:
    """What each type of sales activity adds to won deals.

    ``closed`` has one row for each closed deal: ``opportunity_id`` and whether it was ``won``. A
    deal moves from the start through the types of its activities, in order of time, to its end.
    The removal effect of a type is the share of the chance to win that is lost if every move to
    that type loses the deal. The won deals are credited to the types in proportion to it, so the
    credits add up to them. Effects are null if no deal was won, and credits if no type matters.

    Spark counts the moves. The chances follow from one linear equation for each type, of which
    there are a handful, so only the counted moves between types reach the driver.
    """
    moves = _activity_moves(activities, closed, bucket_seconds).collect()
    kinds = sorted({m.after for m in moves if m.after is not None})
    place = {None: 0} | {kind: i for i, kind in enumerate(kinds, 1)}
    between, to_won, out = np.zeros((len(place), len(place))), np.zeros(len(place)), np.zeros(len(place))
    for m in moves:
        out[place[m.before]] += m.n
        if m.after is not None:
            between[place[m.before], place[m.after]] += m.n
        elif m.won:
            to_won[place[m.before]] += m.n
    occurrences, won = between.sum(axis=0), to_won.sum()
    out = np.maximum(out, 1)
    between, to_won = between / out[:, None], to_won / out

    def chance(removed: int | None = None) -> float:
        kept = between.copy()
        if removed is not None:
            kept[:, removed] = 0
        return float(np.linalg.solve(np.eye(len(place)) - kept, to_won)[0])

    usual = chance()
    effects = [1 - chance(place[kind]) / usual if won else None for kind in kinds]
    total = sum(effects) if won else 0
    rows = [
        (kind, int(occurrences[place[kind]]), effect, float(effect / total * won) if total > 1e-12 else None)
        for kind, effect in zip(kinds, effects)
    ]
    return closed.sparkSession.createDataFrame(rows, "activity_type string, activities long, removal_effect double, credit double")


def activity_credit_job(spark: SparkSession, folder: str) -> DataFrame:
    closed = models.win_features(common.opportunities(spark, folder)).where("closed").select("opportunity_id", (F.col("label") == 1).alias("won"))
    return activity_credit(read_export(spark, folder, common.ACTIVITIES), closed)
