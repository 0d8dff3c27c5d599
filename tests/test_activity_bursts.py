"""Bursts of made-up activities, delivered in any order across restarts, against a plain scan."""

import datetime as dt
import random

from crmlake.streaming import activity_bursts, feed_state

SCHEMA = "activity_id long, opportunity_id string, started_at timestamp, minutes int"


def plain_bursts(activities, gap):
    found = []
    for _, deal, start, minutes in sorted(activities, key=lambda a: (str(a[1]), a[2])):
        if found and found[-1][0] == deal and start - found[-1][2] < gap:
            found[-1][2:] = [start, found[-1][3] + 1, found[-1][4] + (minutes or 0)]
        else:
            found.append([deal, start, start, 1, minutes or 0])
    return sorted(map(tuple, found), key=str)


def test_bursts_match_a_scan_after_every_delivery(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(activity_bursts, "FOLD_EVERY", 2)
    pick = random.Random(5)
    begin = dt.datetime(1969, 12, 20)
    activities = [
        (i, pick.choice(["a", "b", "c", None]), begin + dt.timedelta(hours=6 * pick.randint(0, 200)), pick.choice([None, 0, 15, 30]))
        for i in range(120)
    ]
    # Exactly a day apart is too far; a microsecond less is not.
    activities += [(200, "d", begin, 1), (201, "d", begin + dt.timedelta(days=1), 2), (202, "d", begin + dt.timedelta(days=2, microseconds=-1), 4)]
    pick.shuffle(activities)
    incoming, table, checkpoint = (str(tmp_path / name) for name in ("incoming", "table", "checkpoint"))
    done = 0
    for end in (1, 50, len(activities)):
        spark.createDataFrame(activities[done:end], SCHEMA).repartition(2).write.mode("append").parquet(incoming)
        done = end
        stream = feed_state.read_feed_stream(spark, incoming, spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
        activity_bursts.activity_bursts_stream(stream, table, checkpoint).awaitTermination()
        found = activity_bursts.read_activity_bursts(spark, table).collect()
        assert sorted(map(tuple, found), key=str) == plain_bursts(activities[:end], dt.timedelta(days=1))


def test_no_activities_give_no_bursts(spark, tmp_path):
    assert activity_bursts.read_activity_bursts(spark, str(tmp_path / "table")).count() == 0
