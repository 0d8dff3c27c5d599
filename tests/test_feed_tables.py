"""The keyed table and the daily counts, fed in parts, late and repeatedly."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from crmlake.functions.parse import strict_date
from crmlake.operators.graph import components
from crmlake.operators.grid import label_positions
from crmlake.plans import feed, models
from crmlake.streaming import feed_state


def test_merge_in_parts_equals_merge_at_once(spark, sf, tmp_path):
    updates = feed.feed(spark, sf)
    halves = [updates.where("update_id % 2 = 0"), updates.where("update_id % 2 = 1")]
    expected = {tuple(r) for r in feed.upsert_opportunity_updates(updates)[0].collect()}
    for name, order in (("ab", halves), ("bab", [halves[1], halves[0], halves[1]])):
        for half in order:
            state = feed.merge_into_table(spark, str(tmp_path / name), half)
        assert {tuple(r) for r in state.select(*feed.upsert_opportunity_updates(updates)[0].columns).collect()} == expected


def test_a_merge_that_was_cut_short_is_ignored(spark, sf, tmp_path):
    updates = feed.feed(spark, sf)
    path = tmp_path / "state"
    whole = feed.merge_into_table(spark, str(path), updates).count()
    updates.limit(3).write.parquet(str(path / "version=2"))
    (path / "version=2" / "_SUCCESS").unlink()
    assert feed.merge_into_table(spark, str(path), updates.limit(1)).count() == whole


def test_streamed_state_is_folded(spark, sf, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_state, "FOLD_EVERY", 2)
    updates = feed.feed(spark, sf)
    source, table, checkpoint = (str(tmp_path / part) for part in ("in", "table", "checkpoint"))
    expected = {tuple(r) for r in feed.upsert_opportunity_updates(updates)[1].collect()}
    updates.repartition(4, "update_id").write.parquet(source)
    stream = feed_state.read_feed_stream(spark, source, updates.schema, max_files_per_trigger=1)
    feed_state.opportunity_state_stream(stream, table, checkpoint).awaitTermination()
    assert {tuple(r) for r in feed_state.read_opportunity_state(spark, table).collect()} == expected
    # The third batch holds every opportunity that the first two knew.
    ids = [{r[0] for r in spark.read.parquet(f"{table}/batch_id={i}").select("opportunity_id").collect()} for i in range(3)]
    assert ids[0] | ids[1] <= ids[2]


def test_daily_counts_lose_no_late_change(spark, sf, tmp_path):
    updates = feed.feed(spark, sf)
    source, table, checkpoint = (str(tmp_path / part) for part in ("in", "table", "checkpoint"))
    # The newest deliveries come first; the stream stops and starts again between the parts.
    for part in (2, 0, 1):
        updates.where(F.pmod(F.dayofyear("received_at"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(source)
        stream = feed_state.read_feed_stream(spark, source, updates.schema, max_files_per_trigger=1)
        feed_state.daily_change_counts_stream(stream, table, checkpoint).awaitTermination()
    rows = feed_state.read_daily_change_counts(spark, table).collect()
    once = {r.update_id: r for r in updates.select("update_id", "modified_at", "stage_name").collect()}
    assert {(r.day, r.stage_name): r.changes for r in rows} == Counter((r.modified_at.date(), r.stage_name) for r in once.values())


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(None, 5), (900, 900)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(301)}


def test_forecast_uses_the_current_stage(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    history = [("won", "Demo", at(1), 1), ("won", "Closed Won", at(11), 2), ("open", "Demo", at(5), 1), ("open", "Draft", at(9), 2)]
    current = [("open", "Demo", at(20)), ("new", "Draft", at(3)), ("late", "Demo", at(20)), ("unknown", None, at(4))]
    found = models.stage_duration_forecast(
        spark.createDataFrame(history, "opportunity_id string, stage_name string, modified_at timestamp, seq int"),
        spark.createDataFrame(current, "opportunity_id string, stage_name string, modified timestamp"),
        "2026-01-12",
    )
    # Demo took ten days; no closed deal was ever in Draft.
    assert {r.opportunity_id: r.expected_close for r in found.collect()} == {
        "open": dt.date(2026, 1, 15), "new": None, "late": dt.date(2026, 1, 30), "unknown": None,
    }


def test_dates_and_labels_are_taken_as_written(spark):
    dates = spark.createDataFrame([("2024-03-05",), ("2024-03-05\n",)], "x string")
    assert [r[0] for r in dates.select(strict_date("x")).collect()] == [dt.date(2024, 3, 5), None]
    fill = spark.createDataFrame([("s", i, True, i) for i in range(3)], "sheet string, position int, kept boolean, new_position int")
    labels = spark.createDataFrame([("s", 0, "A"), ("s", 1, "A "), ("s", 2, "A")], "sheet string, position int, label string")
    assert {r.new_position: r.name for r in label_positions(fill, labels).collect()} == {0: "cols_0", 1: "A ", 2: "cols_2"}
