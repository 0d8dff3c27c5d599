"""Live totals of open deals after each made-up delivery, across restarts, against a recount."""

import datetime as dt
import random

from crmlake.streaming import feed_state, pipeline_value

SCHEMA = "update_id long, opportunity_id string, op string, modified_at timestamp, stage_name string, amount double"


def recount(changes):
    winners = {}
    for change in sorted(changes, key=lambda c: (c[3], c[0])):
        winners[change[1]] = change
    totals = {}
    for _, _, op, _, stage, amount in winners.values():
        if op.lower() != "delete" and stage not in ("Closed Won", "Closed Lost"):
            deals, value = totals.get(stage, (0, 0.0))
            totals[stage] = (deals + 1, value + (amount if amount is not None and amount == amount else 0.0))
    return totals


def test_totals_match_a_recount_after_every_delivery(spark, tmp_path):
    pick = random.Random(2)
    start = dt.datetime(2026, 1, 1)
    changes = [
        (i, f"o{pick.randint(0, 5)}", pick.choice(["upsert", "UPSERT", "upsert", "delete"]), start + dt.timedelta(hours=pick.randint(0, 30)),
         pick.choice(["Demo", "Draft", None, "Closed Won", "Closed Lost"]), pick.choice([0.1, 7.25, None, float("nan")]))
        for i in range(60)
    ]
    pick.shuffle(changes)
    incoming, table, checkpoint = (str(tmp_path / name) for name in ("incoming", "table", "checkpoint"))
    for end in (1, 20, 40, 60):
        # Each delivery repeats some changes of the one before.
        delivered = changes[max(0, end - 25):end]
        spark.createDataFrame(delivered, SCHEMA).repartition(2).write.mode("append").parquet(incoming)
        stream = feed_state.read_feed_stream(spark, incoming, spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
        pipeline_value.pipeline_value_stream(stream, table, checkpoint).awaitTermination()
        found = pipeline_value.read_pipeline_value(spark, table).collect()
        assert {r.stage_name: (r.deals, round(r.amount, 6)) for r in found} == {s: (n, round(v, 6)) for s, (n, v) in recount(changes[:end]).items()}


def test_only_changed_winners_are_stored_until_all_are(spark, tmp_path):
    schema = "opportunity_id string, change struct<modified_at: int, update_id: int>"
    stored = {}
    for batch, changes in ((18, [("a", (5, 1)), ("b", (5, 2))]), (19, [("a", (4, 3)), ("b", (6, 4))]), (20, [("c", (1, 5))]), (21, [("a", (9, 6)), ("b", (6, 4))])):
        corrected = pipeline_value._correct_winners(spark.createDataFrame(changes, schema), str(tmp_path), batch)
        stored[batch] = {r.opportunity_id: (r.change.update_id, r.before and r.before.update_id) for r in corrected.collect()}
    assert stored == {18: {"a": (1, None), "b": (2, None)}, 19: {"b": (4, 2)}, 20: {"c": (5, None)}, 21: {"a": (6, 1)}}
    sizes = {batch: spark.read.parquet(f"{tmp_path}/winners/batch-{batch:012d}").count() for batch in stored}
    assert sizes == {18: 2, 19: 1, 20: 3, 21: 1}
