"""Change-feed scans give the same answer however the time buckets cut the feed."""

import os

from checking import assert_same_rows, rows_of_spark

from crmlake.plans import feed


def test_bucketing_does_not_change_results(spark, data_root):
    updates = feed.feed(spark, os.path.join(data_root, "odd"))
    whole = feed.opportunity_stage_history(updates, bucket_seconds=10**9)
    for width in (60, 3600, 86400):
        assert_same_rows(rows_of_spark(feed.opportunity_stage_history(updates, bucket_seconds=width)), rows_of_spark(whole))
    late_whole = feed.late_update_report(updates, bucket_seconds=10**9)
    for width in (60, 86400):
        assert_same_rows(rows_of_spark(feed.late_update_report(updates, bucket_seconds=width)), rows_of_spark(late_whole))


def test_merge_equals_latest_change(spark, data_root):
    updates = feed.feed(spark, os.path.join(data_root, "odd"))
    _, live = feed.upsert_opportunity_updates(updates)
    rows = {r["opportunity_id"]: r["update_id"] for r in live.collect()}
    best = {}
    for r in updates.dropDuplicates(["update_id"]).collect():
        k = r["opportunity_id"]
        if k not in best or (r["modified_at"], r["update_id"]) > (best[k]["modified_at"], best[k]["update_id"]):
            best[k] = r
    assert rows == {k: v["update_id"] for k, v in best.items() if v["op"].lower() != "delete"}
