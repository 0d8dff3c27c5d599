"""The win model scores every open deal and holds its own against guessing on held-out deals."""

from crmlake.plans import common, feed, models


def test_win_model_scores_open_deals(spark, sf):
    opps = common.opportunities(spark, sf)
    scored = models.opportunity_win_model(opps)
    rows = scored.collect()
    open_ids = {r["Id"] for r in opps.where("coalesce(IsClosed = 'True', false) = false").select("Id").distinct().collect()}
    assert {r["opportunity_id"] for r in rows} == open_ids
    assert all(0.0 <= r["win_probability"] <= 1.0 for r in rows)
    accuracy, majority = models.held_out_accuracy(opps)
    assert accuracy >= majority - 0.05


def test_stage_duration_forecast_not_before_run_date(spark, sf):
    updates = feed.feed(spark, sf)
    history = feed.opportunity_stage_history(updates)
    state, _ = feed.upsert_opportunity_updates(updates)
    current = feed.opportunity_snapshot_merge(common.opportunities(spark, sf), state)
    out = models.stage_duration_forecast(history, current, "2026-12-31").collect()
    assert out
    assert all(r["expected_close"] is None or str(r["expected_close"]) >= "2026-12-31" for r in out)
    assert all(r["stage_name"] not in models.CLOSED_STAGES for r in out)
