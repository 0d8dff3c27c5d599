"""Approximate answers stay within their stated error of brute-force answers."""

import os

from crmlake.plans import audits, common, contacts, feed, opportunities
from crmlake.sources.lake import read_export


def _rank_ok(value, sorted_values, q, tolerance):
    n = len(sorted_values)
    lo = sum(1 for v in sorted_values if v < value)
    hi = sum(1 for v in sorted_values if v <= value)
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_lag_percentiles_within_rank_error(spark, sf):
    updates = feed.feed(spark, sf)
    got = {r["source_system"]: r for r in feed.update_lag_percentiles(updates).collect()}
    lags = {}
    for r in updates.dropDuplicates(["update_id"]).collect():
        lags.setdefault(r["source_system"], []).append((r["received_at"] - r["modified_at"]).total_seconds())
    assert set(got) == set(lags)
    for system, values in lags.items():
        values.sort()
        row = got[system]
        assert row["changes"] == len(values)
        assert abs(row["max_lag"] - values[-1]) < 1e-6
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(row[col], values, q, 0.01), (system, col)


def test_amount_quantiles_within_rank_error(spark, sf):
    from crmlake.functions import to_float

    opps = common.opportunities(spark, sf)
    got = {r["stage"]: r for r in opportunities.approx_amount_quantiles_by_stage(opps).collect()}
    typed = opps.dropDuplicates().select("StageName", to_float("Amount").alias("amount")).collect()
    amounts = {}
    for r in typed:
        if r["amount"] is not None and r["amount"] == r["amount"]:
            amounts.setdefault(r["StageName"], []).append(r["amount"])
    assert set(got) == set(amounts)
    for stage, row in got.items():
        values = sorted(amounts[stage])
        assert row["deals"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(row[col], values, q, 0.01), (stage, col)


def test_fill_profile_exact_parts_and_distinct_error(spark, data_root):
    raw = read_export(spark, os.path.join(data_root, "odd"), common.CONTACTS)
    got = {r["column_name"]: r for r in audits.column_fill_profile(raw).collect()}
    rows = raw.collect()
    assert set(got) == set(raw.columns)
    for c in raw.columns:
        filled = [r[c] for r in rows if r[c] is not None and r[c] != "None"]
        assert got[c]["filled"] == len(filled)
        assert got[c]["max_chars"] == (max(len(v) for v in filled) if filled else None)
        exact = len(set(filled))
        assert abs(got[c]["distinct_values"] - exact) <= max(0.05 * exact, 0.5)


def test_empty_accounts_count_as_none(spark):
    rows = spark.createDataFrame([("", "a@x"), (None, "A@x "), (None, None), ("acc", "")], "AccountId string, Email string")
    found = contacts.approx_distinct_contacts_per_account(rows).collect()
    assert {tuple(r) for r in found} == {(None, 3, 1), ("acc", 1, 0)}
