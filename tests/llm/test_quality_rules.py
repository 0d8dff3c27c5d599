"""Rules learned from made-up statistics with known kinds of bad rows."""

import random

import pytest

from crmlake.llm import quality

SCHEMA = f"doc_id long, {', '.join(f'{f} double' for f in quality.FEATURES)}, bad boolean"


def table(spark, kinds, n=20_000):
    """``n`` rows of noise; each kind has a share of the rows, all bad, and what sets it apart."""
    rnd = random.Random(6)
    rows = []
    for i in range(n):
        values = {f: rnd.random() for f in quality.FEATURES}
        at, bad = rnd.random(), False
        for share, change in kinds:
            if 0 <= at < share:
                values |= {f: low + (high - low) * rnd.random() for f, (low, high) in change.items()}
                bad = True
            at -= share
        rows.append((i, *values.values(), bad))
    return spark.createDataFrame(rows, SCHEMA)


def caught(rows, rules):
    """Shares of the bad and of the good rows that the rules mark."""
    found = rows.where(~quality.verdict(rules)).groupBy("bad").count().collect()
    sizes = {r["bad"]: r["count"] for r in rows.groupBy("bad").count().collect()}
    return tuple(sum(r["count"] for r in found if r["bad"] == side) / sizes[side] for side in (True, False))


def test_a_rare_kind_is_learned(spark):
    rows = table(spark, [(0.01, {"upper_share": (1.01, 2)})])
    bad, good = caught(rows, quality.learn_rules(rows))
    assert bad > 0.97 and good == 0


def test_a_clear_kind_is_learned_beside_a_harder_one(spark):
    rows = table(spark, [(0.01, {"upper_share": (1.01, 2)}), (0.02, {"symbol_share": (0.5, 1)})])
    bad, good = caught(rows, quality.learn_rules(rows))
    assert bad > 0.32 and good < 0.001


def test_a_kind_that_needs_two_thresholds(spark):
    rows = table(spark, [(0.05, {"mean_word": (0.9, 1), "mark_share": (0, 0.1)})])
    rows = rows.withColumn("bad", (rows.mean_word > 0.9) & (rows.mark_share <= 0.1))
    bad, good = caught(rows, quality.learn_rules(rows))
    assert bad > 0.9 and good < 0.01


@pytest.mark.parametrize("where", ["false", "not bad", "bad"])
def test_nothing_to_learn_from(spark, where):
    assert quality.learn_rules(table(spark, [(0.5, {})], n=200).where(where)) == []
