"""Common stage paths and activity credits against plain Python, on small made-up deals."""

import datetime as dt
import itertools
import random
from collections import Counter

from checking import assert_same_rows, duck, rows_of_duck, rows_of_spark

from crmlake.plans import history, paths

START = dt.datetime(2026, 1, 1)


def follows(course, path):
    rest = iter(course)
    return all(stage in rest for stage in path)


def test_common_paths_match_a_search_of_all_paths(spark):
    pick = random.Random(3)
    courses = {f"d{i}": [pick.choice(["A", "B", "C", "Closed Won"]) for _ in range(pick.randint(1, 6))] for i in range(60)}
    courses["long"] = ["A", "B", "C"] * 40
    rows = [(deal, i, stage) for deal, course in courses.items() for i, stage in enumerate(course, 1)]
    course = spark.createDataFrame(rows, "opportunity_id string, seq int, stage_name string")
    expected = {}
    for length in range(2, 7):
        for path in itertools.product(["A", "B", "C", "Closed Won"], repeat=length):
            deals = [c for c in courses.values() if follows(c, path)]
            if len(deals) >= 0.1 * len(courses):
                expected[path] = (len(deals), sum(c[-1] == "Closed Won" for c in deals))
    for chunk in (4, 4096):
        found = paths.common_stage_paths(course, 0.1, chunk).collect()
        assert {tuple(r.path): (r.deals, r.won) for r in found} == expected
        assert all(r.win_rate == r.won / r.deals for r in found)
    assert paths.common_stage_paths(course.limit(0)).collect() == []


def credits_by_walking(deals):
    """Removal effects and credits from long walks by the moves' shares."""
    moves = Counter(move for kinds, won in deals for move in itertools.pairwise(["start", *kinds, won]))
    out = Counter()
    for (before, _), n in moves.items():
        out[before] += n

    def chance(removed=None):
        at, won = {"start": 1.0}, 0.0
        for _ in range(2000):
            after = Counter()
            for (before, to), n in moves.items():
                if to != removed:
                    after[to] += at.get(before, 0) * n / out[before]
            won += after.pop(True, 0)
            at = after
        return won

    kinds = {k for path, _ in deals for k in path}
    effects = {k: 1 - chance(k) / chance() for k in kinds}
    won = sum(end for _, end in deals)
    return {k: (e, e / sum(effects.values()) * won) for k, e in effects.items()}


def test_credits_match_walks(spark):
    pick = random.Random(5)
    deals = [([pick.choice(["call", "email", "demo"]) for _ in range(pick.randint(0, 7))], pick.random() < 0.4) for _ in range(80)]
    closed = spark.createDataFrame([(str(i), won) for i, (_, won) in enumerate(deals)], "opportunity_id string, won boolean")
    rows = [
        (100 * i + k, str(i), kind.upper() + " " if k % 2 else kind, START + dt.timedelta(hours=k // 2))
        for i, (kinds, _) in enumerate(deals) for k, kind in enumerate(kinds)
    ]
    pick.shuffle(rows)
    rows.append((99_999, "still open", "Lunch", START))
    activities = spark.createDataFrame(rows, "activity_id long, opportunity_id string, activity_type string, started_at timestamp")
    expected = credits_by_walking(deals)
    for width in (3600, 10**9):
        found = {r.activity_type: r for r in paths.activity_credit(activities, closed, width).collect()}
        assert found.keys() == expected.keys()
        for kind, (effect, credit) in expected.items():
            assert abs(found[kind].removal_effect - effect) < 1e-9 and abs(found[kind].credit - credit) < 1e-6
            assert found[kind].activities == sum(kinds.count(kind) for kinds, _ in deals)
    lost = paths.activity_credit(activities, closed.where("not won")).collect()
    assert lost and all(r.removal_effect is None and r.credit is None for r in lost)
    assert paths.activity_credit(activities.limit(0), closed.limit(0)).collect() == []


def test_bridge_names_each_kind_of_move(spark):
    def version(deal, since, until, stage, amount):
        return (deal, dt.datetime(2026, *since), until and dt.datetime(2026, *until), stage, amount)

    versions = spark.createDataFrame(
        [
            version("won", (1, 5), (2, 3), "Demo", 10.0), version("won", (2, 3), None, "Closed Won", 12.0),
            version("grows", (1, 1), (2, 1), None, 5.0), version("grows", (2, 1), (2, 9), "Demo", 1.0), version("grows", (2, 9), None, "Demo", 7.0),
            version("deleted", (1, 2), (4, 1), "Demo", 3.0), version("short", (2, 2), (2, 20), "Demo", 99.0),
            version("reopened", (1, 2), (4, 2), "Closed Lost", 8.0), version("reopened", (4, 2), None, "Demo", float("nan")),
            version("lost", (2, 2), (4, 2), "Demo", 4.0), version("lost", (4, 2), None, "Closed Lost", None),
        ],
        "opportunity_id string, valid_from timestamp, valid_to timestamp, stage_name string, amount double",
    )
    found = [tuple(r) for r in history.pipeline_bridge_by_month(versions).orderBy("month_end").collect()]
    assert found == [
        (dt.date(2026, 1, 31), 0.0, 18.0, 0.0, 0.0, 0.0, 0.0, 18.0),
        (dt.date(2026, 2, 28), 18.0, 4.0, 2.0, 10.0, 0.0, 0.0, 14.0),
        (dt.date(2026, 3, 31), 14.0, 0.0, 0.0, 0.0, 0.0, 0.0, 14.0),
        (dt.date(2026, 4, 30), 14.0, 0.0, 0.0, 0.0, 4.0, 3.0, 7.0),
    ]
    assert history.pipeline_bridge_by_month(versions.limit(0)).collect() == []


def test_bridge_matches_its_sql(spark, sf):
    found = history.pipeline_bridge_by_month_job(spark, sf)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(sf), history.PIPELINE_BRIDGE_BY_MONTH_SQL))


def test_jobs_run_on_the_exports(spark, sf):
    found = paths.common_stage_paths_job(spark, sf).collect()
    listed = {tuple(r.path): r.deals for r in found}
    assert listed and all(listed[p[1:]] >= n for p, n in listed.items() if len(p) > 2)
    assert paths.activity_credit_job(spark, sf).count() > 3
