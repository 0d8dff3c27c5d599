"""The tree of shared beginnings against a plain tree walk. All turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from crmlake.llm import prefixes
from crmlake.llm.storage import find_library

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def expected(talks):
    """Rows of the tree of ``talks``: conversation id to its (role, text) in order."""
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node, names in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[o]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", o[-1][1])) for o in below if o)
        ends = ",".join(str(n) for n in sorted(names) if len(talks[n]) == len(node))
        rows.append((
            min(names), len(node), min(members[node[:-1]]) if node else None, len(names), len(children[node]),
            sum(not children[o] for o in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    long = [("user", f"step {i % 3}") for i in range(90)]
    talks = {0: long, 1: long[:70], 2: long[:70] + [("user", "other")], 9000: long[:8], 5: [], -3: long[:16]}
    for name in range(10, 60):
        talks[name] = [(rnd.choice(["user", "assistant", ""]), rnd.choice(["a b", "", " c\x0b d "])) for _ in range(rnd.randint(1, 6))]
    table = [(name, turn, role or None, text or None, "x", 1) for name, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rnd.shuffle(table)
    return talks, table


def test_tree_matches_a_plain_walk(spark, rows):
    find_library(spark)
    talks, table = rows
    turns = spark.createDataFrame([*table, (None, 1, "user", "no id", "x", 1)], SCHEMA).repartition(5)
    found = prefixes.prefix_tree(turns, spark.createDataFrame([(5,), (0,), (None,)], "conv_id int"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(talks)


def test_missing_numbers_come_first_and_repeats_count(spark):
    turns = spark.createDataFrame([(1, 2, "b", "x", "", 0), (1, None, "z", "y", "", 0), (1, 2, "a", "x", "", 0), (1, 2, "a", "x", "", 0)], SCHEMA)
    found = prefixes.prefix_tree(turns).collect()
    assert sorted(map(tuple, found), key=str) == expected({1: [("z", "y"), ("a", "x"), ("a", "x"), ("b", "x")]})
    assert prefixes.prefix_tree(turns.limit(0)).collect() == []


def test_a_list_of_ids_in_many_rows_hashes_as_one(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "LISTED", 3)
    turns = spark.range(-5, 30).selectExpr("id AS conv_id", "1 AS turn", "'user' AS role", "'hi' AS text")
    found = {r.depth: r.ends_sha256 for r in prefixes.prefix_tree(turns).collect()}
    assert found[1] == hashlib.sha256(",".join(map(str, range(-5, 30))).encode()).hexdigest()
