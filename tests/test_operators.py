"""Operators on small hand-built tables, checked against brute-force Python versions."""

import datetime as dt
import os
import itertools
import random
from crmlake.operators.cleaning import drop_blank_rows, lake_view, mark_missing, rename_columns, restore_nulls
from crmlake.operators.graph import connected_components
from crmlake.operators.joins import lookup_join


def test_marker_round_trip(spark):
    rows = [("a", None, "None yet"), (None, None, None), ("", "none", "nan"), ("x", "y", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    landed = mark_missing(drop_blank_rows(df))
    assert [tuple(r) for r in landed.collect()] == [("a", "None", "None yet"), ("", "none", "nan"), ("x", "y", "None")]
    back = restore_nulls(landed)
    assert sorted(back.collect(), key=str) == sorted([r for r in df.collect() if any(v is not None for v in r)], key=str)
    assert sorted(lake_view(df).collect(), key=str) == sorted(back.collect(), key=str)


def test_mark_missing_writes_python_text(spark):
    df = spark.createDataFrame([(True, 3.0, None), (False, None, 2)], "b boolean, d double, i int")
    assert [tuple(r) for r in mark_missing(df).collect()] == [("True", "3.0", "None"), ("False", "None", "2")]


def test_rename_is_simultaneous(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "c", "zz": "q"}).columns == ["b", "c"]


def test_lookup_join_semantics(spark):
    fact = spark.createDataFrame([("f1", "u1"), ("f2", None), ("f3", "gone"), ("f4", "u2")], "Id string, fk string")
    dim = spark.createDataFrame([("u1", "Ann"), ("u2", "Bo"), ("u2", "Bo again")], "Id string, Name string")
    for spread in (None, ["Id"]):
        out = lookup_join(fact, dim, "fk", "user", ("Name",), spread_by=spread)
        got = sorted((r["Id"], r["user__Name"]) for r in out.collect())
        assert got == [("f1", "Ann"), ("f2", None), ("f3", None), ("f4", "Bo"), ("f4", "Bo again")]


def _brute_winners(changes):
    best = {}
    for c in changes:
        key = c[0]
        if key not in best or (c[2], c[3]) > (best[key][2], best[key][3]):
            best[key] = c
    return {k: v for k, v in best.items() if v[1].lower() != "delete"}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"k{rnd.randint(0, 25)}", f"n{rnd.randint(0, 40)}") for _ in range(60)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for k, n in edges:
        by_key.setdefault(k, set()).add(n)
    for nodes in by_key.values():
        for a, b in itertools.pairwise(sorted(nodes)):
            parent[find(a)] = find(b)
    groups = {}
    for nodes in by_key.values():
        for n in nodes:
            groups.setdefault(find(n), set()).add(n)
    expected = {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}
    df = spark.createDataFrame(edges, "key string, node string")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == expected


def test_top_k_and_hll(spark):
    from crmlake.plans.contacts import approx_distinct_contacts_per_account, approx_top_specialties

    rows = [(f"c{i}", "acc1" if i % 3 else None, f"p{i % 7}@x.example " if i % 5 else "", ["Cardiology", "GI", "Oncology", None][i % 4]) for i in range(80)]
    df = spark.createDataFrame(rows, "Id string, AccountId string, Email string, Specialty_Drop_Down__c string")
    est = {r["account_id"]: (r["contacts"], r["distinct_emails"]) for r in approx_distinct_contacts_per_account(df).collect()}
    brute = {}
    for _, acc, email, _ in rows:
        c, s = brute.get(acc, (0, set()))
        key = email.strip().lower() if email != "" else None
        brute[acc] = (c + 1, s | ({key} if key is not None else set()))
    assert est == {k: (c, len(s)) for k, (c, s) in brute.items()}
    top = [(r["rank"], r["specialty"], r["approx_count"]) for r in approx_top_specialties(df, k=2).collect()]
    assert top == [(1, "Cardiology", 20), (2, "GI", 20)]


def test_duplicate_clusters_match_pairs_closure(spark, data_root):
    from checking import duck

    from crmlake.plans import common, contacts

    folder = os.path.join(data_root, "odd")
    pairs = duck(folder).execute(contacts.CONTACT_DUPLICATE_PAIRS_SQL).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, _, _ in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    expected = {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}
    got = {r["contact_id"]: (r["cluster_id"], r["cluster_size"]) for r in contacts.contact_duplicate_clusters(common.contacts(spark, folder)).collect()}
    assert got == expected
