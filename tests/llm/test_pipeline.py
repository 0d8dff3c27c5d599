"""Each stage of the corpus pipeline on made-up rows: nulls, repeats, clashing names, and an empty table."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, removed string, kept int, cell string, n_chars int"


def made_up(seed, syllables, words=80):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(syllables, k=3)) for _ in range(words))


@pytest.fixture
def stage(spark, tmp_path):
    spark.createDataFrame([(1, made_up(99, "pqxz", 20)), (2, "the"), (3, None)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def apply(function, rows):
        full = [(name, text, "aa", f"mark {i}", i, "c", len(text or "")) for i, (name, text) in enumerate(rows)]
        docs = spark.createDataFrame(full, SCHEMA).coalesce(1)
        found = function(spark, docs, str(tmp_path))
        assert function(spark, docs.limit(0), str(tmp_path)).count() == 0
        if function is not pipeline.pack_sequences:
            assert found.schema == docs.schema
            assert all(r.removed == f"mark {r.kept}" and r.cell == "c" and r.n_chars == len(r.text or "") for r in found.collect())
        return found

    return apply


def test_languages(spark, tmp_path):
    rows = [(i, made_up(i, ("ka to mi", "schu ber lich")[i % 2].split()), ("aa", "bb")[i % 2]) for i in range(400)]
    odd = [(None, rows[0][1], None), (500, None, "aa"), (501, "12 ½", "aa"), (502, "", None), (502, rows[1][1], None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = [(r.doc_id, r.text) for r in pipeline.keep_languages(spark, docs, str(tmp_path)).collect()]
    assert {(None, rows[0][1]), (502, rows[1][1])} <= set(kept) and not {500, 501} & {name for name, _ in kept}
    assert len(kept) >= 400
    unlabelled = pipeline.keep_languages(spark, docs.selectExpr("doc_id", "text", "string(null) AS lang"), str(tmp_path))
    assert unlabelled.count() == 402


def test_one_of_each_group_of_copies_stays(stage):
    a, b = made_up(1, "abcd"), made_up(2, "abcd")
    rows = [(None, a), (7, a + " end"), (7, a), (3, b), (3, b), (9, None), (9, None), (None, ""), (None, made_up(3, "abcd")), (2, a[:60])]
    kept = [(r.doc_id, r.text) for r in stage(pipeline.keep_first_copies, rows).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[3], rows[5], rows[6], rows[7], rows[8], rows[9]], key=str)


def test_repeated_passages_are_cut(stage):
    a, b = made_up(1, "abcd"), made_up(2, "abcd")
    rows = [(4, f"{b}. {a}"), (4, b), (None, f"x {a}"), (1, a), (5, None)]
    kept = {r.kept: r.text for r in stage(pipeline.cut_repeated_passages, rows).collect()}
    assert kept == {0: f"{b}. ", 2: "x", 3: a, 4: None}


def test_leaked_items_go(stage):
    item, clean = made_up(99, "pqxz", 20), "the " + made_up(5, "abcd")
    rows = [(1, f"{clean} {item}"), (1, clean), (None, item), (None, clean), (2, None), (3, "the")]
    assert sorted(r.kept for r in stage(pipeline.drop_leaked_items, rows).collect()) == [1, 3, 4, 5]


def test_all_rows_are_packed(stage):
    assert sorted(r.doc_tokens for r in stage(pipeline.pack_sequences, [(1, "a"), (1, "a"), (None, None)]).collect()) == [1, 2, 2]
