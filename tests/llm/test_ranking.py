"""Quality ranking: learned from made-up texts with a known difference, and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crmlake.llm import ranking
from crmlake.llm.storage import find_library


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; every fourth text has symbols between its words, and is bad."""
    find_library(spark)
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choices("abdeimnorstué", k=rnd.randint(2, 8))) for _ in range(200)]
    rows = []
    for i in range(400):
        words = rnd.choices(vocabulary, k=rnd.randint(20, 200))
        rows.append((i, " ".join(w + "#" * (i % 4 == 0) for w in words), i % 4 != 0))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").repartition(3)
    return docs, spark.createDataFrame([(i, g) for i, _, g in rows], "doc_id long, good boolean")


def test_held_out_texts_are_ranked_right(labelled):
    docs, labels = labelled
    model = ranking.learn_ranking(docs, labels.where("doc_id % 5 != 0"))
    rows = docs.join(labels, "doc_id").where("doc_id % 5 = 0").select("good", model.score(F.col("text"), at_cut=0.3).alias("score")).collect()
    assert len(rows) == 80 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.3) == r.good for r in rows)


def test_best_share_is_kept(labelled):
    docs, labels = labelled
    model = ranking.learn_ranking(docs, labels)
    kept = ranking.keep_best(docs.withColumn("score", F.lit("other")), model, 0.75).join(labels, "doc_id")
    assert kept.where("good").count() == 300 and kept.count() <= 301


def test_odd_texts_and_labels(spark, labelled):
    docs, labels = labelled
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "½ 漢字\x00"), (3, "x " * 3_000_000)], "doc_id long, text string")
    model = ranking.learn_ranking(docs.unionByName(odd), labels.unionByName(spark.createDataFrame([(None, True), (4, None), (-1, False)], labels.schema)))
    scores = [r[0] for r in odd.select(model.score(F.col("text"))).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    assert odd.limit(0).select(model.score(F.col("text"))).collect() == []
    for few in (labels.limit(0), labels.where("good"), labels.where("doc_id < 0")):
        assert not ranking.learn_ranking(docs, few).weights.any()


def test_features_of_a_long_text_do_not_depend_on_the_pieces():
    text = b"abc ?" * 300_000
    whole = ranking.text_features(pa.py_buffer(text))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    assert np.allclose(whole[:256] ** 2, shares) and whole[257] == 1 and whole[256] < 0.1


def test_every_label_counts(spark):
    """One made-up text has the only letter that tells good from bad; it is learned wherever it stands."""
    find_library(spark)
    docs = spark.range(0, 12_000).selectExpr("id AS doc_id", "if(id % 4000 = 77, 'zzzz zzzz', 'abc de') AS text")
    model = ranking.learn_ranking(docs, docs.selectExpr("doc_id", "text NOT LIKE 'z%' AS good"))
    assert model.weights[ord("z")] < 0 < model.weights[ord("a")]
    groups = [pa.table([[1, 2, 3, 4], [good, True, True, True], [np.full(ranking.FEATURES, i, np.float32) for i in range(4)]], ["doc_id", "good", "features"]) for good in (False, True)]
    gaps = [ranking.preference_gaps(group, np.ones(ranking.FEATURES)) for group in groups]
    assert [gap[0] for gap in gaps[0].column("gap").to_pylist()] == [-1, 2, -3] and len(gaps[1]) == 0
