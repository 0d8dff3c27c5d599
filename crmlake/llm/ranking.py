"""Quality scores learned from preferences between pairs of documents.

The Bradley-Terry model says how likely one document is preferred to another: by the logistic
function of the difference of their strengths. A strength is a weighted sum of features of the
text. The weights come from pairs of a good and a bad document, by logistic loss on the
differences of their features, so only what tells the two apart counts. A strength has no
natural zero; a quantile of the strengths decides where documents are good enough.

The features are shares of the byte values in a text and how well it compresses, which shows
repetition. They need no vocabulary and no language, and take one pass over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.storage import table
from crmlake.session import stored

#: Bytes compressed on their own; a multiple of them is read at a time.
WINDOW, PIECE = 4096, 1 << 20
#: Shares of 256 byte values, compressed size over size, and length up to one window.
FEATURES = 258
#: Documents in a group within which pairs are made, and how many of the rarer label it gets at least, if there are.
GROUP, PARTNERS = 4000, 100


def text_features(text: pa.Buffer | None) -> np.ndarray:
    """Features of one whole text; all are 0 without text."""
    found = np.zeros(FEATURES)
    if text is None or not text.size:
        return found
    pack = zstandard.ZstdCompressor(level=1).compress
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data), PIECE):
        piece = data[start : start + PIECE]
        found[:256] += np.bincount(piece, minlength=256)
        found[256] += sum(len(pack(piece[at : at + WINDOW])) for at in range(0, len(piece), WINDOW))
    found[:256] = np.sqrt(found[:256] / len(data))
    found[256:] = min(found[256] / len(data), 1.2), min(len(data) / WINDOW, 1.0)
    return found


def preference_gaps(group: pa.Table, spread: np.ndarray) -> pa.Table:
    """Differences between good and bad documents of a group, in units of ``spread``; each document is in one at least.

    Every other difference is turned round, so that both outcomes of a comparison occur.
    """
    group = group.sort_by("doc_id")
    good = group.column("good").to_numpy()
    features = group.column("features").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES) / spread
    pairs = np.arange(max(good.sum(), (~good).sum()) if good.any() and not good.all() else 0)
    better, worse = (features[np.flatnonzero(side)[pairs % max(side.sum(), 1)]] for side in (good, ~good))
    wins = pairs % 2
    gaps = (better - worse) * (2 * wins - 1)[:, None]
    return pa.table([pa.array(wins.astype(float)), pa.array(list(gaps), pa.list_(pa.float64()))], ["wins", "gap"])


@dataclass
class Ranking:
    """Strength of a text: ``weights`` times its features, less ``cut``."""

    weights: np.ndarray
    cut: float

    def score(self, text: Column, at_cut: float = 0.5) -> Column:
        """Score of each whole text, 0 to 1; one whose strength is the cut gets ``at_cut``."""
        shift = np.log(at_cut / (1 - at_cut)) - self.cut

        @F.arrow_udf("double")
        def strength(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = np.array([text_features(text.as_buffer()) @ self.weights for text in texts])
                yield pa.array(1 / (1 + np.exp(-np.clip(found + shift, -500, 500))), pa.float64())

        return strength(F.coalesce(text, F.lit("")))


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(text.as_buffer()) for text in texts], pa.list_(pa.float32()))


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all ``labels`` (``doc_id`` and ``good``, a boolean) about the texts of ``docs``.

    Documents are dealt into groups by a hash of their id, and in each group good ones are
    paired with bad ones, so that every labelled document counts. If one label is rare, its
    documents are in several groups. The cut is the quantile of all strengths that leaves the
    share of bad documents below it. A null text counts as empty, labels that are null or
    without a document are ignored, and repeated rows count each. Unless both labels occur,
    all texts are of equal strength, at the cut.
    """
    labels = labels.where("good is not null").select(F.col("doc_id").alias("__id"), "good").distinct()
    # Features are smaller than texts, so these are what the join moves.
    texts = docs.select("doc_id", _features(F.coalesce("text", F.lit(""))).alias("features"))
    rows = stored(texts.join(labels, F.col("doc_id") == F.col("__id")).drop("__id"), "labelled-features")
    sizes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return Ranking(np.zeros(FEATURES), 0.0)
    total, rare = sum(sizes.values()), sizes[True] < sizes[False]
    spread = rows.select(Summarizer.std(array_to_vector("features"))).first()[0].toArray() + 0.01
    groups = -(-total // GROUP)
    copies = min(groups, -(-PARTNERS * groups // sizes[rare]))
    first = F.pmod(F.xxhash64("doc_id"), F.lit(groups))
    several = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda step: (first + step) % groups)
    dealt = rows.withColumn("part", F.explode(F.when(F.col("good") == F.lit(rare), several).otherwise(F.array(first))))
    gaps = dealt.groupBy("part").applyInArrow(lambda group: preference_gaps(group, spread), "wins double, gap array<double>")
    model = LogisticRegression(featuresCol="gap", labelCol="wins", fitIntercept=False, standardization=False, regParam=0.01)
    weights = model.fit(gaps.select("wins", array_to_vector("gap").alias("gap"))).coefficients.toArray() / spread

    @F.arrow_udf("double")
    def strength(features: pa.Array) -> pa.Array:
        return pa.array(features.flatten().to_numpy().reshape(-1, FEATURES) @ weights)

    around = [(sizes[False] - 0.5) / total, (sizes[False] + 0.5) / total]  # the last strength below the cut, and the next
    ends = rows.select(strength("features").alias("strength")).agg(F.percentile_approx("strength", around, 100_000)).first()[0]
    return Ranking(weights, float(np.mean(ends)))


def keep_best(docs: DataFrame, ranking: Ranking, share: float) -> DataFrame:
    """The documents whose score is in the best ``share`` of all, with their ``score``.

    The quantile is approximate, within 0.1 % of the rows; ties with the last one stay. An
    input column named ``score`` is replaced, others are carried along.
    """
    scored = docs.withColumn("score", ranking.score(F.col("text")))
    least = scored.agg(F.percentile_approx("score", 1 - share, 1000)).first()[0]
    return scored.where(F.col("score") >= F.lit(least))


def document_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four of five documents.

    Documents with a score of 0.3 or more are predicted to be good.
    """
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held).select("doc_id", (F.col("quality") == 1).alias("good"))
    ranking = learn_ranking(docs, labels)
    scored = docs.select("doc_id", held.alias("held_out"), ranking.score(F.col("text"), at_cut=0.3).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
