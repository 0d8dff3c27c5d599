"""Language identification by a small convolutional network over bytes.

The network reads windows of 256 UTF-8 bytes. Filters of two, three and four bytes slide
over the window, each filter keeps its strongest response, and a softmax layer turns the
responses into one probability per language. It is trained here in numpy on labelled text.
A text's language is the one with the highest mean probability over all its windows.

A filter is a table with one weight per byte value and offset, so a response is a sum of
table entries; for prediction the tables of neighbouring offsets are merged into one over
byte pairs, which halves the look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.storage import table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows scored at a time, so that their responses fit into a processor's cache.
BLOCK = 128
UNKNOWN = "und"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Network:
    languages: list[str]
    filters: list[np.ndarray]  #: one (width, 256, FILTERS) table for each width
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter, and where it was found."""
        best, places = [], []
        for kernel in self.filters:
            span = windows.shape[1] - len(kernel) + 1
            response = sum(np.take(kernel[j], windows[:, j : j + span], axis=0) for j in range(len(kernel)))
            at = response.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(response, at[:, None, :], axis=1)[:, 0])
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1)

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """A fast function from windows to probabilities."""
        steps = []
        for kernel in self.filters:
            pairs = [(kernel[j][:, None] + kernel[j + 1][None]).reshape(-1, FILTERS) for j in range(0, len(kernel) - 1, 2)]
            steps.append((len(kernel), pairs, kernel[-1] if len(kernel) % 2 else None))

        def probabilities(windows: np.ndarray) -> np.ndarray:
            out = []
            for start in range(0, len(windows), BLOCK):
                x = windows[start : start + BLOCK]
                codes = x[:, :-1].astype(np.uint16) << 8 | x[:, 1:]
                best = []
                for width, pairs, single in steps:
                    span = x.shape[1] - width + 1
                    response = np.take(pairs[0], codes[:, :span], axis=0)
                    for j, pair in enumerate(pairs[1:], start=1):
                        response += np.take(pair, codes[:, 2 * j : 2 * j + span], axis=0)
                    if single is not None:
                        response += np.take(single, x[:, width - 1 : width - 1 + span], axis=0)
                    best.append(response.max(axis=1))
                out.append(_softmax(np.maximum(np.concatenate(best, axis=1) + self.bias, 0) @ self.weights + self.offset))
            return np.concatenate(out)

        return probabilities


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``; the last row is filled up with spaces."""
    rows = max(1, -(-len(text) // WINDOW))
    padded = np.full(rows * WINDOW, 32, np.uint8)
    padded[: len(text)] = LOWER[np.frombuffer(text, np.uint8)]
    return padded.reshape(rows, WINDOW)


def train_network(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 5) -> Network:
    """Fit the network to labelled texts by Adam on the cross-entropy of their windows."""
    names = sorted(set(languages))
    cut = [windows_of(t.encode()) for t in texts]
    x = np.concatenate(cut)
    y = np.repeat([names.index(n) for n in languages], [len(c) for c in cut])
    rng = np.random.default_rng(seed)
    width = FILTERS * len(WIDTHS)
    net = Network(
        names,
        [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(width, np.float32),
        rng.normal(0, 0.3, (width, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    parts = [*net.filters, net.bias, net.weights, net.offset]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), 64):
            rows = order[start : start + 64]
            best, places = net.pooled(x[rows])
            hidden = np.maximum(best + net.bias, 0)
            error = _softmax(hidden @ net.weights + net.offset)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            slopes = []
            for k, kernel in enumerate(net.filters):
                slope = np.zeros_like(kernel)
                mine = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(len(kernel)):
                    seen = np.take_along_axis(x[rows], places[:, mine] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)), back[:, mine])
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for part, slope, mean, square in zip(parts, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                part -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, per_language: int = 1000, chars: int = 600) -> Network | None:
    """Train on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``per_language`` texts of each language are drawn by a hash of their id, and
    ``chars`` characters from a place in the text that the hash also decides. Rows with a
    null text or language are ignored. None if nothing is left to learn from.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.coalesce(*[F.when(F.col("lang") == name, per_language / n) for name, n in sizes.items()])
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    sample = known.where(draw < share).select("doc_id", F.substr("text", start.cast("int"), F.lit(chars)).alias("text"), "lang")
    rows = sample.orderBy("doc_id", "text").collect()
    return train_network([r.text for r in rows], [r.lang for r in rows]) if rows else None


def language(net: Network | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (its mean probability, 0 to 1) of each whole text.

    A null text, one without a letter, and any text when there is no network are ``und``
    with score 0. Equal probabilities go to the alphabetically first language.
    """
    if net is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        probabilities = net.scorer()
        for texts in batches:
            found = []
            for text in texts:
                if text.is_valid:
                    mean = sum(
                        probabilities(windows_of(part)).sum(axis=0) for part in _pieces(text.as_buffer())
                    )
                    found.append(mean / mean.sum())
                else:
                    found.append(np.zeros(len(net.languages)))
            score = np.array(found, dtype=np.float64).reshape(-1, len(net.languages))
            names = np.array(net.languages, dtype=object)[score.argmax(axis=1)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score.max(axis=1))], ["lang", "score"])

    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    read = predict(text)
    return F.struct(
        F.when(has_letter, read["lang"]).otherwise(UNKNOWN).alias("lang"),
        F.when(has_letter, read["score"]).otherwise(0.0).alias("score"),
    )


def least_score(net: Network, labelled: DataFrame, missed: float = 0.001) -> float:
    """The score that all but a share of ``missed`` of the rightly recognised texts reach.

    ``labelled`` should be texts that the network has not learned from; all of them are
    scored. 0 if none is recognised.
    """
    known = labelled.where("text is not null and lang is not null")
    scored = known.select("lang", language(net, F.col("text")).alias("found"))
    # A filter on what was found would run the network twice on each text.
    right = F.when(F.col("lang") == F.col("found.lang"), F.col("found.score"))
    return scored.agg(F.percentile_approx(right, missed, 100_000)).first()[0] or 0.0


def _pieces(text: pa.Buffer, size: int = WINDOW << 12) -> Iterator[bytes]:
    """A text in pieces of whole windows, so that a very long one needs little memory."""
    for start in range(0, max(1, text.size), size):
        yield text.slice(start, min(size, text.size - start)).to_pybytes()


def held_out(key: Column, parts: int) -> Column:
    """True for the fold of rows that models must not learn from."""
    return F.crc32(key.cast("string")) % parts == 2


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = held_out(F.col("doc_id"), 4)
    net = learn_languages(docs.where(~fold))
    found = docs.select("doc_id", fold.alias("held_out"), language(net, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
