"""Scoring texts with a probabilistic suffix tree over words.

The tree's root holds how often each word of the corpus occurs. Below it are contexts of one
word and more, each with counts of the words that follow it at least twice. A context is in
the tree if its following words differ enough from those of the context that is one word
shorter: their divergence, times the number of times the context was seen, must pay for the
counts that it stores. A word is scored in the longest context that the tree has for the
words before it; each context gives the weight of what it has not stored to the next shorter
one, so every distribution sums to one, and no word has a probability of zero.

The tree grows with the corpus, and no machine ever holds all of it. Texts become blocks of
word codes once. Each block sends its distinct runs of words to the tasks that count them,
shorter runs first, and gets their totals back; with these it weighs its part of each
context, and gets back which contexts are in the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from crmlake.llm.langid import held_out
from crmlake.llm.shingles import coded_words, END, gathered, mix
from crmlake.llm.storage import table
from crmlake.llm.substrings import packed_keys, unpacked_keys
from crmlake.session import stored

#: How often a word must follow a context to be stored there.
STORED = 2
#: Weight of the shorter context, in occurrences, besides what it takes over.
PRIOR = 2.0
#: Bytes of text in a block.
BLOCK = 8 << 20


def packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed, all lowest bytes first."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    """The numbers that ``packed`` compressed."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def word_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """Texts as word codes: one row for each block, with its distinct words and how many it trains on."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows in gathered(batches, BLOCK):
            words, codes, counts = coded_words(rows.column("text"))
            codes = np.insert(codes, np.cumsum(counts), len(words))
            words, counts = np.append(words, END), counts + 1
            learned = rows.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.schema.field("doc_id").type)),
                    pa.array([packed(counts.astype(np.int64))], pa.binary()),
                    pa.array([learned.tobytes()], pa.binary()),
                    pa.array([packed(codes.astype(np.uint32))], pa.binary()),
                    pa.array([words.tobytes()], pa.binary()),
                    pa.array([int(counts[learned].sum())]),
                ],
                ["block", "doc_ids", "counts", "learned", "codes", "words", "n_seen"],
            )
            block += 1

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    schema = f"block long, doc_ids array<{key}>, counts binary, learned binary, codes binary, words binary, n_seen long"
    return stored(rows.mapInArrow(code, schema), "word-blocks")


class Runs:
    """The runs of 1, 2 and more words of one block, with the ``totals`` over all blocks of the first ``known`` lengths.

    ``names[k]`` are the distinct keys of runs of k + 1 words, and ``at[k]`` is the place among
    them of the run that ends at each word.
    """

    def __init__(self, row: dict, totals: np.ndarray, known: int):
        self.counts = unpacked(row["counts"], np.int64)
        self.learned = np.repeat(np.frombuffer(row["learned"], bool), self.counts)
        self.place = np.arange(len(self.learned)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        words, codes = np.frombuffer(row["words"], np.uint64), unpacked(row["codes"], np.uint32)
        names, at = np.unique(words, return_inverse=True)
        self.words = self.keys = words[codes]
        self.names, self.at, self.total = [names], [at.astype(np.int32)[codes]], []
        for k in range(known):
            if k:
                self.lengthen()
            mine, totals = np.split(totals, [len(self.names[k])])
            self.total.append(np.append(mine, 0))

    def lengthen(self) -> None:
        """Add the runs that are one word longer.

        One that occurs ``STORED`` times has two parts that do, so others are left out.
        """
        k = len(self.names)
        fit = self.place[1:] >= k
        if k > 1:
            often = self.total[k - 1][self.at[k - 1]] >= STORED
            fit &= often[1:] & often[:-1]
        i = np.flatnonzero(fit) + 1
        self.keys = np.append(self.keys[:1], mix(self.keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[1:]))
        names, found = np.unique(self.keys[i], return_inverse=True)
        at = np.full(len(self.words), len(names), np.int32)
        at[i] = found
        self.names.append(names)
        self.at.append(at)

    def seen(self, k: int) -> np.ndarray:
        """How often the block trains on each run of k + 1 words."""
        return np.bincount(self.at[k][self.learned], minlength=len(self.names[k]) + 1)[:-1]

    def followed(self, k: int) -> np.ndarray:
        """Places of the words that follow a context of ``k`` words which may be in the tree."""
        return np.flatnonzero((self.place[1:] >= k) & (self.total[k - 1][self.at[k - 1][:-1]] >= STORED)) + 1

    def asked(self, k: int) -> np.ndarray:
        """Whether each run of ``k`` words is a context that may be in the tree."""
        asked = np.zeros(len(self.names[k - 1]), bool)
        asked[self.at[k - 1][self.followed(k) - 1]] = True
        return asked

    def weigh(self, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's part of what each context of ``k`` words stores, and of what that gains over its cost."""
        i = self.followed(k)
        i = i[self.learned[i] & (self.total[k][self.at[k][i]] >= STORED)]
        context, both = self.at[k - 1][i - 1], self.total[k][self.at[k][i]]
        shorter = self.total[k - 2][self.at[k - 2][i - 1]] if k > 1 else n
        gain = np.log(both / self.total[k - 1][context]) - np.log(self.total[k - 1][self.at[k - 1][i]] / shorter)
        # Each stored word costs the same, and is met as often as it was counted.
        gain -= 0.5 * np.log(n) / both
        size = len(self.names[k - 1])
        return np.bincount(context, minlength=size), np.bincount(context, weights=gain, minlength=size)


def dealt(block: int, length: int, keys: np.ndarray, seen: np.ndarray, worth: np.ndarray | None, n_buckets: int) -> pa.RecordBatch:
    """What a block knows of runs of ``length`` words, by ascending keys, cut into the buckets of that length."""
    edges = np.array([(b << 32) // n_buckets for b in range(n_buckets + 1)], np.uint64)
    cuts = np.searchsorted(keys >> np.uint64(32), edges)
    full = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[b], cuts[b + 1]) for b in full]
    keys = keys >> np.uint64(5)  # 59 bits tell runs apart, and their differences fit five bytes
    return pa.RecordBatch.from_arrays(
        [
            pa.array((full + (length - 1) * n_buckets).astype(np.int32)),
            pa.array(np.full(len(full), block)),
            pa.array([packed_keys(keys[p]) for p in parts], pa.binary()),
            pa.array([packed(seen[p]) for p in parts], pa.binary()),
            pa.array([None if worth is None else packed(worth[p]) for p in parts], pa.binary()),
        ],
        ["bucket", "block", "keys", "seen", "worth"],
    )


DEALT = "bucket int, block long, keys binary, seen binary, worth binary"


def add_up(parts: DataFrame) -> DataFrame:
    """Totals over all blocks, sent back to each block, by bucket.

    A total is 0 if there is a ``worth`` and it does not add up to more than 0. The first
    row of each bucket has the number of distinct keys that occur at all.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def totals() -> pa.RecordBatch:
            lists = [unpacked_keys([row["keys"]], np.uint64) for row in held]
            cuts = np.cumsum([len(part) for part in lists])[:-1]
            names, at = np.unique(np.concatenate(lists), return_inverse=True)
            total = np.bincount(at, weights=np.concatenate([unpacked(row["seen"], np.int64) for row in held])).astype(np.int64)
            distinct = np.count_nonzero(total)
            if held[0]["worth"] is not None:
                worth = np.bincount(at, weights=np.concatenate([unpacked(row["worth"], np.float32) for row in held]))
                total[worth <= 0] = 0
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([row["block"] for row in held]),
                    pa.array(np.full(len(held), bucket, np.int32)),
                    pa.array([packed(part) for part in np.split(total[at], cuts)], pa.binary()),
                    pa.array([distinct] + [0] * (len(held) - 1), pa.int64()),
                ],
                ["block", "bucket", "totals", "distinct"],
            )

        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    if held:
                        yield totals()
                    bucket, held = row["bucket"], []
                held.append(row)
        if held:
            yield totals()

    parts = parts.repartition("bucket").sortWithinPartitions("bucket")
    return stored(parts.mapInArrow(merge, "block long, bucket int, totals binary, distinct long"), "run-totals")


def with_answers(blocks: DataFrame, *answers: DataFrame) -> DataFrame:
    """Rows of each block in one place: the answers in order, each by bucket, then the texts."""
    columns = [f for f in blocks.schema if f.name not in ("block", "n_seen")]
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in columns]
    both = blocks.select("block", F.lit(len(answers)).alias("kind"), F.lit(0).alias("bucket"), F.lit(None).cast("binary").alias("totals"), *[f.name for f in columns])
    for kind, answer in enumerate(answers):
        both = both.union(answer.select("block", F.lit(kind), "bucket", "totals", *none))
    return both.repartition("block").sortWithinPartitions("block", "kind", "bucket")


def answered(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each block of ``with_answers``, the totals of its runs, and the answers after the first ``depth``."""
    totals, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for at in range(len(batch)):
            row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
            if row["totals"] is not None:
                (totals if row["kind"] < depth else others).append(unpacked(row["totals"], np.int64))
                continue
            yield row, np.concatenate(totals), np.concatenate(others)
            totals, others = totals[:1], others[:1]


def refine(shorter: np.ndarray, count: np.ndarray, seen: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Probabilities in contexts seen ``seen`` times that store ``held`` of these, from those in the shorter ones."""
    return (np.where(count >= STORED, count, 0) + (seen - held + PRIOR) * shorter) / (seen + PRIOR)


def score_texts(docs: DataFrame, learn: Column, depth: int = 2) -> DataFrame:
    """Log10 probability of each text under a tree learned from the rows where ``learn`` holds.

    Contexts have up to ``depth`` words. Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (single words, one
    added to each count) and ``score`` (the tree). Tokens are runs of anything but ASCII
    white space, A-Z lower-cased, and one end of text; a null or empty text has the end
    alone. Repeated rows are scored each, and other columns are ignored. If nothing is
    learned, all tokens are unknown and score 0.
    """
    blocks = word_blocks(docs, learn)
    n, n_blocks = blocks.agg(F.coalesce(F.sum("n_seen"), F.lit(0)), F.count("*")).first()
    # No bucket holds much more than a block, however many blocks there are.
    n_buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_blocks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs = Runs(row, np.zeros(0, np.int64), 0)
                runs.lengthen()
                for k in range(2):
                    yield dealt(row["block"], k + 1, runs.names[k], runs.seen(k), None, n_buckets)

    def count_longer(known: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, total, _ in answered(batches, depth):
            runs = Runs(row, total, known)
            runs.lengthen()
            yield dealt(row["block"], known + 1, runs.names[known], runs.seen(known), None, n_buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, total, _ in answered(batches, depth):
            runs = Runs(row, total, depth + 1)
            for k in range(1, depth + 1):
                asked, (held, worth) = runs.asked(k), runs.weigh(k, n)
                yield dealt(row["block"], k, runs.names[k - 1][asked], held[asked], worth[asked].astype(np.float32), n_buckets)

    texts = blocks.drop("doc_ids")
    totals = [add_up(texts.select("block", "counts", "learned", "codes", "words").mapInArrow(count, DEALT))]
    distinct = totals[0].where(F.col("bucket") < n_buckets).agg(F.sum("distinct")).first()[0] or 0
    for known in range(2, depth + 1):
        totals.append(add_up(with_answers(texts, *totals).mapInArrow(partial(count_longer, known), DEALT)))
    contexts = add_up(with_answers(texts, *totals).mapInArrow(weigh, DEALT))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, total, answer in answered(batches, depth):
            runs = Runs(row, total, depth + 1)
            known = runs.total[0][runs.at[0]]
            base = (known + 1) / (n + distinct + 1)
            best = base.copy()
            for k in range(1, depth + 1):
                asked = runs.asked(k)
                held = np.zeros(len(asked), np.int64)
                held[asked], answer = np.split(answer, [np.count_nonzero(asked)])
                i = runs.followed(k)
                i = i[held[runs.at[k - 1][i - 1]] > 0]
                context = runs.at[k - 1][i - 1]
                best[i] = refine(best[i], runs.total[k][runs.at[k][i]], runs.total[k - 1][context], held[context])
            starts = np.cumsum(runs.counts) - runs.counts
            sums = [np.add.reduceat(x, starts) for x in ((known > 0).astype(np.int64), np.log10(base), np.log10(best))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], kind), pa.array(runs.counts), *map(pa.array, sums)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    kind = to_arrow_type(docs.schema["doc_id"].dataType)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    return with_answers(blocks, *totals, contexts).mapInArrow(score, schema).withColumn("train_tokens", F.lit(n).cast("long"))


def document_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from six of seven."""
    fold = held_out(F.col("doc_id"), 7)
    found = score_texts(table(spark, folder, "documents").select("doc_id", "text"), ~fold)
    return found.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
