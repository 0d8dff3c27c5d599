"""Near-duplicate texts by similarity sketches.

Two texts are linked if their sets of word shingles are at least as similar as a threshold
(shared shingles over all shingles). The search has three steps:

1. Texts with the same set of shingles become one, so that masses of copies cost one text.
2. Each remaining text gets a sketch. Texts whose sketches agree in a whole band meet in a
   bucket; buckets with the same texts as another are dropped.
3. The texts of a bucket are compared on their full sets. Sketches rule out pairs that are
   far from the threshold, and pairs that are already connected are skipped, so only links
   that connect something leave the task.

A large bucket is cut into blocks, and each pair of blocks is compared in a task of its
own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.shingles import chunks, mix, shingle_sets
from crmlake.llm.storage import table
from crmlake.operators.graph import components
from crmlake.session import stored

#: A sketch has BANDS * ROWS coordinates. Texts with a similarity of 0.8 share no whole
#: band, and so are missed, with a probability of 0.0004; at 0.85 it is 0.00001.
BANDS, ROWS = 20, 5
#: Sketches of two texts agree in a share of coordinates that is this much below their
#: similarity with a probability below one in a million.
SLACK = 0.18
#: Texts in a block of a large bucket.
BLOCK = 200
EMPTY = np.uint64(2**64 - 1)


def sketches(hashes: np.ndarray, counts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Fast similarity sketches of many sets: one row of ``size`` coordinates per set.

    In each of the first ``size`` rounds every element throws one hash value into a hashed
    bin, and a bin keeps the least value of the earliest round that reached it. Round
    ``size + b`` throws all elements into bin ``b``, so that every bin of a non-empty set
    is full after 2 * ``size`` rounds. Large sets need one round or two. The share of equal
    coordinates of two sketches estimates the sets' similarity, as closely as that many
    independent hash functions would. A set without elements keeps ``EMPTY`` everywhere.
    """
    bins = np.full(len(counts) * size, EMPTY)
    owner = np.repeat(np.arange(len(counts)), counts)
    for turn in range(2 * size):
        thrown = mix(hashes ^ mix(np.array([turn + 1], np.uint64)))
        if turn < size:
            bin_ = ((thrown >> np.uint64(48)) * np.uint64(size) >> np.uint64(16)).astype(np.int64)
        else:
            bin_ = turn - size
        value = (thrown & np.uint64(2**48 - 1)) | np.uint64(turn << 48)
        np.minimum.at(bins, owner * size + bin_, value)
        open_ = (bins.reshape(-1, size) == EMPTY).any(axis=1)
        left = open_[owner]
        hashes, owner = hashes[left], owner[left]
        if not len(hashes):
            break
    return bins.reshape(-1, size)


def text_marks(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set, and one hash for each band."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column("text")):
                hashes, counts = shingle_sets(texts, shingle)
                sketch = sketches(hashes, counts).reshape(-1, BANDS, ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), sketch.shape[:2])
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + sketch[:, :, row])
                sets = np.split(hashes, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array(counts.astype(np.int64)),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.FixedSizeListArray.from_arrays(bands.ravel().view(np.int64), BANDS).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(mark, f"doc_id {key}, n_shingles long, digest binary, bands array<long>")


def link_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts of a block that are similar enough, directly or in a chain."""
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    sketch = sketches(np.concatenate(sets), sizes) if len(sets) > 4 else None
    links = []
    for a in range(len(sets) - 1):
        near = root[a + 1 :] != root[a]
        # The smaller set must hold enough elements to reach the threshold.
        near &= 100 * np.minimum(sizes[a], sizes[a + 1 :]) >= percent * np.maximum(sizes[a], sizes[a + 1 :])
        if sketch is not None:
            near[near] = (sketch[a + 1 :][near] == sketch[a]).mean(axis=1) >= percent / 100 - SLACK
        for b in np.flatnonzero(near) + a + 1:
            if root[a] != root[b]:
                both = np.concatenate([sets[a], sets[b]])
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                if 100 * shared >= percent * (len(both) - shared):
                    links.append((a, int(b)))
                    root[root == root[b]] = root[a]
    return links


def link_similar(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    Texts are linked if ``percent`` % or more of the distinct ``shingle``-word shingles
    that one of them has are in both; ``component_id`` is the smallest ``doc_id`` that links
    reach; a row without an id only gets that of its group. Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    of fewer words has one shingle, the whole sequence; a null or empty text, and one
    without words, has none and is linked with nothing. ``docs`` has ``doc_id`` and
    ``text``; other columns are ignored, and repeated rows give repeated rows.
    """
    marks = stored(text_marks(docs, shingle), "text-marks")
    # Rows without shingles stay alone.
    sets = marks.where("n_shingles > 0").groupBy("digest")
    alike = sets.agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    banded = stored(alike.select("first", F.explode("bands").alias("band")), "text-bands")
    buckets = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("first")).alias("texts"))
    buckets = buckets.where("n > 1").groupBy("n", "texts").agg(F.min("band").alias("band"))
    # Of a bucket with k blocks, block i meets itself and each other block once.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = banded.join(buckets, "band").select(
        "first", "band", blocks.alias("k"), F.pmod(F.xxhash64(F.lit(7), "first"), blocks).cast("int").alias("i")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("k") - 1))
    cells = cells.withColumn("j", other).select(
        F.col("first").alias("doc_id"), F.xxhash64("band", F.least("i", "j"), F.greatest("i", "j")).alias("cell")
    )
    texts = cells.join(docs.select("doc_id", "text"), "doc_id").repartition("cell").sortWithinPartitions("cell", "doc_id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, held = None, [], []

        def linked() -> pa.RecordBatch:
            found = link_block(held, percent)
            ends = [pa.array([ids[pair[side]] for pair in found], kind) for side in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for start, texts in chunks(batch.column("text")):
                hashes, counts = shingle_sets(texts, shingle)
                parts = np.split(hashes, np.cumsum(counts)[:-1])
                keys = batch.column("cell").slice(start, len(texts)).to_pylist()
                names = batch.column("doc_id").slice(start, len(texts)).to_pylist()
                for key, name, part in zip(keys, names, parts):
                    if key != cell:
                        if len(held) > 1:
                            yield linked()
                        cell, ids, held = key, [], []
                    ids.append(name)
                    held.append(part)
        if len(held) > 1:
            yield linked()

    key = docs.schema["doc_id"].dataType.simpleString()
    found = components(texts.mapInArrow(link, f"a {key}, b {key}"))
    found = found.withColumnRenamed("node", "first")
    groups = alike.select("digest", "first").join(found, "first", "left")
    groups = groups.select("digest", F.coalesce("component", "first").alias("component"))
    return marks.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(
        groups, "digest", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the first of each is kept."""
    found = link_similar(table(spark, folder, "documents"), percent=85, shingle=3)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
