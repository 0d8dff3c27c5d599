"""Benchmark items that leaked into documents, copied or slightly changed.

Each item is compared with the windows of a document that have as many words as the item.
Windows and items get a SimHash: 64 bits, each the sign of a sum over the window's word
shingles, so that similar windows differ in few bits. The fingerprints are looked up in a
multi-index: split into four blocks of 16 bits, two fingerprints within ``RADIUS`` bits
agree in one block up to a quarter of the radius, and a table of the block values that occur
lists their items. What the index finds within the radius is then verified on the
shingles themselves, weighted by how often they occur.

A window can only reach the threshold if most of its shingles are shingles of the
benchmark. That rules out nearly all windows before they need a fingerprint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from crmlake.llm.shingles import chunks, mix, shingle_hashes, word_hashes
from crmlake.llm.storage import table

#: Two windows with a weighted similarity of 0.8 differ in about 9 bits of 64; in more than
#: 23 less than once in 100,000 pairs.
RADIUS = 23
BLOCKS = 4
#: Words of benchmark items that are looked for at a time; larger benchmarks take more passes.
ITEM_WORDS = 2_000_000


def simhash(shingles: np.ndarray) -> int:
    """64-bit fingerprint of a bag of shingle hashes; repeated shingles weigh more."""
    bits = np.unpackbits(mix(shingles).view(np.uint8)).reshape(-1, 64)
    ones = 2 * bits.sum(axis=0, dtype=np.int64) >= len(bits)
    return int(np.packbits(ones).view(np.uint64)[0])


class HammingIndex:
    """Fingerprints by the values of their 16-bit blocks."""

    def __init__(self, prints: list[int], radius: int = RADIUS):
        self.prints = np.array(prints, np.uint64)
        self.radius = radius
        self.tables = [self._table(block) for block in range(BLOCKS)]

    def _table(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints sorted by block value, the values that occur, and where each of them starts."""
        values = self._block(self.prints, block)
        order = np.argsort(values, kind="stable")
        held, starts = np.unique(values[order], return_index=True)
        return order, held, np.append(starts, len(order))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return (prints >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.uint16)

    def near(self, print_: int) -> np.ndarray:
        """All fingerprints within the radius."""
        found = [np.empty(0, np.int64)]
        for block, (order, held, starts) in enumerate(self.tables):
            differing = np.bitwise_count(held ^ self._block(np.array([print_], np.uint64), block))
            # Within the radius some block differs in no more bits than this.
            found += [order[starts[v] : starts[v + 1]] for v in np.flatnonzero(differing <= self.radius // BLOCKS)]
        close = np.unique(np.concatenate(found))
        return close[np.bitwise_count(self.prints[close] ^ np.uint64(print_)) <= self.radius]


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags: least counts over greatest counts."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class Benchmark:
    """The items of a benchmark, ready to be looked for in texts."""

    def __init__(self, ids: list, texts: list[str], shingle: int, threshold: float):
        words, counts = word_hashes(pa.array(texts, pa.string()))
        hashes, n = shingle_hashes(words, counts, shingle)
        self.ids, self.counts, self.shingle, self.threshold = ids, counts, shingle, threshold
        parts = np.split(hashes, np.cumsum(n)[:-1])
        self.bags = [Counter(part.tolist()) for part in parts]
        self.index = {}  # items of one length share an index
        for length in np.unique(counts[counts > 0]).tolist():
            rows = np.flatnonzero(counts == length)
            self.index[length] = rows, HammingIndex([simhash(parts[row]) for row in rows])
        self.known = np.unique(hashes)
        self.sizes = {min(n, shingle) for n in self.index}  # of shingles, in words
        self.lengths: dict[int, set[int]] = {}  # of the items that hold a shingle
        for row, part in enumerate(parts):
            for value in part.tolist():
                self.lengths.setdefault(value, set()).add(int(counts[row]))

    def search(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """Best window of each leaked item in many texts: text, item, similarity and first word."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for size in self.sizes:
            hashes, n = shingle_hashes(words, counts, size)
            held = np.flatnonzero(self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes)
            ends = np.cumsum(n)
            places: dict[tuple[int, int], list[int]] = {}
            for text, at in zip(np.searchsorted(ends, held, side="right").tolist(), held.tolist()):
                for length in self.lengths[int(hashes[at])]:
                    if min(length, self.shingle) == size and length <= counts[text]:
                        places.setdefault((text, length), []).append(at)
            for (text, length), at in places.items():
                start = int(ends[text] - n[text])
                for row, alike, first in self._compare(hashes[start : ends[text]], np.array(at) - start, length, length - size + 1):
                    if alike > best.get((text, row), (0.0, 0))[0]:
                        best[text, row] = alike, first
        for (text, row), (alike, first) in sorted(best.items()):
            yield text, row, alike, first

    def _compare(self, hashes: np.ndarray, held: np.ndarray, length: int, n: int) -> Iterator[tuple[int, float, int]]:
        """Windows of ``n`` shingles that are similar to an item of ``length`` words.

        ``held`` are the places of shingles that such items have.
        """
        rows, index = self.index[length]
        seen = np.concatenate([[0], np.cumsum(np.bincount(held, minlength=len(hashes)))])
        # To reach the threshold, that share of the window must be shingles of such items.
        for first in np.flatnonzero(seen[n:] - seen[:-n] >= self.threshold * n).tolist():
            window = hashes[first : first + n]
            for row in rows[index.near(simhash(window))].tolist():
                alike = similarity(self.bags[row], Counter(window.tolist()))
                if alike >= self.threshold:
                    yield row, alike, first


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of each leaked item.

    An item leaked into a document if a window of as many words as the item has a weighted
    similarity of ``threshold`` or more over ``shingle``-word shingles, ignoring the case of
    A-Z; the most similar window is given, the first of equals. Items of fewer words than a
    shingle are matched whole. Null or empty items and texts match nothing; repeated items
    and rows are reported each. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").orderBy("item_id", "text")
    key, item = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {key}, item_id {item}, similarity double, first_word long, n_words long"
    item_kind = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(schema)])
    for block in _blocks(items.toLocalIterator()):
        listed = spark.sparkContext.broadcast(([r.item_id for r in block], [r.text for r in block]))

        def search(batches: Iterator[pa.RecordBatch], listed=listed) -> Iterator[pa.RecordBatch]:
            sought = Benchmark(*listed.value, shingle, threshold)
            for batch in batches:
                kinds = [batch.schema.field("doc_id").type, item_kind, pa.float64(), pa.int64(), pa.int64()]
                for start, texts in chunks(batch.column("text")):
                    rows = [
                        (batch.column("doc_id")[start + text].as_py(), sought.ids[row], alike, first, int(sought.counts[row]))
                        for text, row, alike, first in sought.search(*word_hashes(texts))
                    ]
                    if rows:
                        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def _blocks(items: Iterator) -> Iterator[list]:
    """Items in runs of about ``ITEM_WORDS`` words."""
    block, words = [], 0
    for row in items:
        block.append(row)
        words += row.text.count(" ") + 1
        if words >= ITEM_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def leaked_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
