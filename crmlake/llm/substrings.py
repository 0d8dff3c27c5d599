"""Removal of long passages that an earlier document already has.

A byte goes if it lies in a run of ``length`` bytes that also starts in an earlier document.
Which runs do, the longest previous factors tell: for each position, the longest string that
starts there and at a position of an earlier document. In the order of suffixes, the previous
and the next one from a smaller document are the two that can have it.

The suffix arrays are built over small parts of the corpus that are certain to hold all
matches:

1. The windows of ``length`` bytes are keyed by their least hash over short grams. Equal
   windows have equal keys, and neighbouring windows mostly share theirs, so a document is
   a chain of short segments, each with one key.
2. Keys are counted across documents, as packed arrays. Only segments whose key occurs
   elsewhere can match, and only they are gathered, by key. Where very many documents have a
   key, its segments are cut and gathered by the second-least hash as well.
3. The segments of a key stand in the order of their documents, and their suffixes are sorted
   to a depth of ``length`` bytes. A segment that equals one of an earlier document needs no
   sorting: all of it is a match. So a block of texts sends each segment once.

Documents travel in compressed blocks with all their columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crmlake.llm.shingles import chunks, mix
from crmlake.llm.storage import table

#: Bytes of the hashed grams; a window's key is the least of its grams' hashes.
GRAM = 16
#: Bytes of text in a block, of text keyed at a time, and of segments compared at a time.
BLOCK, PIECE, SORTED = 4 << 20, 1 << 20, 1 << 20
#: Windows written out and sorted at a time; each takes some hundred bytes.
WINDOWS = 1 << 17
LOW = np.uint64(2**32 - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)
SEGMENTS = pa.schema({"key": pa.int64(), "doc_id": pa.int64(), "block": pa.int64(), "place": pa.int64(), "bytes": pa.binary(), "size": pa.int32()})
CUT = "struct<kept: {}, removed: long, spans: long>"


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending numbers as compressed differences, all lowest bytes first."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, keys.itemsize).T.tobytes(), 1)


def unpacked_keys(lists: list[bytes], dtype: type) -> np.ndarray:
    """The numbers of several lists that ``packed_keys`` made."""
    found = [np.zeros(0, dtype)]
    for data in lists:
        planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
        found.append(np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype))
    return np.concatenate(found)


def packed_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def rows_of(block: pa.Table) -> pa.RecordBatch:
    """The rows that ``packed_rows`` packed into a block."""
    with pa.ipc.open_stream(block.column("rows")[0].as_buffer()) as rows:
        return rows.read_next_batch()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends."""
    binary = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    buffer = binary.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` = 16 bytes at each position (those at the end reach into padding)."""
    padded = np.zeros(len(data) + 32, np.uint8)
    padded[: len(data)] = data
    eights = np.empty(len(data) + 16, np.uint64)
    for at in range(8):
        view = padded[at : at + (len(data) + 23 - at) // 8 * 8].view("<u8")
        into = eights[at::8]
        into[:] = view[: len(into)]
    return mix(eights[: len(data)] * ODD + eights[8 : len(data) + 8])


def keyed_windows(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All windows inside texts, piece by piece; a long text fills many pieces.

    Of each piece comes its place and the hashes of its grams, and of each window in it the
    text, the first byte, and the key.
    """
    span = length - GRAM + 1
    for start in range(0, len(data), PIECE):
        grams = gram_hashes(data[start : start + PIECE + length])
        least, reach = grams.copy(), 1
        while reach < span:
            step = min(reach, span - reach)
            least[:-step] = np.minimum(least[:-step], least[step:])
            reach += step
        at = np.arange(start, min(start + PIECE, len(data)))
        owner = np.searchsorted(starts, at, side="right") - 1
        inside = at + length <= starts[owner + 1]
        at, owner = at[inside], owner[inside]
        yield start, grams, owner, at, mix(least[at - start])


def split_keys(at: np.ndarray, keys: np.ndarray, grams: np.ndarray, length: int) -> np.ndarray:
    """Keys that also depend on each window's second-least gram hash. ``at`` counts from the first of ``grams``."""
    found = np.empty(len(at), np.uint64)
    for start in range(0, len(at), 1 << 15):
        part = slice(start, start + (1 << 15))
        held = grams[at[part, None] + np.arange(length - GRAM + 1)]
        held[held == held.min(axis=1)[:, None]] = np.uint64(2**64 - 1)
        found[part] = mix(keys[part] * ODD + held.min(axis=1))
    return found


def runs(owner: np.ndarray, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring windows with one key."""
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(at))[: len(first)] - 1


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the place of the nearest smaller one before it, or -1."""
    values = np.append(values.min(initial=0) - 1, values)
    found = np.arange(-1, len(values) - 1)
    found[0] = 0
    left = np.flatnonzero(values[found] >= values)[1:]
    while len(left):
        # All between a place and the one found for it so far are no smaller.
        found[left] = found[found[left]]
        left = left[values[found[left]] >= values[left]]
    return found[1:] - 1


def previous_factors(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """How many bytes each of ``windows`` shares, from its start, with one of a smaller document.

    ``windows`` are in the order of suffixes. Of those from smaller documents, the previous
    and the next one share most.
    """
    longest = np.zeros(len(docs), np.int64)
    after = len(docs) - 1 - previous_smaller(docs[::-1])[::-1]
    for other in (previous_smaller(docs), after):
        has = np.flatnonzero((other >= 0) & (other < len(docs)))
        same = windows[has] == windows[other[has]]
        shared = np.where(same.all(axis=1), windows.shape[1], same.argmin(axis=1))
        longest[has] = np.maximum(longest[has], shared)
    return longest


def window_hashes(data: np.ndarray, inside: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the windows that start where ``inside`` is true, piece by piece."""
    for start in range(0, len(data), PIECE):
        grams = gram_hashes(data[start : start + PIECE + length])
        at = np.flatnonzero(inside[start : start + PIECE])
        hashes = np.zeros(len(at), np.uint64)
        for step in [*range(0, length - GRAM, GRAM), length - GRAM]:
            hashes = mix(hashes * ODD + grams[at + step])
        yield at + start, hashes


def repeated_windows(data: np.ndarray, inside: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Ascending places of windows that may occur more than once, in groups that share no window.

    Equal windows have equal hashes, and the hash decides on the group. A window whose hash
    occurs once has no match.
    """
    turns = max(1, len(data) // SORTED)
    for turn in range(turns):
        found = []
        for at, hashes in window_hashes(data, inside, length):
            mine = hashes % np.uint64(turns) == turn if turns > 1 else slice(None)
            found.append((at[mine], hashes[mine]))
        at, hashes = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(hashes)
        same = np.zeros(len(at) + 1, bool)
        same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
        again = np.sort(order[same[1:] | same[:-1]])
        groups = -(-len(again) // WINDOWS)
        group = (hashes[again] >> np.uint64(32)) % np.uint64(max(1, groups))
        for number in range(groups):
            yield at[again[group == number]]


def earlier_matches(parts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``parts`` that a part of a smaller document also has. ``docs`` ascend.

    Returns runs of such windows: part, first byte, end. However long the parts are, only
    some windows are written out and sorted at a time.
    """
    ends = np.cumsum([len(part) for part in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    inside = np.ones(len(data), bool)
    for step in range(1, length):
        inside[ends - step] = False
    views = np.lib.stride_tricks.sliding_window_view(data, length)
    hit = np.zeros(len(data) + 1, bool)
    for places in repeated_windows(data, inside, length):
        known = places[:0]
        for start in range(0, len(places), 2 * WINDOWS):
            at = np.append(known, places[start : start + 2 * WINDOWS])
            text = views[at]
            names = text.view(f"S{length}").ravel()
            suffixes = np.argsort(names, kind="stable")
            factors = previous_factors(text[suffixes], docs[np.searchsorted(ends, at, side="right")][suffixes])
            hit[at[suffixes[factors >= length]]] = True
            if start + 2 * WINDOWS < len(places):
                # For later documents, the first place of each window is enough.
                known = at[np.unique(names, return_index=True)[1]]
    # No window starts at the end of a part, so no run reaches into the next one.
    first, last = np.flatnonzero(np.diff(hit, prepend=False)).reshape(-1, 2).T
    part = np.searchsorted(ends, first, side="right")
    begin = np.append(0, ends)[part]
    return part, first - begin, last - 1 - begin + length


def text_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` in compressed blocks of rows.

    All that reads them gathers them by ``block``, so that Spark shuffles the texts once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in chunks(batch.column("text"), BLOCK):
                rows = packed_rows(batch.slice(start, len(texts)))
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([rows], pa.binary())], ["block", "rows"])
                block += 1
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(pack, "block long, rows binary")


def repeated_spans(blocks: DataFrame, length: int, hot: int) -> DataFrame:
    """``block``, ``row``, ``start``, ``end``: runs of UTF-8 bytes that earlier documents also have.

    Runs of one document can overlap.
    """
    n_buckets = 4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def coded(keys: np.ndarray) -> np.ndarray:
        """A key's bucket, and 32 bits that tell keys of a bucket apart."""
        return (keys >> np.uint64(32)) % np.uint64(n_buckets) << np.uint64(32) | keys & LOW

    def list_keys(block: pa.Table) -> pa.Table:
        held = [np.zeros(0, np.uint64)]
        for _, _, owner, at, keys in keyed_windows(*text_bytes(rows_of(block).column("text")), length):
            first, _ = runs(owner, at, keys)
            # Once for each text.
            codes, owner = coded(keys[first]), owner[first]
            order = np.lexsort((owner, codes))
            codes, owner = codes[order], owner[order]
            held.append(codes[np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))[: len(codes)]])
        codes, docs = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.searchsorted(codes >> np.uint64(32), np.arange(n_buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        columns = [
            pa.array(full.astype(np.int32)),
            pa.array(np.full(len(full), block.column("block")[0].as_py())),
            pa.array([packed_keys((codes[cuts[b] : cuts[b + 1]] & LOW).astype(np.uint32)) for b in full], pa.binary()),
            pa.array([zstandard.compress(docs[cuts[b] : cuts[b + 1]].astype(np.uint32).tobytes(), 1) for b in full], pa.binary()),
        ]
        return pa.table(columns, ["bucket", "of", "codes", "docs"])

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def repeats() -> pa.RecordBatch:
            lists = [unpacked_keys([row["codes"]], np.uint32) for row in held]
            docs = np.frombuffer(b"".join(zstandard.decompress(row["docs"]) for row in held), np.uint32)
            names, at = np.unique(np.concatenate(lists), return_inverse=True)
            total = np.bincount(at, weights=docs)
            wanted = []
            for codes, own in zip(lists, np.split(at, np.cumsum([len(codes) for codes in lists])[:-1])):
                codes = codes.astype(np.uint64) | np.uint64(bucket << 32)
                wanted.append([packed_keys(codes[total[own] > 1]), packed_keys(codes[total[own] > hot])])
            columns = [pa.array([row["of"] for row in held]), *(pa.array([w[k] for w in wanted], pa.binary()) for k in (0, 1))]
            return pa.RecordBatch.from_arrays(columns, ["of", "codes", "hot"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    if held:
                        yield repeats()
                    bucket, held = row["bucket"], []
                held.append(row)
        if held:
            yield repeats()

    def cut_segments(block: pa.Table, listed: pa.Table) -> pa.Table:
        lists = [unpacked_keys(listed.column(name).to_pylist(), np.uint64) for name in ("codes", "hot")]
        wanted = [np.append(np.sort(names), np.uint64(2**64 - 1)) for names in lists]
        rows, number = rows_of(block), block.column("block")[0].as_py()
        ids = rows.column("doc_id").cast(pa.int64())
        data, starts = text_bytes(rows.column("text"))
        found = [SEGMENTS.empty_table()]
        for piece, grams, owner, places, keys in keyed_windows(data, starts, length):
            first, last = runs(owner, places, keys)
            codes = coded(keys[first])
            among = [np.repeat(names[np.searchsorted(names, codes)] == codes, last - first + 1) for names in wanted]
            crowded = np.flatnonzero(among[1])
            keys[crowded] = split_keys(places[crowded] - piece, keys[crowded], grams, length)
            owner, places, keys = owner[among[0]], places[among[0]], keys[among[0]]
            first, last = runs(owner, places, keys)
            found.append(_segments(number, ids, data, starts, owner[first], places[first], places[last] + length, keys[first]))
        return pa.concat_tables(found)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, current, seen, doc, rank = [], 0, None, {}, None, 0

        def matches() -> pa.RecordBatch:
            part, first, end = earlier_matches([row[4] for row in held], np.array([row[5] for row in held]), length)
            blocks, places = (np.array([row[k] for row in held])[part] for k in (2, 3))
            return _spans(blocks, places + first, end - first)

        for batch in batches:
            copies = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "block", "place", "bytes", "size"))):
                key, _, block, place, text, whole = row
                if text is None:
                    copies.append((block, place, whole))
                    continue
                if key != current:
                    if size > SORTED:
                        yield matches()
                        held, size = [], 0
                    current, seen = key, {}
                if (block, place >> 32) != doc:
                    doc, rank = (block, place >> 32), rank + 1
                if seen.setdefault(text, rank) != rank:
                    copies.append((block, place, len(text)))
                    continue
                held.append((*row[:5], rank))
                size += len(text)
            if copies:
                yield _spans(*map(np.array, zip(*copies)))
        if held:
            yield matches()

    texts = blocks.groupBy("block")
    listed = texts.applyInArrow(list_keys, "bucket int, of long, codes binary, docs binary")
    repeats = listed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(find_repeats, "of long, codes binary, hot binary")
    cut = texts.cogroup(repeats.groupBy("of")).applyInArrow(cut_segments, "key long, doc_id long, block long, place long, bytes binary, size int")
    order = ["key", F.asc_nulls_last("doc_id"), "block", "place"]
    found = cut.repartition("key").sortWithinPartitions(*order).mapInArrow(match, "block long, place long, size int")
    start = F.expr("cast(place & 4294967295 as int)")
    return found.select("block", F.expr("cast(shiftright(place, 32) as int)").alias("row"), start.alias("start"), (start + F.col("size")).alias("end"))


def _spans(blocks: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(places, pa.int64()), pa.array(sizes.astype(np.int32))], ["block", "place", "size"])


def _segments(
    block: int, ids: pa.Array, data: np.ndarray, starts: np.ndarray, owner: np.ndarray, first: np.ndarray, end: np.ndarray, keys: np.ndarray
) -> pa.Table:
    """Segments of a block. One that an earlier document of the block has is a match, and goes without its bytes."""
    low = first.min(initial=0)
    whole = data[low : end.max(initial=0)].tobytes()
    texts = [whole[a:b] for a, b in zip((first - low).tolist(), (end - low).tolist())]
    names = ids.fill_null(2**63 - 1).to_numpy()
    order = np.lexsort((owner, names[owner]))
    seen, kept = {}, np.ones(len(texts), bool)
    for at in order.tolist():
        kept[at] = seen.setdefault(texts[at], owner[at]) == owner[at]
    return pa.table(
        [
            # Known matches have nobody to meet, so they go anywhere.
            pa.array(np.where(kept, keys, mix(keys + first.astype(np.uint64))).view(np.int64)),
            ids.take(pa.array(owner)),
            pa.array(np.full(len(texts), block)),
            pa.array(owner << 32 | first - starts[owner]),
            pa.array([text if keep else None for text, keep in zip(texts, kept.tolist())], pa.binary()),
            pa.array(np.where(kept, 0, end - first).astype(np.int32)),
        ],
        schema=SEGMENTS,
    )


def cut_out(text: bytes, first: np.ndarray, last: np.ndarray) -> tuple[list[bytes], int, int]:
    """What is left of a text in pieces, the number of bytes removed, and in how many runs."""
    if not len(first):
        return [text], 0, 0
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.append(True, first[1:] > last[:-1])
    first, last = first[new], last[np.append(new[1:], True)]
    return [text[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(text)])], int((last - first).sum()), len(first)


def remove_repeats(docs: DataFrame, length: int = 50, into: str = "cut", as_text: bool = False, hot: int = 10_000) -> DataFrame:
    """``docs`` with a column ``into``: a struct of ``kept``, ``removed`` (bytes) and ``spans`` (removed runs).

    ``kept`` holds the remaining bytes or, with ``as_text``, the text they make, without
    characters that a cut left incomplete. Documents are ordered by ``doc_id``, an integer;
    rows that repeat one follow in the order of the table, and rows without one come last.
    Overlapping matches count, matches never cross documents, and all are judged on the texts
    as given. A null text counts as empty, and texts shorter than ``length`` bytes stay whole.
    An input column named ``into`` is replaced, others are carried along. Keys that more than
    ``hot`` documents have are split; that changes no result.
    """
    docs = docs.drop(into)
    blocks = text_blocks(docs)
    kind = T.StructType.fromDDL(f"x {CUT.format('string' if as_text else 'binary')}")["x"].dataType
    schema = T.StructType([*docs.schema, T.StructField(into, kind)])
    arrow = to_arrow_schema(schema)

    def cut(block: pa.Table, spans: pa.Table) -> pa.Table:
        rows = rows_of(block)
        spans = spans.sort_by("row")
        edges = np.searchsorted(spans.column("row").to_numpy(), np.arange(len(rows) + 1)).tolist()
        first, last = (spans.column(name).to_numpy() for name in ("start", "end"))
        found = []
        for at, text in enumerate(rows.column("text")):
            here = slice(edges[at], edges[at + 1])
            pieces, removed, count = cut_out(text.as_buffer().to_pybytes() if text.is_valid else b"", first[here], last[here])
            kept = "".join(piece.decode("utf-8", "ignore") for piece in pieces) if as_text else b"".join(pieces)
            found.append((kept, removed, count))
        made = [pa.array([f[k] for f in found], arrow.field(into).type[k].type) for k in range(3)]
        return pa.table([*rows.columns, pa.StructArray.from_arrays(made, ["kept", "removed", "spans"])], names=arrow.names)

    spans = repeated_spans(blocks, length, hot).withColumnRenamed("block", "of")
    return blocks.groupBy("block").cogroup(spans.groupBy("of")).applyInArrow(cut, schema)


def unique_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 50 bytes or more that repeat are removed."""
    found = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("cut.removed").alias("n_removed"),
        F.col("cut.spans").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
