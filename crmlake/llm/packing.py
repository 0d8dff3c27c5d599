"""Packing documents into fixed-length training sequences.

All documents form one long stream of token ids, each document closed by an end id, and the
stream is cut every ``length`` ids. Only the last sequence needs padding.

The first pass turns text into ids and notes, for every document, how many ids its task
wrote before it. Prefix sums over the totals of the tasks then give each document its place
in the stream, and the second pass cuts it where sequences end. No step sorts or gathers
the corpus.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crmlake.llm.shingles import chunks
from crmlake.llm.storage import table
from crmlake.session import stored

#: Words of letters only.
PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
#: Full stops and commas that close a word; they are tokens of their own.
CLOSED = r"([a-zà-öø-ÿ])([.,]+)(\s|$)"
#: Bytes of text whose distinct words are looked up together, and words turned into ids at a time.
CHUNK, RUN = 8 << 20, 1 << 18


class WordTokenizer:
    """Token ids of whole texts, with each distinct word looked up once.

    For tokenizers that split text at white space before anything else, keep none of it and
    lower the case: there the ids of a text are the ids of its words, one after the other.
    Plain words skip the general normalizer, which changes nothing about them but their case.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = dict(enumerate(_byte_alphabet()))

    def word_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it those of each word start and how many they are."""
        tokenize = self.tokenizer.model.tokenize
        plain = pc.match_substring_regex(words, PLAIN)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(pc.invert(plain))])
        ids, sizes = array("I"), np.zeros(len(words), np.int64)
        for at, word in zip(order, words.filter(plain).to_pylist()):
            word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.letters)
            found = [token.id for token in tokenize(word)]
            ids.extend(found)
            sizes[at] = len(found)
        others = words.filter(pc.invert(plain)).to_pylist()
        for at, found in zip(order[len(order) - len(others) :], self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            ids.extend(found.ids)
            sizes[at] = len(found.ids)
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.frombuffer(ids, np.uint32), starts, sizes

    def text_ids(self, texts: pa.StringArray, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts, each followed by ``end``, and the number of ids of each text.

        Comes in runs of texts, because ids need more room than the texts.
        """
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # else case could tell a special token
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, CLOSED, r"\1 \2\3"))
        stops = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        pool, starts, sizes = self.word_ids(coded.dictionary)
        # The end id is one more word at the close of each text.
        pool, starts, sizes = np.append(pool, np.uint32(end)), np.append(starts, len(pool)), np.append(sizes, 1)
        codes = np.insert(coded.indices.to_numpy(), stops[1:], len(sizes) - 1)
        stops = stops + np.arange(len(stops))
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(stops, stops[first] + RUN, side="right")) - 1)
            run = codes[stops[first] : stops[last]]
            each = sizes[run]
            ends = np.cumsum(each)
            at = np.arange(ends[-1]) + np.repeat(starts[run] - (ends - each), each)
            yield pool[at], np.diff(ends[stops[first + 1 : last + 1] - stops[first] - 1], prepend=0)
            first = last


def _byte_alphabet() -> list[str]:
    """The character that byte-level vocabularies write for each byte value.

    Printable characters stand for themselves, the others for those from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(code if code in shown else next(hidden)) for code in range(256)]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 2) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the
    path of a tokenizer file. ``ids`` holds little-endian 32-bit token ids. A piece begins
    ``start`` ids into its document and ``offset`` ids into its sequence; every id of a
    document, its closing ``end`` included, is in exactly one piece, and the offsets of a
    sequence leave no gap. All sequences but the last are full. A null or empty text gives
    the end id alone; repeated rows are packed each; an empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        words = WordTokenizer(definition.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            start = 0
            texts = batch.column("text").fill_null("")
            for ids, counts in chain.from_iterable(words.text_ids(part, end) for _, part in chunks(texts, CHUNK)):
                ends = np.cumsum(counts)
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(counts)),
                        pa.array(np.full(len(counts), part, np.int32)),
                        pa.array(before + ends - counts),
                        pa.array(counts),
                        pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "part", "before", "doc_tokens", "all_ids"],
                )
                before += int(ends[-1])
                start += len(counts)
            pa.default_memory_pool().release_unused()

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, part int, before long, doc_tokens long, all_ids binary"
    tokens = stored(docs.select("doc_id", "text").mapInArrow(tokenize, schema), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part")  # a row for each task of the first pass
    placed = placed.withColumn("place", F.col("base") + F.col("before"))
    last = F.expr(f"(place + doc_tokens - 1) div {length}")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"place div {length}"), last)))
    pieces = pieces.withColumn("start", F.greatest(F.col("sequence_id") * length - F.col("place"), F.lit(0)))
    pieces = pieces.withColumn("stop", F.least((F.col("sequence_id") + 1) * length - F.col("place"), F.col("doc_tokens")))
    return pieces.select(
        "doc_id",
        "start",
        F.expr("substring(all_ids, cast(start * 4 + 1 as int), cast((stop - start) * 4 as int))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("place") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
    )


def packed_documents_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 4096 ids, with a checksum of each piece's ids."""
    tokenizer = tokenizer or default_tokenizer()
    return piece_checksums(pack_documents(table(spark, folder, "documents"), tokenizer))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def default_tokenizer() -> str:
    """The 49,000-word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
