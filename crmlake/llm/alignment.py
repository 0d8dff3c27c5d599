"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes. Where a token of one and a token of the
other end at the same byte, both sequences can be cut, and the cuts give the smallest groups
of tokens that stand for the same bytes. Tokens of a group are linked if their bytes overlap.
How many documents hold a link tells which tokens of the two vocabularies belong together,
which is what moving embeddings or model outputs from one vocabulary to the other needs.

Neither tokenizer has a token that reaches across a single space between words, so a text is
aligned word by word, and each distinct word once for many blocks of texts. The links of a block
are counted with those of all others as plain rows, and their counts come back to the block.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crmlake.llm.shingles import chunks
from crmlake.llm.storage import table
from crmlake.session import stored

#: Bytes of text in a block, and distinct words tokenized together.
BLOCK, RUN = 4 << 20, 1000
#: Bytes of aligned words that a task keeps for the blocks to come.
KEPT = 64 << 20
#: Where texts may be cut: a single space before something visible.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Texts that have other spaces as well.
UNEVEN = r"^ | $| [^\pL\pN\pP\pS]"


def align(first: list[int], second: list[int]) -> tuple[list[int], list[int]]:
    """Where two token sequences can be cut, from the byte at which each token ends.

    Each common end is given as the number of tokens up to it in ``first``, and in ``second``.
    """
    common = np.intersect1d(first, second, assume_unique=True)
    return (np.searchsorted(first, common) + 1).tolist(), (np.searchsorted(second, common) + 1).tolist()


def links(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of the two sequences whose bytes overlap, as pairs in order.

    Between two neighbouring ends, of whichever sequence, lie the bytes of one pair. At the
    end of a group both tokens end, so no pair reaches beyond its group.
    """
    ends = _distinct(np.concatenate([first, second]))
    return np.searchsorted(first, ends), np.searchsorted(second, ends)


class Words(NamedTuple):
    """Aligned words: groups as text (null if a tokenizer does not give the word back as it was), figures, and links."""

    shown: pa.LargeStringArray  #: each group closed by a semicolon
    figures: np.ndarray  #: a column for each word: tokens of both vocabularies, groups, links
    pairs: np.ndarray  #: the two ids of each link in one number, word by word

    def take(self, at: np.ndarray) -> Words:
        """The words at these places."""
        sizes = self.figures[3]
        return Words(self.shown.take(pa.array(at)), self.figures[:, at], self.pairs[_ranges((np.cumsum(sizes) - sizes)[at], sizes[at])])


def joined(parts: list[Words]) -> Words:
    shown, figures, pairs = zip(*parts)
    return Words(pa.concat_arrays(shown), np.concatenate(figures, axis=1), np.concatenate(pairs))


#: No words.
NONE = Words(pa.array([], pa.large_string()), np.zeros((4, 0), np.int64), np.zeros(0, np.int64))


class Vocabularies:
    """A byte-level tokenizer and one of word pieces, and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        names = {at: name for name, at in self.first.get_vocab().items()}
        values = {char: bytes([code]) for code, char in enumerate(_byte_alphabet())}
        first = [b"".join(values.get(c, c.encode()) for c in names.get(at, "")) for at in range(max(names) + 1)]
        self.second = SentencePieceProcessor(model_proto=pieces)
        second = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(at) else piece.replace("▁", " ").encode()
            for at, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.tokens = first, second
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in self.tokens]
        #: Each id as it is written before another one of its group, at the end of the first half, and at that of the group.
        self.names = pa.array([f"{at}{mark}" for at in range(max(len(first), len(second))) for mark in ",|;"], pa.large_string())
        self.known, self.found = NONE.shown, NONE

    def align_distinct(self, words: pa.Array) -> Words:
        """Align distinct words. Those of earlier calls are looked up, as long as all take no more than ``KEPT`` bytes."""
        words = words.cast(pa.large_string())
        if self.known.nbytes + sum(part.nbytes for part in self.found) > KEPT:
            self.known, self.found = NONE.shown, NONE
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.known)))
        # A space at the end of a word would run into that of the next one.
        alone = pc.ends_with(new, " ")
        listed = new.filter(pc.invert(alone)).to_pylist()
        runs = [listed[i : i + RUN] for i in range(0, len(listed), RUN)] + [[word] for word in new.filter(alone).to_pylist()]
        self.known = pa.concat_arrays([self.known, new.filter(pc.invert(alone)), new.filter(alone)])
        self.found = joined([self.found, *(part for run in runs for part in self.align_words(run))])
        return self.found.take(pc.index_in(words, value_set=self.known).to_numpy())

    def align_words(self, words: list[str]) -> list[Words]:
        """Align words, each with a space before it; the parts of the result follow each other."""
        text = " " + " ".join(words)
        ids = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.second.encode(text[1:])
        if any(b"".join(map(tokens.__getitem__, part)) != text.encode() for tokens, part in zip(self.tokens, ids)):
            if len(words) == 1:
                return [Words(pa.nulls(1, pa.large_string()), np.zeros((4, 1), np.int64), np.zeros(0, np.int64))]
            half = len(words) // 2
            return self.align_words(words[:half]) + self.align_words(words[half:])
        ids = [np.array(part) for part in ids]
        first, second = (np.cumsum(sizes[part]) for sizes, part in zip(self.sizes, ids))
        a, b = links(first, second)
        cuts = [np.array(part) for part in align(first, second)]
        # Words end where groups do.
        stops = np.cumsum([len(word.encode()) + 1 for word in words])
        of_groups = np.searchsorted(first[cuts[0] - 1], stops) + 1
        ends = [np.searchsorted(first, stops) + 1, np.searchsorted(second, stops) + 1, of_groups, np.searchsorted(first[a], stops, side="right")]
        shown = self.written(ids, cuts, np.append(0, ends[0] + ends[1]))
        return [Words(shown, np.diff(ends, prepend=0), ids[0][a] << 32 | ids[1][b])]

    def written(self, ids: list[np.ndarray], cuts: list[np.ndarray], stops: np.ndarray) -> pa.LargeStringArray:
        """Groups as text, such as ``5,6|7;8|9;``, in one string for the tokens of both kinds between two ``stops``."""
        sizes = [np.diff(part, prepend=0) for part in cuts]
        names = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        names[np.arange(len(ids[0])) + np.repeat(cuts[1] - sizes[1], sizes[0])] = 3 * ids[0]
        names[np.arange(len(ids[1])) + np.repeat(cuts[0], sizes[1])] = 3 * ids[1]
        names[cuts[0] + cuts[1] - sizes[1] - 1] += 1
        names[cuts[0] + cuts[1] - 1] += 2
        _, offsets, text = self.names.take(pa.array(names)).buffers()
        return pa.LargeStringArray.from_buffers(len(stops) - 1, pa.py_buffer(np.frombuffer(offsets, np.int64)[stops]), text)


def _byte_alphabet() -> list[str]:
    """The character that byte-level vocabularies write for each byte value.

    Printable characters stand for themselves, the others for those from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(code if code in shown else next(hidden)) for code in range(256)]


def split_words(texts: pa.Array) -> pa.Array:
    """Each text cut at all places where it may be; an empty text has no words."""
    words = pc.split_pattern(texts, " ")
    uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False) | (pc.binary_length(texts).to_numpy() == 0)
    if not uneven.any():
        return words
    others = pa.array([CUT.split(text) if text else [] for text in texts.filter(pa.array(uneven)).to_pylist()], words.type)
    order = np.where(uneven, len(words) + np.cumsum(uneven) - 1, np.arange(len(words)))
    return pa.concat_arrays([words, others]).take(pa.array(order))


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Numbers of tokens, groups and links of each text, and how common its links are.

    ``byte_level`` is the file of a byte-level tokenizer, which reads a space and the text;
    ``pieces`` is that of a word-piece model, which adds the space itself. Returns ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links that no other
    partner of their first token has in more documents), ``count_sum`` (over the links, the
    number of documents that have the same link) and ``groups_sha256`` (of the groups' token
    ids, such as ``5,6|7;8|9``). A null or empty text, and one that a tokenizer does not give
    back as it was, has no tokens: its numbers are 0 and its hash is empty. Repeated rows are
    documents of their own; other columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_level).read_text(encoding="utf-8"), Path(pieces).read_bytes()))
    key = docs.schema["doc_id"].dataType

    def align_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        both = Vocabularies(*files.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in chunks(batch.column("text").fill_null(""), BLOCK):
                yield _aligned(both, block, batch.column("doc_id").slice(start, len(texts)), texts)
                block += 1
            pa.default_memory_pool().release_unused()

    schema = (
        f"block long, doc_ids array<{key.simpleString()}>, counts array<long>, hashes array<string>, "
        "sizes array<int>, words array<int>, n_linked array<int>, linked array<int>, pairs array<struct<a: int, b: int, docs: long>>"
    )
    blocks = stored(docs.select("doc_id", "text").mapInArrow(align_blocks, schema), "aligned-texts")
    pairs = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).select("block", "at", "pair.*")
    totals = stored(pairs.groupBy("a", "b").agg(F.sum("docs").alias("count")), "link-counts")
    most = totals.groupBy("a").agg(F.max("count").alias("most"))
    totals = totals.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = pairs.join(totals, ["a", "b"]).select(F.col("block").alias("of"), "at", "count", "best")

    def rate(block: pa.Table, answer: pa.Table) -> pa.Table:
        """Sum what the links of each text count, over its words."""
        row = {name: block.column(name).combine_chunks().flatten() for name in block.column_names if name != "block"}
        worth = np.zeros((2, len(answer)), np.int64)
        worth[:, answer.column("at").to_numpy()] = answer.column("best").to_numpy(), answer.column("count").to_numpy()
        linked = np.repeat(np.arange(len(row["n_linked"])), row["n_linked"])
        sizes = row["sizes"].to_numpy()
        columns = [row["doc_ids"].cast(to_arrow_type(key)), *row["counts"].to_numpy().reshape(len(COUNTS), -1)]
        for figures in worth:
            of_words = _sums(figures[row["linked"].to_numpy()], linked, len(row["n_linked"]))
            columns.append(_sums(of_words[row["words"].to_numpy()], np.repeat(np.arange(len(sizes)), sizes), len(sizes)))
        return pa.table([*columns, row["hashes"]], names=["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    schema = f"doc_id {key.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups_sha256 string"
    texts = blocks.drop("pairs").groupBy("block")
    return texts.cogroup(answers.groupBy("of")).applyInArrow(rate, schema)


def _sums(values: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of whole numbers by owner; ``owner`` ascends."""
    ends = np.searchsorted(owner, np.arange(size + 1))
    before = np.concatenate([[0], np.cumsum(values)])
    return np.diff(before[ends])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct whole numbers, ascending. Sorts ``values`` in place."""
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def _aligned(both: Vocabularies, block: int, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """A block of texts as places in its list of distinct words, and the links of the words."""
    lists = split_words(texts)
    sizes = np.diff(lists.offsets.to_numpy())
    coded = lists.flatten().dictionary_encode()
    shown, figures, flat = both.align_distinct(coded.dictionary)
    words = coded.indices.to_numpy()

    failed = shown.is_null().to_numpy(zero_copy_only=False).astype(bool)
    owner = np.repeat(np.arange(len(texts)), sizes)
    void = np.bincount(owner, weights=failed[words], minlength=len(texts)) > 0
    words, owner = words[~void[owner]], owner[~void[owner]]
    sizes = np.bincount(owner, minlength=len(texts))
    counts = [_sums(figure[words], owner, len(texts)) for figure in figures]
    pairs, linked = np.unique(flat, return_inverse=True)

    # A document counts once for each of its links, whatever words they come from.
    held = _distinct(owner * len(shown) + words)
    own, word = held // max(len(shown), 1), held % max(len(shown), 1)
    n_linked = figures[3]
    each = n_linked[word]
    at = _ranges((np.cumsum(n_linked) - n_linked)[word], each)
    held = _distinct(np.repeat(own, each) * len(pairs) + linked[at])
    docs = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))

    _, offsets, groups = shown.take(pa.array(words)).buffers()
    stops = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(sizes))].tolist()
    # The semicolon after the last group separates nothing.
    hashes = [hashlib.sha256(memoryview(groups)[i : k - 1]).hexdigest() if k > i else "" for i, k in zip(stops, stops[1:])]
    rows = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(docs)], ["a", "b", "docs"])
    numbers = {"sizes": sizes, "words": words, "n_linked": n_linked, "linked": linked}
    columns = {"doc_ids": ids, "counts": pa.array(np.concatenate(counts)), "hashes": pa.array(hashes, pa.string())}
    columns |= {name: pa.array(values.astype(np.int32)) for name, values in numbers.items()} | {"pairs": rows}
    lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array([block]), *lists], ["block", *columns])


def aligned_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all documents between a byte-level and a word-piece vocabulary.

    ``tokenizers`` is the folder of both files; if not given, TOKENIZER_DIR names it.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(table(spark, folder, "documents"), *files)
