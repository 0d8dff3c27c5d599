"""Token alignment against a plain version that reads whole texts. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crmlake.llm import alignment
from crmlake.llm.storage import find_library


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return [(end - len(token), end) for token, end in zip(tokens, ends)]


def expected(rows):
    """Rows of ``align_tokens`` for (doc_id, text), from the ranges of all tokens of each text."""
    first, second = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    plain = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b > 173]
    values = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    found, held = [], Counter()
    for name, text in rows:
        a_ids, b_ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a = [bytes(values[c] for c in first.id_to_token(i)) for i in a_ids]
        b = [bytes([int(m[1], 16)]) if (m := re.fullmatch("<0x(..)>", p)) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b_ids)]
        if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
            found.append((name, [], [], [], []))
            continue
        a, b = spans(a), spans(b)
        cuts = [0, *sorted({end for _, end in a} & {end for _, end in b})]
        groups = [
            "|".join(",".join(str(i) for i, (at, end) in zip(ids, side) if low <= at and end <= high) for ids, side in ((a_ids, a), (b_ids, b)))
            for low, high in zip(cuts, cuts[1:])
        ]
        linked = [(i, j) for i, x in zip(a_ids, a) for j, y in zip(b_ids, b) if x[0] < y[1] and y[0] < x[1]]
        held.update(set(linked))
        found.append((name, a_ids, b_ids, groups, linked))
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return sorted((
        (name, len(a), len(b), len(groups), len(linked), sum(held[x] == most[x[0]] for x in linked), sum(held[x] for x in linked),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for name, a, b, groups, linked in found
    ), key=str)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(11)
    vocabulary = ["".join(rnd.choices("abdeimnorstué½漢", k=rnd.randint(1, 9))) for _ in range(80)]
    made = [rnd.choice(" \n").join(rnd.choices(vocabulary, k=rnd.randint(1, 60))) for _ in range(40)]
    odd = [
        None, "", " ", "   ", "\n", " a", "a ", "a  b", "a \n b", "x\n\n y", "a  b 　c", "a▁b", "a ▁b c", "</s> <|endoftext|> <0x0A>",
        "\x00 \x1c x \x85", "don't we'll 'em", "🙂🙂 é ́", "x" * 3000, "漢字" * 400, "la " * 3000,
    ]
    return list(enumerate(made + odd + made[:3])) + [(7, "twice"), (7, "twice"), (None, "no id")]


def test_matches_a_plain_version(spark, texts):
    find_library(spark)
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "doc_id long, text string, block int, a string").repartition(3)
    assert sorted(map(tuple, alignment.align_tokens(docs, *files()).collect()), key=str) == expected(texts)


def test_texts_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "▁")], "doc_id int, text string").coalesce(1)
    assert sorted(map(tuple, alignment.align_tokens(docs, *files()).collect())) == [(n, 0, 0, 0, 0, 0, 0, "") for n in (1, 2, 3)]
    assert alignment.align_tokens(docs.limit(0), *files()).collect() == []


def test_groups_end_where_both_sequences_do():
    assert alignment.align([2, 5, 6, 9], [1, 5, 7, 9]) == ([2, 4], [2, 4])
    a, b = alignment.links(np.array([2, 5, 6, 9]), np.array([1, 5, 7, 9]))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2), (3, 2), (3, 3)]


def test_groups_are_written_for_many_words_at_once():
    byte_level, pieces = map(Path, files())
    both = alignment.Vocabularies(byte_level.read_text(encoding="utf-8"), pieces.read_bytes())
    ids, cuts = [np.array([5, 6, 8, 1]), np.array([7, 9, 10, 2])], [np.array([2, 3, 4]), np.array([1, 3, 4])]
    assert both.written(ids, cuts, np.array([0, 3, 8])).to_pylist() == ["5,6|7;", "8|9,10;1|2;"]


def test_a_word_of_many_blocks_is_aligned_once(monkeypatch):
    byte_level, pieces = map(Path, files())
    both, seen, align = alignment.Vocabularies(byte_level.read_text(encoding="utf-8"), pieces.read_bytes()), [], alignment.Vocabularies.align_words
    monkeypatch.setattr(alignment.Vocabularies, "align_words", lambda self, words: seen.extend(words) or align(self, words))
    blocks = [pa.array(["one", "two ", "three"]), pa.array(["three", "four", "two ", "one"])]
    found = [both.align_distinct(block) for block in blocks]
    assert sorted(seen) == ["four", "one", "three", "two "]
    monkeypatch.setattr(alignment, "KEPT", 0)
    for block, kept in zip(blocks, found):
        alone = both.align_distinct(block)
        assert alone.shown.to_pylist() == kept.shown.to_pylist()
        assert (alone.figures == kept.figures).all() and alone.pairs.tolist() == kept.pairs.tolist()
    assert len(both.known) == 4
