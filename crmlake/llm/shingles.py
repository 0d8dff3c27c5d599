"""Hashed words and word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text hashed at a time.
CHUNK = 2 << 20
#: Hash of the empty word, which no text has: free to mark the end of a text.
END = np.uint64(xxhash.xxh3_64_intdigest(b""))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``size`` bytes in all, with the place of the first."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of up to ``size`` bytes of text, however many come at once; a longer text has one of its own."""
    held, full = [], 0
    for batch in batches:
        for start, texts in chunks(batch.column("text"), max(1, size // 16)):
            more = pc.sum(pc.binary_length(texts)).as_py() or 0
            if held and full + more > size:
                yield pa.concat_batches(held)
                held, full = [], 0
            held.append(batch.slice(start, len(texts)))
            full += more
    if held:
        yield pa.concat_batches(held)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the place of each text's words among them, and their number.

    A word is a run of anything but ASCII white space, with A-Z lower-cased. A null text has
    none. The hashes are 64-bit, and none is that of an empty word, ``END``.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    owner = pc.list_parent_indices(words).to_numpy()
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
    real, codes = hashes != END, coded.indices.to_numpy()
    kept = real[codes]
    return hashes[real], (np.cumsum(real) - 1)[codes[kept]], np.bincount(owner[kept], minlength=len(texts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the number of words of each text."""
    hashes, codes, counts = coded_words(texts)
    return hashes[codes], counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, in order, and their number.

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    ends = np.cumsum(counts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(ends - counts, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    length = np.repeat(np.minimum(counts, size), n)
    joined = length.astype(np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        part = np.where(length > k, padded[first + k], np.uint64(0))
        longer = mix(joined * np.uint64(0x9E3779B97F4A7C15) + part)
        joined = np.where(length > k, longer, joined)
    return joined, n


def distinct(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text, ascending, and their number. Sorts ``hashes`` in place."""
    start = 0
    for end in np.cumsum(counts):
        hashes[start:end].sort()
        start = end
    owner = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of shingles of each text as ascending hashes, and its size."""
    return distinct(*shingle_hashes(*word_hashes(texts), size))
