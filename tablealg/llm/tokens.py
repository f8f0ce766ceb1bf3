"""Hashing the words of many texts at once with NumPy.

A word is a maximal run of bytes of one class; class 0 separates words.  The
hash of a run is the difference of two prefix sums of ``byte * BASE**position``
modulo 2**64, shifted back to position 0, so no word is ever cut out as a
Python string.  Equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Texts are hashed in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Tables:
    """Powers of the base, grown when a longer text arrives."""

    powers = _powers(BASE, 1 << 16)
    inverses = _powers(BASE_INVERSE, 1 << 16)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.powers):
            size = 1 << (n - 1).bit_length()
            cls.powers, cls.inverses = _powers(BASE, size), _powers(BASE_INVERSE, size)
        return cls.powers[:n], cls.inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over the whole word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def space_classes() -> np.ndarray:
    """Words between the white space characters 0x20 and 0x09 to 0x0D."""
    classes = np.ones(256, dtype=np.uint8)
    classes[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
    return classes


def symbol_classes() -> np.ndarray:
    """Runs of letters and digits, and runs of other visible characters, as separate words."""
    classes = space_classes()
    letters = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
    visible = classes > 0
    classes[visible] = 2
    classes[letters] = 1
    return classes


def letter_classes() -> np.ndarray:
    """Runs of letters and digits only."""
    classes = symbol_classes()
    classes[classes == 2] = 0
    return classes


def _ascii_lower() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[0x41:0x5B] += np.uint64(32)
    return lower + np.uint64(1)


#: What each byte counts as in a hash: A-Z as a-z, or every byte as itself.
LOWER = _ascii_lower()
EXACT = np.arange(256, dtype=np.uint64) + np.uint64(1)


def hash_words(texts: Sequence[str | None], classes: np.ndarray,
               values: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, their endings and the bounds of each text's words.

    Words of text ``k`` are ``hashes[bounds[k]:bounds[k + 1]]``; a null text has
    none.  An ending is the number made of a word's last two bytes.  A-Z count
    as a-z unless ``values`` is EXACT.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
    raw = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    if classes[0x0A]:
        raise ValueError("a line feed must separate words")
    kind = classes[raw]
    change = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    edges = np.concatenate(([0], change, [len(raw)]))
    run = kind[edges[:-1]] > 0
    start, stop = edges[:-1][run], edges[1:][run]
    powers, inverses = _Tables.of(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * powers, out=sums[1:])
    hashes = mix((sums[stop] - sums[start]) * inverses[start])
    tail = values[raw[stop - 1]] + 256 * np.where(stop - start > 1, values[raw[stop - 2]], 0).astype(np.uint64)
    return hashes, tail, np.concatenate(([0], np.searchsorted(start, ends)))


def grouped(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about GROUP_BYTES characters each; a longer text stands alone."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= GROUP_BYTES:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def each_text(texts: Sequence[str | None], classes: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of every text in turn, hashed in groups."""
    for a, b in grouped(texts):
        hashes, _, bounds = hash_words(texts[a:b], classes)
        for k in range(b - a):
            yield hashes[bounds[k]:bounds[k + 1]]


def grouped_texts(batches: Iterator, classes: np.ndarray) -> Iterator[tuple]:
    """The doc_id values and word hashes of the texts of each group, whatever the size of the batches (doc_id, text).

    What a task makes of a group is bounded like the group itself.
    """
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in grouped(texts):
            yield batch["doc_id"].iloc[a:b].to_numpy(), each_text(texts[a:b], classes)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle, no words none."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    h = np.full(n, np.uint64(width))
    for k in range(width):
        h = h * BASE + words[k:k + n]
    return np.unique(mix(h))
