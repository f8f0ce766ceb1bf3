"""Finding benchmark items inside documents by greedy string tiling.

An item counts as leaked when enough of its words are covered by passages of
the document, in whatever order these stand.  Runs of a few words are hashed
by a rolling Karp-Rabin hash; documents and items that share one are compared:
the longest match that touches no marked word is marked as a tile, again and
again, until no match of the least length is left.

Items are held in blocks of bounded size, each compared with all documents, so
a benchmark of any size can be checked without shuffling the documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablealg.llm.tokens import BASE, each_text, letter_classes, mix

#: Words of the shortest match that counts, and share of an item's words that makes a leak.
LEAST_WORDS = 5
LEAST_COVERAGE = 0.5
#: Bytes of item text that are sent to every task at once.
BLOCK_BYTES = 32 << 20
#: Equal places of a document and an item that are listed at once; with more, as in texts of few words, the item is walked word by word.
MOST_SEEDS = 1 << 20

SCHEMA = "item_id {item}, item_words int, covered_words int, coverage double, tiles int, first_word long"


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        h = h * BASE + words[k:k + n]
    return mix(h)


def free_part(taken: np.ndarray, start: int, stop: int) -> list[tuple[int, int]]:
    """The unmarked ranges of ``start:stop``."""
    marks = np.concatenate(([1], taken[start:stop], [1]))
    edges = np.flatnonzero(np.diff(marks))
    return [(start + int(a), start + int(b)) for a, b in zip(edges[::2], edges[1::2])]


def tile(seeds: np.ndarray, doc_words: int, item_words: int, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in document, place in item, words) from seeds.

    ``seeds`` has the places (document, item) of all equal runs of ``least``
    words.  Equal lengths are marked in the order of the document, then the item.
    """
    seeds = seeds[np.lexsort((seeds[:, 0], seeds[:, 0] - seeds[:, 1]))]
    lag = seeds[:, 0] - seeds[:, 1]
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(lag) != 0) | (np.diff(seeds[:, 0]) != 1))))
    sizes = np.diff(np.append(starts, len(seeds))) + least - 1
    heap = [(-int(n), int(i), int(j)) for n, (i, j) in zip(sizes, seeds[starts])]
    heapq.heapify(heap)
    in_doc, in_item = np.zeros(doc_words, dtype=np.int8), np.zeros(item_words, dtype=np.int8)
    tiles = []
    while heap and not in_item.all():
        n, i, j = heapq.heappop(heap)
        taken = in_doc[i:i - n] | in_item[j:j - n]
        if not taken.any():
            in_doc[i:i - n] = in_item[j:j - n] = 1
            tiles.append((i, j, -n))
            continue
        for a, b in free_part(taken, 0, -n):
            if b - a >= least:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return tiles


def tile_by_word(doc: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The tiles of ``tile`` from the words themselves, in memory that only grows with the document.

    Each round walks the item and keeps, for every place of the document, the
    length of the match that ends there.
    """
    in_doc, in_item = np.zeros(len(doc), dtype=bool), np.zeros(len(item), dtype=bool)
    tiles = []
    while not in_item.all():
        ending, best = np.zeros(len(doc) + 1, dtype=np.int64), (1 - least, 0, 0)
        for j in np.arange(len(item)):
            same = (doc == item[j]) & ~in_doc if not in_item[j] else np.zeros(len(doc), dtype=bool)
            ending[1:] = np.where(same, ending[:-1] + 1, 0)
            at = int(ending.argmax())
            n = int(ending[at])
            best = min(best, (-n, at - n, int(j) + 1 - n))
        n, i, j = -best[0], best[1], best[2]
        if n < least:
            break
        in_doc[i:i + n] = in_item[j:j + n] = True
        tiles.append((i, j, n))
    return tiles


class Items:
    """Benchmark items of one block with an index of their word runs.

    An item shorter than the least match is found by its whole word sequence.
    """

    def __init__(self, ids: list, texts: list[str | None], least: int):
        words = [w for w in each_text([(t or "").lower() for t in texts], letter_classes())]
        keep = [k for k, w in enumerate(words) if len(w)]
        self.ids, self.sizes, self.words = [ids[k] for k in keep], [len(words[k]) for k in keep], [words[k] for k in keep]
        self.index: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for width in {min(least, n) for n in self.sizes}:
            own = [(n, rolling(words[k], width)) for n, k in enumerate(keep) if min(least, self.sizes[n]) == width]
            hashes = np.concatenate([h for _, h in own])
            item = np.concatenate([np.full(len(h), n) for n, h in own])
            place = np.concatenate([np.arange(len(h)) for _, h in own])
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << 20, dtype=bool)
            seen[hashes & np.uint64((1 << 20) - 1)] = True
            self.index[width] = hashes[order], item[order], place[order], seen

    def found_in(self, words: np.ndarray) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """Item number, least match and tiles for every item that shares a word run with the text."""
        for width, (hashes, item, place, seen) in self.index.items():
            runs = rolling(words, width)
            at = np.flatnonzero(seen[runs & np.uint64((1 << 20) - 1)])
            low, high = np.searchsorted(hashes, runs[at]), np.searchsorted(hashes, runs[at], side="right")
            count = high - low
            if not count.any():
                continue
            if count.sum() > MOST_SEEDS:
                yield from self._one_by_one(words, runs[at], width)
                continue
            source = np.repeat(at, count)
            target = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            for n in np.unique(item[target]):
                own = item[target] == n
                seeds = np.stack([source[own], place[target[own]]], axis=1)
                yield int(n), width, tile(seeds, len(words), self.sizes[n], width)

    def _one_by_one(self, words: np.ndarray, runs: np.ndarray, width: int) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """The same for a text with very many places equal to those of items."""
        hashes, item, _, _ = self.index[width]
        for n in np.unique(item[np.isin(hashes, runs)]):
            yield int(n), width, tile_by_word(words, self.words[n], width)


def find_leaks(docs: DataFrame, items: DataFrame, least_words: int = LEAST_WORDS,
               least_coverage: float = LEAST_COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that contain benchmark items: one row per document row and item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  ``coverage`` is
    the share of the item's words inside tiles and ``first_word`` where the
    first tile starts.  Texts without words, null ones included, match nothing;
    items repeated in the benchmark are reported once per distinct (id, text).
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    kinds = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))

        def search(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            index = Items(*held.value, least_words)
            for batch in batches:
                out = []
                texts = [(t or "").lower() for t in batch["text"]]
                for doc_id, words in zip(batch["doc_id"], each_text(texts, letter_classes())):
                    for n, _, tiles in index.found_in(words):
                        covered = sum(t[2] for t in tiles)
                        if covered >= least_coverage * index.sizes[n]:
                            out.append((doc_id, index.ids[n], index.sizes[n], covered, covered / index.sizes[n],
                                        len(tiles), min(t[0] for t in tiles)))
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "item_words", "covered_words", "coverage",
                                                 "tiles", "first_word"])

        part = docs.select("doc_id", "text").mapInPandas(search, f"doc_id {kinds[0]}, " + SCHEMA.format(item=kinds[1]))
        found = part if found is None else found.unionByName(part)
    return found
