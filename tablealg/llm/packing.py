"""Packing documents into sequences of fixed capacity by fitted length patterns.

Documents become token ids, longer ones are cut into pieces, and only the
histogram of piece lengths is looked at to plan the sequences:

1. Patterns of two or three lengths that fill a sequence exactly are enumerated.
2. Non-negative least squares fits how often to repeat each pattern so that
   their lengths add up to the histogram.
3. The counts are rounded to whole repeats that the histogram can supply.
4. What is left over is packed best-fit, longest first.

The histogram has one count per length, so planning costs the same for any
number of documents.  Each piece then finds its sequence from its rank among
the pieces of equal length; ranks are counted in salted groups, so a length
shared by many copies is spread over many tasks.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablealg.llm.tokens import grouped

CAPACITY = 2048
#: Groups that the pieces of one length are split into for ranking.
SALTS = 64
#: Rounds of the fit; each improves a disjoint set of patterns.
FIT_ROUNDS = 150
#: How much more a long piece without a place weighs in the fit; short ones fill gaps later.
LONG_FIRST = 16
#: Words kept per worker; the cache starts anew when it is full.
CACHED_WORDS = 800_000


class WordCachedTokenizer:
    """Encodes texts word by word, remembering the ids of each word.

    Words are cut at the blank and the line feed, which no token of a
    tokenizer that drops white space crosses.  If the tokenizer also folds
    case and separates letters from punctuation, words that differ only in
    these share an entry.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.encode_special_tokens = False
        self.words: dict[str, bytes] = {"": b""}
        # the tokenizer looks for these before it folds case, so words around them keep theirs
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)
        whole = self._encode(["ab cd\nef", "ab", "cd", "ef"])
        if whole[0] != b"".join(whole[1:]):
            raise ValueError("the tokenizer must drop white space between words")
        self.folds_case = self._encode(["ÄBc"]) == self._encode(["äbc"])
        parts = self._encode(["ab.", "ab", ".", "ab,", ","])
        self.cuts_marks = parts[0] == parts[1] + parts[2] and parts[3] == parts[1] + parts[4]
        probes = ["a", "ab", "the", "encyclopaedia", "qxzjkvwy"]
        self.skips_steps = self._encode(probes) == self._encode_plain(probes)

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """As ``_encode``, straight from the model: only for small ASCII letters, which nothing before it changes or cuts."""
        model = self.tokenizer.model
        return [np.array([t.id for t in model.tokenize(word)], dtype="<u4").tobytes() for word in words]

    def _stem(self, word: str) -> tuple[str, str]:
        mark = word[-1:] if self.cuts_marks and word[-1:] in (".", ",") and word[-2:-1].isalpha() else ""
        stem = word[:-1] if mark else word
        folds = self.folds_case and "Σ" not in stem and not self.added.search(stem)
        return (stem.lower() if folds else stem), mark

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; words new to the cache are encoded once for all texts."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*split))
        for words in split:
            yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<u4")

    def forget(self) -> None:
        """Free the remembered words, so that a worker without texts to encode holds none."""
        self.words = {"": b""}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of all ``words``."""
        if len(self.words) > CACHED_WORDS:
            self.forget()
        known = self.words
        stems = {w: self._stem(w) for w in words.difference(known)}
        missing = {part for stem in stems.values() for part in stem}.difference(known)
        plain = [w for w in missing if self.skips_steps and w.isascii() and w.isalpha() and w.islower() and not self.added.search(w)]
        others = list(missing.difference(plain))
        known.update(zip(plain, self._encode_plain(plain)))
        known.update(zip(others, self._encode(others)))
        known.update({w: known[stem] + known[mark] for w, (stem, mark) in stems.items()})


_tokenizers: dict[int, WordCachedTokenizer] = {}


def tokenizer_for(config: str) -> WordCachedTokenizer:
    """One tokenizer per worker process and configuration."""
    key = hash(config)
    if key not in _tokenizers:
        _tokenizers[key] = WordCachedTokenizer(config)
    return _tokenizers[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as
    little-endian 32-bit numbers), and ``ids`` itself on request.  A null or
    empty text is the end id alone.  The tokenizer file is read once, here.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        config = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_for(config.value)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in grouped(texts):
                rows = []
                for doc_id, found in zip(batch["doc_id"].iloc[a:b], tokenizer.encode_all(texts[a:b])):
                    ids = np.append(found, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
                        rows.append(row + (part.astype(np.int32),) * keep_ids)
                names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
                yield pd.DataFrame(rows, columns=names)
        tokenizer.forget()

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def patterns(capacity: int, lengths: np.ndarray) -> np.ndarray:
    """All patterns (a >= b >= c) of the given lengths that fill a sequence; c is 0 in a pair."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    present[0] = True
    found = []
    for a in range(capacity - 1, (capacity - 1) // 3, -1):
        if not present[a]:
            continue
        b = np.arange(max(1, -(-(capacity - a) // 2)), min(a, capacity - a) + 1)
        c = capacity - a - b
        ok = present[b] & present[c]
        found.append(np.stack([np.full(ok.sum(), a), b[ok], c[ok]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def fit_repeats(histogram: np.ndarray, rows: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern so that their lengths match the histogram.

    Coordinate descent by steepest gain.  In every round each pattern's best
    change is known from the residual; those that share no length with a
    better one change at once.  Few patterns end up in use, which rounding needs.
    """
    residual = histogram.astype(float)
    residual[0] = 0
    repeats = np.zeros(len(rows))
    if not len(rows):
        return repeats
    cost = (np.arange(len(histogram)) / len(histogram)) ** LONG_FIRST
    a, b, c = rows.T
    weight = cost[rows].sum(axis=1) + 2 * cost[a] * (a == b) + 2 * cost[b] * (b == c) + 2 * cost[a] * (a == c)
    for _ in range(rounds):
        step = np.maximum((cost * residual)[rows].sum(axis=1) / weight, -repeats)
        gain = step * step * weight
        order = np.argsort(-gain, kind="stable")[:8 * len(histogram)]
        order = order[gain[order] > 0.01]
        if not len(order):
            break
        first = np.full(len(histogram), len(order))
        place = np.arange(len(order))
        for k in range(3):
            np.minimum.at(first, rows[order, k], place)
        first[0] = len(order)
        chosen = order[(first[rows[order]] >= place[:, None]).all(axis=1)]
        repeats[chosen] += step[chosen]
        for k in range(3):
            np.subtract.at(residual, rows[chosen, k], step[chosen])
        residual[0] = 0
    return repeats


@dataclass
class Plan:
    """Where pieces go: pieces of one length from rank ``start`` on take sequences from ``sequence`` on."""

    length: list
    start: list
    sequence: list
    offset: list
    sequences: int = 0

    def add(self, lengths: tuple[int, ...], times: int, used: Counter) -> None:
        """Use ``times`` sequences that hold ``lengths`` one after the other."""
        offset = 0
        for length in lengths:
            self.length.append(length)
            self.start.append(used[length])
            self.sequence.append(self.sequences)
            self.offset.append(offset)
            used[length] += times
            offset += length
        self.sequences += times


def best_fit(left: dict[int, int], capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Best-fit packing of counted lengths, longest first; yields contents and how many sequences have them."""
    opened: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces: list[int] = []

    def put(space: int, contents: tuple[int, ...], times: int) -> None:
        if space not in opened:
            opened[space] = []
            bisect.insort(spaces, space)
        opened[space].append((contents, times))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                each = min(count, capacity // length)
                times = count // each
                put(capacity - each * length, (length,) * each, times)
                count -= each * times
                continue
            space = spaces[at]
            contents, times = opened[space].pop()
            if not opened[space]:
                del opened[space]
                spaces.pop(at)
            each = min(count, space // length)
            take = min(times, count // each)
            if take < times:
                put(space, contents, times - take)
            put(space - each * length, contents + (length,) * each, take)
            count -= each * take
    for groups in opened.values():
        yield from groups


def plan_sequences(histogram: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Plan sequences for ``histogram[length]`` pieces of every length up to ``capacity``."""
    plan, used = Plan([], [], [], []), Counter()
    left = histogram.astype(np.int64).copy()
    if left[capacity]:
        plan.add((capacity,), int(left[capacity]), used)
        left[capacity] = 0
    rows = patterns(capacity, np.flatnonzero(left))
    repeats = fit_repeats(left, rows)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 0.5:
            break
        lengths = tuple(int(x) for x in rows[k] if x)
        need = Counter(lengths)
        times = min(int(np.rint(repeats[k])), *(int(left[x]) // n for x, n in need.items()))
        if times > 0:
            plan.add(lengths, times, used)
            for x, n in need.items():
                left[x] -= n * times
    for lengths, times in best_fit({int(x): int(left[x]) for x in np.flatnonzero(left)}, capacity):
        plan.add(lengths, times, used)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length and any other columns).

    ``pieces`` is read twice and should be a written table.  Offsets in a
    sequence leave no gaps.  Equal rows get places of their own.
    """
    spark: SparkSession = pieces.sparkSession
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    counts = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    for length, salt, n in salted.groupBy("length", "_salt").count().collect():
        counts[length, salt] = n
    plan = plan_sequences(counts.sum(axis=1), capacity)
    order = np.lexsort((plan.start, plan.length))
    table = spark.sparkContext.broadcast((
        np.cumsum(counts, axis=1) - counts,
        *(np.array(x, dtype=np.int64)[order] for x in (plan.length, plan.start, plan.sequence, plan.offset))))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, salt: pd.Series, rank: pd.Series) -> pd.DataFrame:
        before, lengths, starts, sequences, offsets = table.value
        number = before[length, salt] + rank.to_numpy() - 1
        at = np.searchsorted((lengths << 40) + starts, (length.to_numpy() << 40) + number, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number - starts[at], "offset": offsets[at]})

    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece"))
    return (salted.withColumn("_rank", rank).withColumn("_place", find("length", "_salt", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
