"""Matching URLs against many wildcard rules at once with a bit-parallel automaton.

A rule is a pattern over the host and path of a URL: ``*`` stands for any
characters but ``/``, ``**`` for any characters, ``?`` for one.  All rules lie
side by side in the bits of a few machine words (Shift-And): one shift, two
masks per character and no backtracking advance every rule, for whole batches
of URLs together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

ONE = np.uint64(1)


class Automaton:
    """Patterns compiled to bit masks.

    Each pattern takes one bit per literal and one for its start.  ``match``
    holds, for every byte, the bits that this byte may set; ``stay`` those that
    a wildcard lets survive it.
    """

    def __init__(self, patterns: Sequence[str]):
        parsed = [self._parse(p.encode("utf-8")) for p in patterns]
        bits = sum(len(literals) + 1 for literals, _ in parsed)
        self.words = max(1, -(-bits // 64))
        self.match = np.zeros((256, self.words), dtype=np.uint64)
        self.stay = np.zeros((256, self.words), dtype=np.uint64)
        self.first = np.zeros(self.words, dtype=np.uint64)
        self.last: list[tuple[int, np.uint64]] = []
        at = 0
        for literals, loops in parsed:
            self.first[at // 64] |= ONE << np.uint64(at % 64)
            for k, loop in enumerate(loops):
                word, bit = (at + k) // 64, ONE << np.uint64((at + k) % 64)
                if loop:
                    self.stay[:, word] |= bit
                if loop == 1:
                    self.stay[0x2F, word] &= ~bit
                if k:
                    self.match[slice(None) if literals[k - 1] == 0x3F else literals[k - 1], word] |= bit
            at += len(literals)
            self.last.append((at // 64, np.uint64(at % 64)))
            at += 1

    @staticmethod
    def _parse(pattern: bytes) -> tuple[bytes, list[int]]:
        """The characters to match and, before each and after the last, 1 for ``*`` or 2 for ``**``."""
        literals, loops = bytearray(), [0]
        for char, before in zip(pattern, b"\0" + pattern):
            if char == 0x2A:
                loops[-1] = 2 if before == 0x2A else max(loops[-1], 1)
            else:
                literals.append(char)
                loops.append(0)
        return bytes(literals), loops

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Which patterns match each whole text, as a table of booleans."""
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        order = sorted(range(len(raw)), key=lambda k: -len(raw[k]))
        found = np.zeros((len(raw), len(self.last)), dtype=bool)
        lengths = np.array([len(raw[k]) for k in order], dtype=np.int64)
        state = np.tile(self.first, (len(raw), 1))
        ends = np.cumsum(lengths)
        joined = np.frombuffer(b"".join(raw[k] for k in order), dtype=np.uint8)
        for step in range(int(lengths[0]) if len(raw) else 0):
            live = int(np.searchsorted(-lengths, -step, side="left"))
            char = joined[ends[:live] - lengths[:live] + step]
            own = state[:live]
            shifted = own << ONE
            shifted[:, 1:] |= own[:, :-1] >> np.uint64(63)
            state[:live] = (shifted & self.match[char]) | (own & self.stay[char])
        for k, (word, bit) in enumerate(self.last):
            found[order, k] = (state[:, word] >> bit) & ONE > 0
        return found


def canonical(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def rule_pattern(rule: str) -> str:
    """The pattern of a host and path prefix that also covers the host's subdomains."""
    return f"*.{rule}**"


def judge(rules: dict[str, str], patterns: dict[str, str], default: str = "allow"):
    """A column function of host and path: the rule that decides and its verdict.

    ``rules`` maps host and path prefixes to verdicts, the longest match wins;
    where none fits, the first fitting entry of ``patterns`` decides without a
    rule, and ``default`` after these.
    """
    prefixes = sorted(rules, key=lambda r: (-len(r), r))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = Automaton([*map(rule_pattern, prefixes), *patterns])
        names = [*prefixes, *[None] * len(patterns), None]
        says = [*[rules[p] for p in prefixes], *patterns.values(), default]
        for host, path in batches:
            found = automaton.matches(("." + host + path).tolist())
            first = np.where(found.any(axis=1), found.argmax(axis=1), len(says) - 1)
            yield pd.DataFrame({"rule": [names[k] for k in first], "verdict": [says[k] for k in first]})

    return verdicts
