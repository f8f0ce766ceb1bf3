"""Quality rules against plain counts, on texts made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablealg.llm import quality_rules

COMMON = ["the", "of", "and", "to", "in", "is"]


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if found[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang, 1) for k, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")


def test_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aA \n\t#é|𝄞  ", weights=[5, 1, 4, 2, 1, 1, 1, 1, 1, 1, 1], k=rng.randrange(90))) for _ in range(150)]
    texts += [None, "", " \n ", "a a a a a a", "one two three four five " * 2, "x" * 300_000, "long line of words here\n" * 20_000]
    rows = quality_rules.judge(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id])


def test_texts_unlike_their_language_are_dropped(spark):
    good = [prose(k) for k in range(60)]
    marked = [t.replace(" ", "%%% ") for t in good[:5]]
    nameless = [" ".join("".join(random.Random(k * 999 + i).choices("abcdefgh", k=6)) for i in range(120)) for k in range(5)]
    short = ["%%% " * 3 + "odd but far too short to tell apart by any histogram"]
    copies = [prose(77).replace("the", "zzz")] * 60
    got = {r.doc_id: r for r in quality_rules.judge(frame(spark, good + marked + nameless + short + copies)).collect()}
    assert all(got[k].kept for k in range(60))
    assert not any(got[k].kept for k in range(60, 70)) and not any(got[k].base_failed for k in range(60, 70))
    assert got[70].kept


def test_distance_is_that_of_the_definition():
    p, q = np.array([3, 1, 0]), np.array([0.25, 0.25, 0.5])
    m = (p / 4 + q) / 2
    divergence = sum(a * np.log2(a / b) for a, b in zip(p / 4, m) if a) / 2 + sum(a * np.log2(a / b) for a, b in zip(q, m) if a) / 2
    assert np.isclose(quality_rules.distance(p[None, :], q)[0], np.sqrt(divergence))
    assert quality_rules.distance(np.array([[0, 5]]), np.array([1.0, 0]))[0] == 1


def test_without_a_known_language_the_counts_decide(spark):
    docs = frame(spark, [prose(1), None, prose(1).replace(" ", "%%% ")], lang=None)
    assert [r.kept for r in quality_rules.judge(docs).orderBy("doc_id").collect()] == [True, False, True]
    assert quality_rules.judge(docs.where("false")).count() == 0
