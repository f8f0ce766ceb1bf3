"""The corpus operators against direct computations on small rows made up for these tests."""

import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablealg.llm import (decontaminate, languages, markov, neighbours, packing, private_data, quality, sharding, shingle_join,
                          stages, url_rules)
from tablealg.llm.tokens import each_text, letter_classes

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "dak") for c in ("a", "is", "or", "um")]


def text(seed, n=40):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    """Documents with an extra column whose name the operators use as well."""
    return spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, n string")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_rebalanced_slots_are_even_and_stored_by_version(spark, tmp_path):
    loads = [random.Random(k).randrange(1000) for k in range(256)]
    first = sharding.first_map(4, 256)
    even = sharding.rebalance(first, loads, 4)
    total = [sum(n for n, s in zip(loads, even) if s == k) for k in range(4)]
    assert max(total) - min(total) <= 4
    grown = sharding.rebalance(even, loads, 5)
    assert 4 in grown
    for version, slot_map in enumerate((first, even)):
        sharding.store_map(spark, str(tmp_path / "map"), version, slot_map)
    assert sharding.load_map(spark, str(tmp_path / "map")) == even
    assert sharding.load_map(spark, str(tmp_path / "map"), 0) == first


def test_positions_in_shards_have_no_gaps(spark):
    rows = spark.range(500).select("id", sharding.slot_of(F.col("id"), slots=16).alias("vslot"))
    counts = {r.vslot: r["count"] for r in rows.groupBy("vslot").count().collect()}
    placed = sharding.place(rows, sharding.first_map(3, 16), [counts.get(k, 0) for k in range(16)], ["id"]).collect()
    for shard in range(3):
        own = sorted(r.position for r in placed if r.shard == shard)
        assert own == list(range(len(own)))


def test_packed_pieces_rebuild_every_document(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [text(k, 5 + 9 * k % 200) for k in range(60)] + [None, "", "  \n ", text(1, 900), "ÄB.c,d é 12's ...", text(3), text(3),
              "an <|ENDOFTEXT|> x<|endoftext|>. <|EndOfText|>, AB"]
    pieces = packing.token_pieces(frame(spark, texts), tokenizer_file, capacity=256, keep_ids=True).cache()
    packed = packing.pack(pieces, capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for k, t in enumerate(texts):
        own = sorted((r for r in packed if r.doc_id == k), key=lambda r: r.piece)
        ids = [x for r in own for x in r.ids]
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in own)
    for sequence in {r.sequence_id for r in packed}:
        at = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert len({r.sequence_id for r in packed}) <= 1.1 * sum(r.length for r in packed) / 256 + 1


def test_new_words_of_several_texts_are_encoded_once(tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = packing.WordCachedTokenizer(file.read())
    seen = []
    for name in ("_encode", "_encode_plain"):
        keep = getattr(tokenizer, name)
        monkeypatch.setattr(tokenizer, name, lambda words, keep=keep: seen.extend(words) or keep(words))
    texts = ["Harbour lights, harbour", "LIGHTS harbour.", None, "lights é3 harbour"]
    found = [ids.tolist() for ids in tokenizer.encode_all(texts)]
    assert found == [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted(seen) == sorted({",", ".", "harbour", "lights", "é3"})


def test_workers_keep_no_words_after_a_task(spark, tokenizer_file):
    packing.token_pieces(frame(spark, [text(k) for k in range(40)]), tokenizer_file, keep_ids=True).count()

    def held(batches):
        for batch in batches:
            words = max((len(t.words) for t in packing._tokenizers.values()), default=0)
            yield batch.assign(words=words)[["words"]]

    assert spark.range(40).mapInPandas(held, "words long").agg(F.max("words")).first()[0] <= 1


def test_fitted_patterns_need_about_as_few_sequences_as_best_fit():
    """Even lengths are hard to pack: best-fit itself stays half a percent above the sum of lengths."""
    histogram = np.bincount(np.random.default_rng(1).integers(1, 512, 20_000), minlength=513)
    plan = packing.plan_sequences(histogram, 512)
    best_fit = sum(times for _, times in packing.best_fit(dict(enumerate(histogram.tolist())), 512))
    assert plan.sequences <= 1.001 * best_fit


def test_classifier_learns_symbols_and_handles_odd_rows(spark):
    good = [text(k) for k in range(150)]
    bad = [text(1000 + k).replace(" ", " | ") for k in range(150)]
    docs = frame(spark, [*good, *bad, None, "", good[0]])
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300) if k % 3] + [(7, None)], "doc_id long, quality int")
    got = quality.classify(docs, labels)
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == 303 and got.columns[:3] == docs.columns
    unseen = [k for k in range(300) if k % 3 == 0]
    assert np.mean([rows[k].predicted == int(k < 150) for k in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[0].score == rows[302].score
    assert quality.classify(docs, labels.where("false")).agg(F.min("score"), F.max("score")).first() == (0.5, 0.5)


def test_quality_stage_keeps_columns_named_like_its_results(spark, tmp_path):
    spark.createDataFrame([(k, int(k < 20)) for k in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = frame(spark, [text(k) if k < 20 else text(k).replace(" ", " | ") for k in range(40)]).withColumn("score", F.lit("own"))
    kept = stages.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.score for r in kept.collect()} == {"own"}


def test_languages_by_profile(spark):
    samples = {"xa": "kalo mira tonu sela", "xb": "strengh wrocht fjord blanz"}
    rows = [(k, " ".join(random.Random(k).choices(s.split(), k=12)), lang)
            for k, (lang, s) in enumerate(list(samples.items()) * 20)] + [(90, None, "xa"), (91, "12 + 3!", "xb"), (92, "MIRA", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages.predict(docs, F.col("doc_id") % 4 != 0).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows[:40])
    assert got[90].lang_pred == got[91].lang_pred == "und" and got[92].lang_pred == "xa"
    none = languages.predict(docs.where("doc_id = 0"), F.lit(False)).first()
    assert (none.lang_pred, none.score) == ("und", 0.0)


def test_identifiers_match_plain_expressions(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(5)
    texts = ["".join(rng.choices("a1@.+- 4é%", k=60)) for _ in range(200)]
    texts += ["x 4111 1111 1111 1111 y", "1.2.3.4.5.6.7.008", "+1 (234) 567-8901", None, "", "9" * 5000, "a" * 5000]

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            total = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    found = frame(spark, texts).select("doc_id", private_data.listing(private_data.identifiers(F.col("text"))).alias("s"))
    for row in found.collect():
        want = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(plain.items())
                      for m in re.finditer(p, texts[row.doc_id] or "") if valid(kind, m[0]))
        assert row.s == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in want)


def test_texts_full_of_identifiers_take_little_time(spark):
    """The addresses are counted up, not anyone's."""
    addresses = [f"10.{k // 62500}.{k // 250 % 250}.{k % 250}" for k in range(30_000)]
    docs = frame(spark, [" é, ".join(addresses), "no address"])
    started = time.time()
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert clean == {0: " é, ".join(["[ip]"] * 30_000), 1: "no address"}
    places = docs.select(private_data.identifiers(F.col("text")).alias("s")).first().s
    assert [places[0].start, places[1].start, places[-1].value] == [0, len(addresses[0]) + 4, addresses[-1]]
    assert time.time() - started < 60


def test_words_that_reveal_an_identifier_are_removed(spark):
    """The address and the name beside it are invented."""
    told = [f"{text(k, 12)} Zarquon x9@mail.example {text(50 + k, 12)}" for k in range(8)]
    docs = frame(spark, [*told, *[text(100 + k) for k in range(40)], None])
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert all("Zarquon" not in clean[k] and "[email]" in clean[k] for k in range(8))
    assert all(clean[8 + k] == text(100 + k) for k in range(40)) and clean[48] is None


def test_revealing_words_are_removed_where_the_identifier_is_missing(spark):
    """The address and the name are invented."""
    told = [f"{text(k, 12)} Zarquon x9@mail.example {text(50 + k, 12)}" for k in range(12)]
    alone = [f"{text(200 + k, 12)} Zarquon, {text(250 + k, 12)}" for k in range(2)]
    docs = frame(spark, [*told, *alone, *[text(100 + k) for k in range(140)]])
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert [k for k in range(14) if "Zarquon" in clean[k]] == []
    assert all(clean[14 + k] == text(100 + k) for k in range(140))


def test_copies_neither_hide_nor_make_a_revealing_word(spark):
    """The addresses and names are invented."""
    told = [f"{text(k, 12)} Zarquon x9@mail.example {text(50 + k, 12)}" for k in range(12)]
    single = f"{text(300, 12)} Quibblex y7@post.example {text(350, 12)}"
    docs = frame(spark, [*told, *[told[0]] * 60, *[single] * 60, *[text(100 + k) for k in range(140)]])
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert [k for k in range(72) if "Zarquon" in clean[k]] == []
    assert all("Quibblex" in clean[72 + k] and "[email]" in clean[72 + k] for k in range(60))


def test_short_and_distant_names_in_few_texts_are_removed(spark):
    """The address and the name are invented."""
    told = [f"Dear Qy, {text(k, 60)} x9@mail.example" for k in range(3)]
    docs = frame(spark, [*told, *[f"Dear {text(100 + k)}" for k in range(150)]])
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert [clean[k] for k in range(3)] == [f"Dear , {text(k, 60)} [email]" for k in range(3)]
    assert all(clean[3 + k] == f"Dear {text(100 + k)}" for k in range(150))


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 24))
    x = base[rng.integers(0, 12, 150)] + rng.normal(size=(150, 24)) * 0.12
    rows = [(k, [float(v) for v in x[k]], int(k % 2)) for k in range(150)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 24, 0), (203, [float("nan")] * 24, 0), (204, rows[0][1], None),
             (205, [1.0, None], 0), (206, [], 1)]
    got = {r.vec_id: r for r in neighbours.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), tile=16).collect()}
    usable = [r for r in rows if r[0] <= 200]
    links = {r[0]: {s[0] for s in usable if s[0] != r[0] and s[2] == r[2] and np.dot(r[1], s[1])
                    >= 0.98 * np.linalg.norm(r[1]) * np.linalg.norm(s[1])} for r in usable}
    assert sum(map(len, links.values())) > 50
    for k, row in got.items():
        seen, todo = {k}, [k]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert (row.n_links, row.component_id, row.kept) == (len(links.get(k, ())), min(seen), k == min(seen))


def test_reordered_benchmark_passages_are_found(spark):
    item = text(1, 30).split()
    swapped = " ".join([text(2, 50), *item[15:], text(3, 5), *item[:15], text(4, 20)]).upper()
    docs = frame(spark, [swapped, text(5, 80), " ".join(item[:9]), None, "", " ".join(item * 3)])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "one two")], "item_id long, text string")
    for size in (1, 1 << 20):
        found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, items, block_bytes=size).collect()}
        assert set(found) == {(0, 7), (5, 7)} and found[0, 7].coverage == 1.0 and found[0, 7].tiles >= 2


def test_repeated_words_are_tiled_in_little_memory(spark, monkeypatch):
    index = decontaminate.Items([7], ["ka " * 200], 5)
    tracemalloc.start()
    (_, _, tiles), = index.found_in(next(iter(each_text(["ka " * 80_000], letter_classes()))))
    assert tiles == [(0, 0, 200)] and tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()
    rng = random.Random(6)
    for _ in range(40):
        a, b = (" ".join(rng.choices("xyz", k=n)) for n in (60, 30))
        words, index = next(iter(each_text([a], letter_classes()))), decontaminate.Items([1], [b], 3)
        found = []
        for most in (0, 1 << 20):
            monkeypatch.setattr(decontaminate, "MOST_SEEDS", most)
            found.append(list(index.found_in(words)))
        assert found[0] == found[1]


def test_dense_groups_of_vectors_keep_every_link():
    rng = np.random.default_rng(8)
    x = neighbours.unit(np.ones((700, 40)) + rng.normal(size=(700, 40)) * 0.14)
    i, j = neighbours.close_pairs(x, x[:300], np.eye(40), 0.98)
    want = np.argwhere(x @ x[:300].T >= 0.98)
    assert 0.1 < len(want) / 210_000 < 0.9 and sorted(zip(i, j)) == [tuple(p) for p in want]


def test_documents_link_as_by_brute_force(spark):
    texts = []
    for k in range(12):
        words = text(k, 60).split()
        for n in range(6):
            own = list(words)
            for at in random.Random(n).sample(range(60), n):
                own[at] = f"w{k}x{n}x{at}"
            texts.append(" ".join(own))
    texts += [None, "", " ", "one", "ONE", "one two", texts[0]]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 70 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in shingle_join.link(frame(spark, texts), words=4, percent=70).collect()}
    assert [got[k].component_id for k in range(len(texts))] == group
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]


def test_url_patterns_and_rules(spark):
    automaton = url_rules.Automaton(["*.a.b/**", "?x*/y", "**/ads/**", "k" * 70 + "*"])
    found = automaton.matches([".q.a.b/z/1", "1x22/y", "1x/2/y", "h/p/ads/q", "k" * 75, "", "é/ads/"])
    assert found.astype(int).tolist() == [[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0] * 4, [0, 0, 1, 0]]
    rules = {"com/": "allow", "example.com/en/": "block"}
    urls = ["http://WWW.Example.com/en/1?q", "http://example.com/fr", "http://xcom/", "http://a.com", None, "no scheme", "http://b.org/x.com/"]
    host, path = url_rules.canonical(F.col("text"))
    rows = (frame(spark, urls).select("doc_id", host.alias("host"), path.alias("path"))
            .withColumn("v", url_rules.judge(rules, {"**.org/**": "block"})("host", "path")).orderBy("doc_id").collect())
    assert [(r.v.rule, r.v.verdict) for r in rows] == [("example.com/en/", "block"), ("com/", "allow"), (None, "allow"), (None, "allow"),
                                                       (None, "allow"), (None, "allow"), (None, "block")]


def test_forward_recursion_sums_all_paths_and_training_helps(spark):
    model = markov.Model.first(2, 3)
    symbols = [0, 2, 1, 1]
    paths = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * model.emit[path[0], symbols[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[path[t], symbols[t]]
        paths += p
    table = np.array(symbols)[:, None]
    assert math.isclose(markov.forward(model, np.array([4]), table)[0][0], math.log(paths))
    _, states, *_ = markov.forward(model, np.array([4, 2]), np.array([[0, 1], [2, 0], [1, 0], [1, 0]]), keep=True)
    assert states.shape == (4, 2, 2) and np.allclose(states.sum(axis=1), [[1, 1], [1, 1], [1, 0], [1, 0]])
    texts = [text(k) for k in range(60)] + [None, "", "newword"]
    rows = markov.score(frame(spark, texts).withColumn("training", F.col("doc_id") < 50), states=2).collect()
    counts = Counter(w for t in texts[:50] for w in [*t.split(), None])
    size = sum(counts.values()) + len(counts) + 1
    for r in rows:
        tokens = [*(texts[r.doc_id] or "").split(), None]
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / size) for w in tokens), abs_tol=1e-6)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), sum(counts.values()))
        assert r.score < 0


def test_expected_counts_sum_over_all_paths():
    model, texts = markov.Model.first(2, 3), [[0, 2, 1], [1], [2, 2]]
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 3))
    for symbols in texts:
        weights = {}
        for path in np.ndindex(*[2] * len(symbols)):
            p = model.start[path[0]] * np.prod([model.emit[z, s] for z, s in zip(path, symbols)])
            weights[path] = p * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
        for path, p in weights.items():
            share = p / sum(weights.values())
            start[path[0]] += share
            for a, b in zip(path, path[1:]):
                move[a, b] += share
            for z, s in zip(path, symbols):
                emit[z, s] += share
    found = markov.expected_counts(model, [np.array(s, dtype="<u2").tobytes() for s in texts])
    assert all(np.allclose(x, y) for x, y in zip(found[1:], (start, move, emit)))


def test_empty_tables_give_empty_results(spark, tokenizer_file):
    none = frame(spark, []).withColumn("lang", F.lit("x"))
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pieces = packing.token_pieces(none, tokenizer_file).cache()
    for result in (quality.classify(none, labels), languages.predict(none, F.lit(True)), private_data.sanitise(none),
                   neighbours.link_vectors(vectors), decontaminate.find_leaks(none, items), shingle_join.link(none),
                   markov.score(none.withColumn("training", F.lit(True))), packing.pack(pieces)):
        assert result.count() == 0
