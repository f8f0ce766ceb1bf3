r"""Finding and removing personal data: identifiers by pattern, and the words that give them away.

E-mail and IP addresses, card and phone numbers are found by their form.  A
word that stands in the same texts as an identifier reveals it even when the
identifier is gone.  How much it reveals is measured over the corpus:
the pointwise mutual information of word and identifier as a share of the
identifier's own information, which is 1 if the word never occurs without it.
Words above a threshold are removed, unless so many meetings of word and
identifier may be chance; identifiers are generalised to their kind.

Everything runs as Spark SQL functions.  Patterns use possessive repeats and
start a run of characters only once, so long runs take linear time; ``\G``
lets a match follow the previous one directly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from tablealg.workspace import materialize, scratch_dir

PATTERNS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried at all.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
TERM = "term"

#: A word is a run of letters with their marks that no digit touches.
WORD = r"(?<![\p{L}\p{M}\p{N}])[\p{L}\p{M}]++(?!\p{N})"
#: Share of an identifier's information that a word may reveal, and chance of taking any word for revealing that is not tied to it.
MOST_REVEALED = 0.8
MISTAKE = 0.05

SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_address(text: Column) -> Column:
    """Whether all parts of a dotted number are at most 255, leading zeros aside."""
    def small(part: Column) -> Column:
        value = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(value) <= 3) & (F.lpad(value, 3, "0") <= "255")
    return F.forall(F.split(text, r"\."), small)


def is_card(text: Column) -> Column:
    """Whether a number has 14 to 19 digits and a valid check digit."""
    def weigh(digit: Column, place: Column) -> Column:
        value = digit.cast("int")
        double = 2 * value - F.when(value > 4, 9).otherwise(0)
        return F.when(place % 2 == 1, double).otherwise(value)
    number = digits(text)
    total = F.aggregate(F.transform(F.split(F.reverse(number), "(?!^)(?!$)"), weigh), F.lit(0), lambda s, x: s + x)
    return F.length(number).between(14, 19) & (total % 10 == 0)


CHECKS = {"ip": is_address, "card": is_card, "phone": lambda text: F.length(digits(text)).between(10, 15)}


def named(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it refers to it."""
    return F.transform(F.array(value), use)[0]


def fold(items: Column, start: Column, step, join) -> Column:
    """Fold an array by ``step`` in runs of about the square root of its length.

    ``join`` adds the state of a finished run to the state before it, and
    ``start`` makes a run's first state of that.  A state may hold a list: since
    every step copies it, one long fold would take time with the square of the length.
    """
    def runs(a: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(a))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(a) - 1, F.lit(0)), size), lambda k: F.slice(a, k + 1, size))

    return F.aggregate(named(items, runs), start(None), lambda s, run: named(F.aggregate(run, start(s), step), lambda t: join(s, t)))


def spans_of(text: Column, kind: str, pattern: str | Column, rank: int) -> Column:
    """All matches of a pattern with their places, counted in characters.

    The pieces between the matches give the places: each match starts where
    the pieces and matches before it end.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, regex, 0)
    state = f"struct<at:bigint,spans:{SPAN}>"

    def step(s: Column, pair: Column) -> Column:
        start = s["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["spans"], F.array(span)).cast(SPAN).alias("spans")).cast(state)

    def start(s: Column | None) -> Column:
        at = F.lit(0).cast("long") if s is None else s["at"]
        return F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans")).cast(state)

    def join(s: Column, run: Column) -> Column:
        return F.struct(run["at"].alias("at"), F.concat(s["spans"], run["spans"]).cast(SPAN).alias("spans")).cast(state)

    gaps = F.slice(F.split(text, regex, -1), 1, F.size(found))
    spans = fold(F.arrays_zip(gaps.alias("gap"), found.alias("value")), start, step, join)["spans"]
    if kind in CHECKS:
        spans = F.filter(spans, lambda x: CHECKS[kind](x["value"]))
    has_any = F.size(found) > 0
    if kind in HINTS:
        has_any = F.contains(text, F.lit(HINTS[kind])) & has_any
    return F.when(has_any, spans).otherwise(F.array().cast(SPAN))


def identifiers(text: Column) -> Column:
    """Spans of all identifiers in a text by start, then kind; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[spans_of(text, kind, p, k) for k, (kind, p) in enumerate(PATTERNS.items())]))


def outline(text: Column) -> Column:
    """The least hash of four successive words, which copies of a text share even if some words differ.

    Two texts share it with a chance equal to the share of such runs of words
    that they have in common.
    """
    state = "struct<a:bigint,b:bigint,c:bigint,least:bigint>"

    def step(s: Column, word: Column) -> Column:
        here = F.xxhash64(word)
        return F.struct(s["b"].alias("a"), s["c"].alias("b"), here.alias("c"),
                        F.least(s["least"], F.xxhash64(s["a"], s["b"], s["c"], here)).alias("least")).cast(state)

    start = F.struct(*[F.lit(0).cast("long").alias(k) for k in "abc"], F.lit(2**63 - 1).alias("least")).cast(state)
    return F.aggregate(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), start, step, lambda s: s["least"])


def words_of(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))


def revealing_terms(docs: DataFrame, marked: DataFrame, most_revealed: float = MOST_REVEALED, mistake: float = MISTAKE) -> DataFrame:
    """Terms that reveal more of an entity than allowed, in every document that holds them: (doc_id, term).

    ``marked`` are the documents with identifiers.  Both are counted over the
    whole corpus in texts with different outlines, so that copies of a text
    count once.  A pair must also meet more often than chance explains: by the
    Chernoff bound, unrelated words of the whole vocabulary give even one such
    pair for an entity with probability ``mistake`` at most.
    """
    folder = scratch_dir(docs.sparkSession, "terms")
    total = F.lit(float(max(docs.select("outline").distinct().count(), 2)))
    vocabulary = docs.select(F.explode(words_of(F.col("text"))).alias("term")).agg(F.approx_count_distinct("term")).first()[0]
    doubt = math.log(max(vocabulary, 1) / mistake)
    together, with_entity, with_term = F.col("together"), F.col("with_entity"), F.col("with_term")
    shared = F.log(together * total / (with_entity * with_term))
    own = F.log(total / with_entity)
    apart = with_term - together
    evidence = together * shared + F.when(apart > 0, apart * F.log(apart / with_term / (1 - with_entity / total))).otherwise(0.0)
    reveals = (own > 0) & (shared >= most_revealed * own) & (evidence >= doubt)

    names = marked.select("doc_id", "outline", F.explode(F.array_distinct(F.transform("spans", lambda x: F.lower(x["value"])))).alias("entity"))
    # No word can give more evidence than one in exactly the entity's texts, which rules out most entities early.
    entities = names.groupBy("entity").agg(F.countDistinct("outline").alias("with_entity")).where(with_entity * own >= doubt)
    names = materialize(names.join(entities, "entity"), f"{folder}/names")
    words = materialize(marked.select("doc_id", "outline", F.explode(words_of(F.col("text"))).alias("term")), f"{folder}/words")
    # A word is in at least as many texts as hold it beside any identifier, which rules out common words early.
    nearby = words.groupBy("term").agg(F.countDistinct("outline").alias("with_term"))
    pairs = (names.join(words.drop("outline"), "doc_id").groupBy("entity", "with_entity", "term")
             .agg(F.countDistinct("outline").alias("together")))
    pairs = materialize(pairs.join(nearby, "term").where(reveals).drop("with_term"), f"{folder}/pairs")
    held = materialize(docs.select("doc_id", "outline", F.explode(words_of(F.col("text"))).alias("term"))
                       .join(pairs.select("term").distinct(), "term", "left_semi"), f"{folder}/held")
    terms = held.groupBy("term").agg(F.countDistinct("outline").alias("with_term"))
    return held.join(pairs.join(terms, "term").where(reveals), "term", "left_semi").select("doc_id", "term")


def find(docs: DataFrame) -> DataFrame:
    """Personal data in every document: doc_id, ``spans`` (identifiers) and ``terms`` (spans of revealing words).

    ``docs`` has doc_id, which is unique, and text; a null text has no spans.
    Terms are marked in every document that holds them, whether or not it names
    the identifier, but never inside one.  The result's spans carry start, end
    (exclusive), kind and value.
    """
    folder = scratch_dir(docs.sparkSession, "private")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("outline", outline(F.col("text")))
    found = texts.withColumn("spans", identifiers(F.col("text")))
    marked = materialize(found.where(F.size("spans") > 0), f"{folder}/marked")
    listed = materialize(revealing_terms(texts, marked)
                         .groupBy("doc_id").agg(F.concat_ws("|", F.collect_set("term")).alias("listed")), f"{folder}/listed")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}])(?:"), "listed", F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    spans = spans_of(F.col("text"), TERM, pattern, len(PATTERNS))
    outside = F.filter(spans, lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    terms = materialize(docs.select("doc_id", "text").join(listed, "doc_id").withColumn("spans", identifiers(F.col("text")))
                        .select("doc_id", outside.alias("terms")), f"{folder}/terms")
    none = F.array().cast(SPAN)
    return (docs.select("doc_id").join(marked.select("doc_id", "spans").join(terms, "doc_id", "full"), "doc_id", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans"), F.coalesce("terms", none).alias("terms")))


def count_of(kind: str, spans: str = "spans") -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def listing(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))


def cleaned(text: Column, spans: Column) -> Column:
    """The text with each identifier replaced by its kind in brackets and revealing words removed.

    ``spans`` are sorted by start; of overlapping ones the first is named.
    """
    state = "struct<at:bigint,rest:string,parts:array<string>>"

    def step(s: Column, x: Column) -> Column:
        name = F.when(x["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("["), x["kind"], F.lit("]")))
        part = F.concat(F.substr(s["rest"], F.lit(1), (x["start"] - s["at"]).cast("int")), name)
        parts = F.when(x["start"] >= s["at"], F.concat(s["parts"], F.array(part))).otherwise(s["parts"])
        at = F.greatest(s["at"], x["end"])
        return F.struct(at.alias("at"), F.substr(s["rest"], (at - s["at"]).cast("int") + 1).alias("rest"), parts.alias("parts")).cast(state)

    def start(s: Column | None) -> Column:
        at, rest = (F.lit(0).cast("long"), text) if s is None else (s["at"], s["rest"])
        return F.struct(at.alias("at"), rest.alias("rest"), F.array().cast("array<string>").alias("parts")).cast(state)

    def join(s: Column, run: Column) -> Column:
        done = F.concat(s["parts"], F.array(F.array_join(run["parts"], "")))
        return F.struct(run["at"].alias("at"), run["rest"].alias("rest"), done.alias("parts")).cast(state)

    whole = named(fold(spans, start, step, join), lambda s: F.concat(F.array_join(s["parts"], ""), s["rest"]))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def sanitise(docs: DataFrame) -> DataFrame:
    """Documents with their text cleaned; other columns stay, and documents without personal data do not change."""
    found = find(docs).where((F.size("spans") > 0) | (F.size("terms") > 0))
    found = materialize(found.select("doc_id", F.array_sort(F.concat("spans", "terms")).alias("_spans")),
                        scratch_dir(docs.sparkSession, "spans"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cleaned(F.col("text"), F.col("_spans")))
    return docs.join(found, "doc_id", "left").withColumn("text", text).select(*docs.columns)
