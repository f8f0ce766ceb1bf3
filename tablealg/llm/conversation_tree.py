"""The tree of shared beginnings of conversations, and how many words it saves to store each once.

Every turn has an id of 16 bytes: a hash of its role and text, and its number
of words.  A conversation is the string of its turns' ids, and tasks put their
strings into adaptive radix trees.  A task's tree only knows its own
conversations, but its totals per prefix are few and add up: Spark sums them
by prefix, so a beginning that very many conversations share costs one row a task.

Sums over whole subtrees become sums over conversations.  Each prefix belongs to
the smallest conversation that has it, and a conversation's own prefixes are its
last ones.  The words of all earlier turns are what sharing saves for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablealg.llm.radix_tree import ROOT, RadixTree
from tablealg.workspace import materialize, scratch_dir

HASH_BYTES = 12
WIDTH = HASH_BYTES + 4
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of strings that a task's tree holds at most before it reports its totals and starts anew.
TREE_BYTES = 64 << 20
#: Conversation ids in a piece of a listing.
LISTED = 1000


def turn_id(role: str = "role", text: str = "text"):
    """Hash of role and text followed by the text's number of words; null counts as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")
    return F.concat(F.substring(digest, 1, HASH_BYTES), F.unhex(words))


def as_strings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation as the ``string`` of its turns' ids, with the id of that whole string as a prefix (``end``)."""
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id().alias("id")).alias("own"))
    if conversations is not None:
        extra = conversations.where("conv_id is not null").select("conv_id")
        rows = rows.unionByName(extra, allowMissingColumns=True)
    ids = F.transform(F.sort_array(F.collect_list("own")), lambda x: x["id"])
    end = F.aggregate("ids", F.lit(ROOT), lambda parent, x: F.unhex(F.md5(F.concat(parent, x))))
    joined = F.unhex(F.array_join(F.transform("ids", lambda x: F.hex(x)), ""))
    return rows.groupBy("conv_id").agg(ids.alias("ids")).select("conv_id", joined.alias("string"), end.alias("end"))


def _trees(strings: DataFrame, columns: list[str], report, schema: str) -> DataFrame:
    """``report`` of a radix tree for every ``TREE_BYTES`` of each task's strings; ``columns`` are the values inserted."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = None
        for batch in batches:
            for string, *values in zip(batch["string"], *(batch[c] for c in columns)):
                tree = tree or RadixTree(WIDTH)
                tree.insert(string, *values)
                if tree.size > TREE_BYTES:
                    yield report(tree)
                    tree = None
        if tree:
            yield report(tree)

    return strings.select("string", *columns).mapInPandas(build, schema)


def _members(tree: RadixTree) -> pd.DataFrame:
    """Prefixes with their number of strings and smallest conversation."""
    rows = [(own, parent, depth, strings, least) for own, parent, depth, _, strings, least, _, _ in tree.prefixes()]
    return pd.DataFrame(rows, columns=["node", "parent", "depth", "n_convs", "conv_id"])


def _savings(tree: RadixTree) -> pd.DataFrame:
    """Prefixes with the leaves and saved words of all that continues them; the owner of a prefix saves nothing."""
    saved: dict[bytes, int] = {}
    rows = []
    for own, parent, depth, item, strings, _, first, leaves in tree.prefixes():
        words = int.from_bytes(item[HASH_BYTES:], "big")
        total = saved.pop(own, 0) + (strings - (first <= depth)) * words
        saved[parent] = saved.get(parent, 0) + total
        rows.append((own, leaves, total))
    return pd.DataFrame(rows, columns=["node", "n_leaves", "saved_tokens"])


def listings(strings: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of the conversations that end at each prefix.

    Ids are joined in pieces of bounded size first.  The pieces of a prefix
    then pass through one running hash, so none is ever held as a whole.
    """
    pieces = (strings.groupBy("end", F.floor(F.col("conv_id") / LISTED).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, running = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["end"], batch["ids"]):
                if own == end:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((end, running.hexdigest()))
                end, running = own, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if running:
            yield pd.DataFrame([(end, running.hexdigest())], columns=["node", "ends_sha256"])

    return (pieces.repartition("end").sortWithinPartitions("end", "piece").select("end", "ids")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (role and text of the first turns) of any conversation.

    ``turns`` has conv_id (an integer), turn, role and text.  Turns are ordered
    by ``turn``, null first, equal ones by their ids; a repeated row is a turn of
    its own.  ``conversations`` may add conversations without turns, which only
    the empty beginning has.  Rows with a null conv_id are left out.  A
    conversation's ids, 16 bytes a turn, must fit into one row.

    Returns conv_id (the smallest with that beginning), depth (turns),
    parent_conv_id (of the beginning one turn shorter), n_convs, n_children,
    n_leaves (longest beginnings that continue it, itself included),
    saved_tokens (words that need not be stored again from this beginning's last
    turn on) and ends_sha256 (of the ids of conversations that end there).
    """
    folder = scratch_dir(turns.sparkSession, "beginnings")
    strings = materialize(as_strings(turns, conversations), f"{folder}/strings")
    kind = dict(strings.dtypes)["conv_id"]

    members = _trees(strings, ["conv_id"], _members, f"node binary, parent binary, depth int, n_convs long, conv_id {kind}")
    nodes = materialize(members.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                                    F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), f"{folder}/nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), f"{folder}/children")

    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    owned = strings.join(own, "conv_id", "left").select("string", "conv_id", F.coalesce("first", F.lit(2**31 - 1)).alias("first"),
                                                        F.coalesce("leaf", F.lit(0)).alias("leaf"))
    savings = (_trees(owned, ["conv_id", "first", "leaf"], _savings, "node binary, n_leaves long, saved_tokens long")
               .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(savings, "node").join(listings(strings), "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
