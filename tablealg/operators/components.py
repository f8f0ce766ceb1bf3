"""Connected components of a graph given as a table of links.

Alternates two steps that only ever look at a node and its neighbours: link
all larger neighbours to the smallest one, then all smaller ones to it.  The
table never gains links and ends as stars around each component's smallest
node.  Groups are reduced to their minimum before rows meet, so a node with
very many links is not gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablealg.workspace import materialize, scratch_dir

#: Links that are looked at together when they are thinned out.
MOST_LINKS = 1_000_000


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step on links (a, b): neighbours above (or up to) each node are linked to the smallest around it."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.union(links.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        moved = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        both = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        moved = both.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select("u", "m"))
    return moved.where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether links (a, b) from larger to smaller nodes are stars: each a has one link, to a node without any."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or up + down > 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component, as (node, component).

    ``links`` has columns a and b of one type that can be ordered, such as
    integers or structs of them; order, repeats and loops do not matter.
    """
    folder = scratch_dir(links.sparkSession, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    for step in range(100):
        links = materialize(_star(_star(links, True), False) if step else links, f"{folder}/{step}")
        if _settled(links):
            break
    else:
        raise RuntimeError("components did not settle within 100 steps")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _thinner() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The thinning of one task's links (k, i, j); made here, so workers need not import this module."""
    def stars(links: pd.DataFrame) -> pd.DataFrame:
        """Links (k, i, j) from every index to the smallest one that these links connect it with."""
        ends = pd.DataFrame({"k": np.tile(links["k"], 2), "i": np.concatenate([links["i"], links["j"]])})
        nodes = ends.drop_duplicates().sort_values(["k", "i"], ignore_index=True)
        a, b = np.split(ends.groupby(["k", "i"]).ngroup().to_numpy(), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
        nodes["j"] = nodes["i"].to_numpy()[root]
        return nodes[nodes["i"] != nodes["j"]]

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stars of up to ``MOST_LINKS`` links at a time."""
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= MOST_LINKS:
                yield stars(pd.concat(held))
                held, rows = [], 0
        if rows:
            yield stars(pd.concat(held))

    return thin


def thin_links(links: DataFrame, piece: int = 1 << 16) -> DataFrame:
    """Fewer links (k, i, j) that connect the same indices i and j of each graph k.

    Links of up to ``piece`` neighbouring indices meet in one task, which makes
    stars of up to ``MOST_LINKS`` links at a time.  Long chains thus shrink before
    links are followed across the cluster, which takes more steps the longer they are.
    """
    near = links.select("k", "i", "j").repartition("k", F.floor(F.col("i") / piece)).sortWithinPartitions("k", "i")
    return near.mapInPandas(_thinner(), "k bigint, i bigint, j bigint")


def shorten_links(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) that connect the same integer nodes: stars of all links that are in one task.

    Tasks take about ``MOST_LINKS`` links each.  ``links`` is read twice and should be a written table.
    """
    tasks = -(-links.count() // MOST_LINKS) or 1
    pairs = links.select(F.lit(0).cast("bigint").alias("k"), F.col("a").alias("i"), F.col("b").alias("j")).coalesce(tasks)
    return pairs.mapInPandas(_thinner(), "k bigint, i bigint, j bigint").select(F.col("i").alias("a"), F.col("j").alias("b"))
