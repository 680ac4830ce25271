"""Building on a matching: enlarging it, and merging matched vertices.

A maximal matching can be enlarged where a matched pair ``(x, y)`` has two
different free vertices ``a`` next to ``x`` and ``b`` next to ``y``: the pair is
replaced by ``(a, x)`` and ``(y, b)``.  Once no such pair is left, the matching
has at least two thirds of the largest possible size.

Merging each matched pair into one vertex gives a smaller graph of the same
shape, the usual first step of partitioning and clustering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.operators.graph import GRAPH_KEYS, half_edges, pair_counts
from graphmatch.session import persist


def enlarge_matching(pairs: DataFrame, candidates: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """A maximal matching ``(keys, u, v)`` with every possible one-for-two replacement made.

    ``candidates`` are the graph's distinct non-loop pairs.  In each round every
    matched pair proposes two free neighbours, every free vertex accepts its
    best proposal, and proposals accepted by both are carried out.  Vertices that
    become matched had no free neighbours, so only the original pairs take part
    and the links between them and free vertices only ever get fewer.
    """
    k = list(keys)
    pairs = persist(pairs.select(*k, "u", "v"))
    ends = F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(0).alias("side")),
                             F.struct(F.col("v").alias("id"), F.lit(1).alias("side"))))
    matched = persist(pairs.select(*k, "u", "v", ends.alias("e")).select(*k, "u", "v", "e.*"))
    taken = matched.select(*k, "id")
    links = persist(
        half_edges(candidates, keys)
        .join(taken.withColumnRenamed("id", "other"), [*k, "other"], "left_anti")
        .join(matched, [*k, "id"])
        .select(*k, "u", "v", "side", F.col("other").alias("free"))
    )
    changes = []
    round_no = 0
    while True:
        swaps = persist(_accepted_swaps(links, k, round_no))
        if swaps.isEmpty():
            break
        changes.append(swaps)
        used = swaps.select(*k, F.explode(F.array("a", "b")).alias("free"))
        links = persist(
            links.join(swaps.select(*k, "u", "v"), [*k, "u", "v"], "left_anti").join(used, [*k, "free"], "left_anti")
        )
        round_no += 1
    if not changes:
        return pairs
    swaps = changes[0]
    for more in changes[1:]:
        swaps = swaps.unionByName(more)
    new = swaps.select(*k, F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("u").alias("y")),
                                             F.struct(F.col("b").alias("x"), F.col("v").alias("y")))).alias("p"))
    return pairs.join(swaps, [*k, "u", "v"], "left_anti").unionByName(
        new.select(*k, F.least("p.x", "p.y").alias("u"), F.greatest("p.x", "p.y").alias("v"))
    )


def _accepted_swaps(links: DataFrame, k: list[str], round_no: int) -> DataFrame:
    """``(keys, u, v, a, b)``: pairs to replace by ``(a, u)`` and ``(v, b)``, no free vertex used twice."""
    # The first and last free neighbour in a seeded order are enough: two ends
    # with only one and the same neighbour cannot both get one.
    option = F.struct(F.xxhash64("free", F.lit(round_no)).alias("h"), "free")
    first = F.col("side") == 0
    options = links.groupBy(*k, "u", "v").agg(
        F.min(F.when(first, option)).alias("a1"),
        F.max(F.when(first, option)).alias("a2"),
        F.min(F.when(~first, option)).alias("b1"),
        F.max(F.when(~first, option)).alias("b2"),
    )
    a1, a2, b1, b2 = (F.col(f"{c}.free") for c in ("a1", "a2", "b1", "b2"))
    proposals = options.select(
        *k, "u", "v", F.when((a1 == b1) & (b1 == b2), a2).otherwise(a1).alias("a"), b1.alias("b1"), b2.alias("b2")
    ).select(*k, "u", "v", "a", F.when(F.col("a") == F.col("b1"), F.col("b2")).otherwise(F.col("b1")).alias("b"))
    proposals = proposals.where("a <> b").withColumn(
        "rank", F.struct(F.xxhash64("u", "v", F.lit(round_no)).alias("h"), "u", "v")
    )
    best = (
        proposals.select(*k, "a", "b", "rank", F.explode(F.array("a", "b")).alias("free"))
        .groupBy(*k, "free")
        .agg(F.min(F.struct("rank", "a", "b")).alias("p"))
    )
    return (
        best.groupBy(*k, "p")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n = 2")
        .select(*k, "p.rank.u", "p.rank.v", "p.a", "p.b")
    )


def merge_matched(edges: DataFrame, pairs: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """The graph with every matched pair merged: ``(keys, u, v, weight)``.

    A merged vertex has the smaller id of its pair.  ``weight`` counts the rows
    of ``edges`` between two vertices; rows inside a merged vertex vanish.
    """
    k = list(keys)
    moved = persist(pairs.select(*k, F.col("v").alias("id"), F.col("u").alias("merged")))
    rows = pair_counts(edges, keys)
    for end in ("u", "v"):
        rows = (
            rows.join(moved.withColumnRenamed("id", end), [*k, end], "left")
            .withColumn(end, F.coalesce("merged", end))
            .drop("merged")
        )
    return (
        rows.where("u <> v")
        .groupBy(*k, F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .agg(F.sum("copies").alias("weight"))
    )
