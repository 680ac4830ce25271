"""Connected components and two-colouring by repeated contraction.

In every round each vertex moves to one vertex among itself and its neighbours: the first in a
random order of that round.  The links between the places moved to keep every component
connected, and there are several times fewer of them (Łącki, Mirrokni and Włodarczyk, "Connected
Components at Scale via Local Contractions", 2018).  When no link is left, following
the moves backwards gives the place where each vertex ended.  The number of rounds grows with the
logarithm of the graph size, not with its diameter.

A link also says whether its ends lie on different sides (``odd`` is 1), and a move whether it
changes the side (``turn``).  An odd link from a place to itself stays to the end: its component has an
odd cycle or a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.operators.graph import GRAPH_KEYS
from graphmatch.session import drop_tables, persist_table


def _moves(links: DataFrame, k: list[str], round_no: int) -> DataFrame:
    """``(keys, id, to, turn)`` for every end of ``links``."""
    both = links.select(*k, F.col("x").alias("id"), F.col("y").alias("to"), "odd").unionByName(
        links.select(*k, F.col("y").alias("id"), F.col("x").alias("to"), "odd")
    )
    # The last bit of a place in the order tells the side, so that both are kept by one minimum.
    place = lambda col: F.xxhash64(col, F.lit(round_no)).bitwiseAND(F.lit(-2))
    first = both.withColumn("place", place("to").bitwiseOR(F.col("odd").cast("bigint")))
    first = first.groupBy(*k, "id").agg(F.min_by("to", "place").alias("to"), F.min("place").alias("place"))
    moves = F.col("place") < place("id")
    turn = F.when(moves, F.col("place").bitwiseAND(F.lit(1))).otherwise(0).cast("int")
    return first.select(*k, "id", F.when(moves, F.col("to")).otherwise(F.col("id")).alias("to"), turn.alias("turn"))


def contract(links: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, id, component, side)`` for every end of ``links (keys, x, y, odd)``.

    ``component`` is the smallest id of the component.  ``side`` is 1 where the links to it
    have an odd sum, 0 where it is even, and null where it depends on the way taken.
    """
    k = list(keys)
    links = persist_table(links.select(*k, "x", "y", F.col("odd").cast("int").alias("odd")))
    rounds: list[DataFrame] = []
    while not rounds or not links.where("x <> y").isEmpty():
        moves = persist_table(_moves(links, k, len(rounds)))
        rounds.append(moves)
        moved = links
        for end in ("x", "y"):
            moved = moved.join(moves.toDF(*k, end, f"{end}_to", f"{end}_turn"), [*k, end])
        odd = F.col("odd").bitwiseXOR(F.col("x_turn")).bitwiseXOR(F.col("y_turn"))
        moved = moved.select(*k, F.least("x_to", "y_to").alias("x"), F.greatest("x_to", "y_to").alias("y"), odd.alias("odd"))
        before, links = links, persist_table(moved.where("x <> y or odd = 1").distinct())
        drop_tables(before)

    ended = rounds.pop()
    while rounds:
        moves, later = rounds.pop(), ended.toDF(*k, "to", "end", "end_turn")
        turn = F.col("turn").bitwiseXOR(F.coalesce("end_turn", F.lit(0)))
        joined = moves.join(later, [*k, "to"], "left").select(*k, "id", F.coalesce("end", "to").alias("to"), turn.alias("turn"))
        before, ended = ended, persist_table(joined)
        drop_tables(before, moves)
    first = ended.groupBy(*k, "to").agg(F.min("id").alias("component"), F.min_by("turn", "id").alias("first_turn"))
    first = persist_table(first.join(links.select(*k, F.col("x").alias("to"), "odd"), [*k, "to"], "left"))
    side = F.when(F.col("odd").isNull(), F.col("turn").bitwiseXOR(F.col("first_turn")))
    out = persist_table(ended.join(first, [*k, "to"]).select(*k, "id", "component", side.alias("side")))
    drop_tables(ended, first, links)
    return out


def star_forest(pairs: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Contract ``(keys, a, b)`` pairs with ``a > b`` until each points at its component minimum."""
    labels = contract(pairs.select(*keys, F.col("a").alias("x"), F.col("b").alias("y"), F.lit(0).alias("odd")), keys)
    return labels.where("id <> component").select(*keys, F.col("id").alias("a"), F.col("component").alias("b"))


def label_components(
    nodes: DataFrame, links: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """``(keys, id, component)`` for ``nodes`` ``(keys, id)`` linked by ``links`` ``(keys, x, y)``.

    ``component`` is the smallest id of the node's component.
    """
    k = list(keys)
    pairs = links.where(F.col("x") != F.col("y")).select(
        *k, F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")
    )
    stars = star_forest(pairs, k)
    return nodes.join(stars.withColumnRenamed("a", "id"), [*k, "id"], "left").select(
        *k, "id", F.coalesce("b", "id").alias("component")
    )


def connected_components(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Every vertex with the smallest vertex id of its component."""
    links = edges.select(*keys, F.col("src").alias("x"), F.col("dst").alias("y"), F.lit(0).alias("odd"))
    return contract(links, keys).drop("side")


def bipartite_sides(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, id, component, side)``; ``side`` is null in components with an odd cycle or loop."""
    return contract(edges.select(*keys, F.col("src").alias("x"), F.col("dst").alias("y"), F.lit(1).alias("odd")), keys)


def bipartite_summary(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, is_bipartite, n_components, odd_components)`` per graph."""
    k = list(keys)
    comps = (
        bipartite_sides(edges, keys)
        .groupBy(*k, "component")
        .agg(F.max(F.col("side").isNull().cast("int")).alias("odd"))
    )
    return comps.groupBy(*k).agg(
        (F.sum("odd") == 0).alias("is_bipartite"),
        F.count(F.lit(1)).alias("n_components"),
        F.sum("odd").cast("bigint").alias("odd_components"),
    )


def component_matching_bound(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, n_components, bound, naive_bound)``: sum of half component sizes vs half the vertices."""
    k = list(keys)
    sizes = connected_components(edges, keys).groupBy(*k, "component").agg(
        F.count(F.lit(1)).alias("n")
    )
    return sizes.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n_components"),
        F.sum(F.floor(F.col("n") / 2)).cast("bigint").alias("bound"),
        F.floor(F.sum("n") / 2).cast("bigint").alias("naive_bound"),
    )
