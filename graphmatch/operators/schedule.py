"""Time slots for all pairs of a graph, so that no vertex is busy twice in one slot.

A pair shares its vertices with at most ``2 D - 2`` others, where ``D`` is the
largest number of pairs of any vertex, so one of ``2 D - 1`` slots is always free
for it.  In every round each open pair asks for a slot, drawn by a hash, that is
free at both of its vertices, and gets it unless another pair is preferred there.
Most pairs are placed in the first rounds.  The others look at twice as many
slots in each round, until they look at all of them, so that none is left over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.operators.graph import GRAPH_KEYS
from graphmatch.operators.matching import broadcast_row_limit, match_round
from graphmatch.session import join_hot, persist


def schedule_pairs(pairs: DataFrame, seed: int = 42, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, u, v, slot)`` for distinct non-loop ``pairs (keys, u, v)``, with slots from 1 to ``2 D - 1``.

    Graphs are scheduled independently; a slot may stay empty.
    """
    k, limit = list(keys), broadcast_row_limit(pairs.sparkSession)
    pairs = persist(pairs.select(*k, "u", "v"))
    ends = lambda rows, *more: rows.select(*k, F.explode(F.array("u", "v")).alias("id"), *more)
    n_slots = (2 * F.max("n") - 1).alias("slots")
    slots = persist(ends(pairs).groupBy(*k, "id").agg(F.count("*").alias("n")).groupBy(*k).agg(n_slots))
    sized = pairs.join(F.broadcast(slots), k) if slots.count() <= limit else join_hot(pairs, slots, k)
    live = persist(sized.withColumn("pair_no", F.monotonically_increasing_id()))
    placed = live.where("false").select(*k, "u", "v", F.lit(0).cast("bigint").alias("slot"))
    width, left = 1, live.count()
    while left:
        start = F.xxhash64("u", "v", F.lit(seed), F.lit(width))
        step = F.explode(F.sequence(F.lit(0), F.least(F.lit(width), "slots") - 1)).alias("step")
        asked = live.select("*", step).withColumn("slot", F.pmod(F.pmod(start, "slots") + F.col("step"), "slots") + 1)
        if width > 1:
            near = ends(live).distinct()
            busy = ends(placed, "slot").join(F.broadcast(near) if 2 * left <= limit else near, [*k, "id"], "left_semi")
            for end in ("u", "v"):
                asked = asked.join(busy.withColumnRenamed("id", end), [*k, end, "slot"], "left_anti")
            asked = asked.groupBy(*k, "u", "v", "pair_no").agg(F.min_by("slot", "step").alias("slot"))
        # The pairs of one slot are a matching, so a round of matching decides who gets it.
        won = persist(match_round(asked, [*k, "slot"], F.col("pair_no"), "min", 0).withColumnRenamed("key", "pair_no"))
        n_won = won.count()
        placed = placed.unionByName(won.select(*k, "u", "v", "slot"))
        gone = won.select("pair_no")
        live = persist(live.join(F.broadcast(gone) if n_won <= limit else gone, "pair_no", "left_anti"))
        width, left = 2 * width, left - n_won
    return placed
