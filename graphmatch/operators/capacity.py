"""Matchings in which the vertices of one side take several partners.

The pairs have one order that both sides share, so the sequential sweep over it
is also the only stable assignment (Gale and Shapley, "College Admissions and
the Stability of Marriage", 1962).  It is found in parallel: everyone asks for
their best remaining pair, and a full partner turns down all pairs that come
after the last one it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmatch.operators.matching import broadcast_row_limit, ranked_candidates
from graphmatch.session import join_hot, persist


def assign_with_capacity(pairs: DataFrame, order: Sequence[str | Column], capacity: int) -> DataFrame:
    """Give each ``member`` at most one ``host``, and each host at most ``capacity`` members.

    ``pairs (member, host, ...)`` has one row per possible pair, without nulls.
    Returns ``(member, host)`` of the accepted ones: those that a sweep in
    ``order`` takes because the member is still free and the host has room.
    ``order`` must not leave ties.

    A round keeps at most one row per member and ``capacity + 1`` per host, so a
    host that everybody asks for is cut down before the shuffle.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    limit = broadcast_row_limit(pairs.sparkSession)
    live = persist(ranked_candidates(pairs, order, ()).select("member", "host", "rank"))
    by_rank = Window.partitionBy("host").orderBy("rank")
    rounds = 0
    while True:
        asked = live.groupBy("member").agg(F.min_by("host", "rank").alias("host"), F.min("rank").alias("rank"))
        held = persist(asked.withColumn("place", F.row_number().over(by_rank)).where(F.col("place") <= capacity + 1))
        if held.where(F.col("place") > capacity).isEmpty():
            return held.select("member", "host")
        last = held.where(F.col("place") == capacity).select("host", F.col("rank").alias("last"))
        small = last.count() <= limit
        known = live.join(F.broadcast(last), "host", "left") if small else join_hot(live, last, ["host"], "left")
        live = known.where("last is null or rank <= last").select("member", "host", "rank")
        rounds += 1
        if not small or rounds % 4 == 0:
            live = persist(live)
