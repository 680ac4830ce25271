"""A maximal matching of live graphs, repaired where changes touch it.

Two change logs are kept: the current edges, and the matching, whose pairs are
added and removed like edges.  A pair can join the matching only if it is a new
edge or touches a vertex whose own pair was just removed, so a batch looks at
those edges alone.  The rest of the logs is scanned, but neither shuffled nor
written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmatch.operators.matching import broadcast_row_limit, luby_from_pairs
from graphmatch.session import persist
from graphmatch.streaming.events import CHANGE_SCHEMA, COMPACT_EVERY, compact_changes, current_edges, pair_changes
from graphmatch.streaming.sources import finished_batches, read_batches, run_available, write_batch

PAIR = ["graph_id", "u", "v"]


def _sized(rows: DataFrame) -> DataFrame:
    """Stored ``rows``, marked for broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= broadcast_row_limit(rows.sparkSession) else rows


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select("graph_id", F.explode(F.array("u", "v")).alias("id")).distinct()


def _among(pairs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Picks the rows of the given pairs."""
    wanted = _sized(pairs.select(*PAIR))
    return lambda rows: rows.join(wanted, PAIR, "left_semi")


def _touching(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Picks the rows with an end among ``ids (graph_id, id)``, some of them twice."""
    ids = _sized(persist(ids))
    at = lambda rows, end: rows.join(ids.withColumnRenamed("id", end), ["graph_id", end], "left_semi").select(*rows.columns)
    return lambda rows: at(rows, "u").unionByName(at(rows, "v"))


def _repairs(spark: SparkSession, edges: str, matching: str, touched: DataFrame, seed: int) -> DataFrame:
    """``(graph_id, u, v, action)``: what to change in the matching after the edges ``touched``."""
    present = persist(current_edges(spark, edges, _among(touched)).select(*PAIR))
    gone = persist(touched.join(present, PAIR, "left_anti"))
    broken = persist(current_edges(spark, matching, _among(gone)).select(*PAIR))
    beside = current_edges(spark, edges, _touching(_ends(broken))).select(*PAIR)
    open_edges = persist(present.unionByName(beside).where("u <> v").distinct())
    held = current_edges(spark, matching, _touching(_ends(open_edges))).select(*PAIR)
    taken = _sized(persist(_ends(held.join(broken, PAIR, "left_anti"))))
    for end in ("u", "v"):
        open_edges = open_edges.join(taken.withColumnRenamed("id", end), ["graph_id", end], "left_anti")
    added = luby_from_pairs(open_edges, seed, max_rounds=None).pairs.select(*PAIR, F.lit("add").alias("action"))
    return added.unionByName(broken.withColumn("action", F.lit("remove")))


def repair_live_matching(
    spark: SparkSession,
    events: DataFrame,
    out: str,
    checkpoint: str,
    seed: int = 42,
    compact_every: int = COMPACT_EVERY,
):
    """Keep a maximal matching of every live graph in ``<out>/matching`` as edge events arrive.

    After each batch the matching is valid and maximal, and every pair whose edge
    is still there has stayed.  The matching is written last: a batch that has it
    is complete, so a repetition after a stop changes nothing.
    """
    edges, matching = f"{out}/changes", f"{out}/matching"

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id in finished_batches(spark, matching):
            return
        write_batch(pair_changes(batch), edges, batch_id)
        touched = read_batches(spark, edges, CHANGE_SCHEMA, before=batch_id + 1, since=batch_id).select(*PAIR)
        repairs = _repairs(spark, edges, matching, touched, seed)
        stamped = repairs.select(
            *PAIR, F.lit(0).cast("timestamp").alias("event_time"), F.lit(batch_id).cast("bigint").alias("event_id"), "action"
        )
        write_batch(stamped, matching, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_changes(spark, edges)
            compact_changes(spark, matching)

    return run_available(events.writeStream.foreachBatch(sink), checkpoint)


def live_partners(spark: SparkSession, out: str) -> DataFrame:
    """``(graph_id, id, partner)`` for every vertex of a current edge; ``partner`` is null if it is free."""
    pairs = current_edges(spark, f"{out}/matching")
    both = pairs.select("graph_id", F.col("u").alias("id"), F.col("v").alias("partner")).unionByName(
        pairs.select("graph_id", F.col("v").alias("id"), F.col("u").alias("partner"))
    )
    return _ends(current_edges(spark, f"{out}/changes")).join(both, ["graph_id", "id"], "left")
