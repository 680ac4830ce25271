"""Jobs over the change stream of a live graph (``edge_events``).

Each event adds or removes an edge ``(src, dst)`` at ``event_time``; events
arrive at ``received_at``, may be delivered twice (identical copies), arrive
up to days late, and may be broken (null endpoint, unknown action).

No event is ever too late: what was delivered is remembered in tables, not in a
state that expires.  Copies of an event are recognised by looking it up among the
delivered events of its date.

The live edge set is a change log: every micro-batch appends the deciding event
of each pair it touched, and a pair's latest ``(event_time, event_id)`` over all
batches decides.  From time to time the log is compacted into a snapshot, so that
reads grow with the edge set and not with its history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmatch.operators import matching as M
from graphmatch.session import persist
from graphmatch.streaming.sources import finished_batches, read_batches, run_available, write_batch

ACTIONS = ("add", "remove")
CHANGE_SCHEMA = "graph_id bigint, u bigint, v bigint, event_time timestamp, event_id bigint, action string"
EVENT_SCHEMA = (
    "event_id bigint, graph_id bigint, src bigint, dst bigint, action string, "
    "event_time timestamp, received_at timestamp"
)
# The change log is compacted after this many batches.
COMPACT_EVERY = 10


def normalized_action() -> Column:
    return F.lower(F.trim(F.col("action")))


def valid_events(events: DataFrame) -> DataFrame:
    """Events with both endpoints and a known action, action normalized."""
    return events.withColumn("action", normalized_action()).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("action").isin(*ACTIONS)
    )


def broken_events(events: DataFrame) -> DataFrame:
    """Events that cannot be applied, with the reason."""
    reason = (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("null_endpoint"))
        .when(~normalized_action().isin(*ACTIONS), F.lit("unknown_action"))
    )
    return events.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- dedup


def write_new_events(events: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write and return the events that no earlier batch of ``table`` has, one copy of each.

    Copies are identical, so only the dates that occur in ``events`` are looked
    up; the table is laid out by date.
    """
    spark, schema = events.sparkSession, f"{EVENT_SCHEMA}, event_date date"
    once = persist(
        events.dropDuplicates(["event_id"])
        .withColumn("event_date", F.coalesce(F.to_date("event_time"), F.lit("1970-01-01").cast("date")))
        .select(*spark.createDataFrame([], schema).columns)
    )
    dates = [row[0] for row in once.select("event_date").distinct().collect()]
    known = read_batches(spark, table, schema, before=batch_id).where(F.col("event_date").isin(dates))
    fresh = once.join(known.select("event_date", "event_id"), ["event_date", "event_id"], "left_anti")
    write_batch(fresh, table, batch_id, partition_by="event_date")
    return read_batches(spark, table, schema, before=batch_id + 1, since=batch_id)


def dedup_events(spark: SparkSession, events: DataFrame, out: str, checkpoint: str):
    """Deliver each valid event once to ``<out>/events``; broken ones go once to ``<out>/quarantine``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_new_events(valid_events(batch), f"{out}/events", batch_id)
        write_new_events(broken_events(batch), f"{out}/quarantine", batch_id)

    return run_available(events.writeStream.foreachBatch(sink), checkpoint)


def delivered_events(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/events", EVENT_SCHEMA)


# ----------------------------------------------------------- edge state


def _deciding(changes: DataFrame) -> DataFrame:
    """The latest change of every pair."""
    last = F.max(F.struct("event_time", "event_id", "action")).alias("last")
    return changes.groupBy("graph_id", "u", "v").agg(last).select(
        "graph_id", "u", "v", "last.event_time", "last.event_id", "last.action"
    )


def pair_changes(events: DataFrame) -> DataFrame:
    """The deciding event of every pair that ``events`` touch."""
    oriented = valid_events(events).select(
        "graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), "event_time", "event_id", "action"
    )
    return _deciding(oriented)


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}-compacted"


def compact_changes(spark: SparkSession, table: str) -> None:
    """Merge the change log at ``table`` into a snapshot of the deciding change of every pair.

    Pairs in place and removed pairs lie in separate folders: reading the edges
    skips the removed ones, which are kept so that an older ``add`` that arrives
    later does not bring a pair back.  A snapshot counts once it is complete.
    """
    logged, merged = finished_batches(spark, table), finished_batches(spark, _snapshots(table))
    if logged and logged[-1] > max(merged, default=-1):
        write_batch(_state(spark, table), _snapshots(table), logged[-1], partition_by="action")


def _state(spark: SparkSession, table: str, only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The deciding change of every pair; only ``add`` ones are sure to be complete.

    ``only`` picks all changes of the wanted pairs before any are shuffled.
    """
    merged = max(finished_batches(spark, _snapshots(table)), default=-1)
    snapshot = only(read_batches(spark, _snapshots(table), CHANGE_SCHEMA, since=max(merged, 0)))
    if merged >= max(finished_batches(spark, table), default=-1):
        return snapshot
    return _deciding(snapshot.unionByName(only(read_batches(spark, table, CHANGE_SCHEMA, since=merged + 1))))


def current_edges(
    spark: SparkSession, table: str, only: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """The live edge set ``(graph_id, u, v, added_at, event_id)`` from the change log at ``table``."""
    return _state(spark, table, only).where("action = 'add'").select(
        "graph_id", "u", "v", F.col("event_time").alias("added_at"), "event_id"
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Degree of every vertex of a current edge set; a loop counts twice."""
    return (
        edges.select("graph_id", F.explode(F.array("u", "v")).alias("id"))
        .groupBy("graph_id", "id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def maintain_edge_state(
    spark: SparkSession,
    events: DataFrame,
    out: str,
    checkpoint: str,
    degrees: bool = False,
    refresh_matching: bool = False,
    seed: int = 42,
    compact_every: int = COMPACT_EVERY,
):
    """Keep ``<out>/changes`` (the edge-set change log) current from the event stream.

    With ``degrees`` every batch also writes the vertex degrees of the new
    edge set to ``<out>/degrees/batch=<id>``; with ``refresh_matching`` it
    recomputes the randomized matching of the new edge set into
    ``<out>/matching/batch=<id>``.  The log is compacted after every
    ``compact_every`` batches and at the end.
    """
    changes_path = f"{out}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(pair_changes(batch), changes_path, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_changes(spark, changes_path)
        if not (degrees or refresh_matching):
            return
        edges = current_edges(spark, changes_path)
        if degrees:
            write_batch(vertex_degrees(edges), f"{out}/degrees", batch_id)
        if refresh_matching:
            run = M.luby_from_pairs(edges.where(F.col("u") != F.col("v")).select("graph_id", "u", "v"), seed)
            write_batch(run.pairs, f"{out}/matching", batch_id)

    query = run_available(events.writeStream.foreachBatch(sink), checkpoint)
    compact_changes(spark, changes_path)
    return query


# --------------------------------------------------------- hourly counts


def hourly_counts(events: DataFrame) -> DataFrame:
    """Adds, removes and late events per graph and UTC hour of event time."""
    action = normalized_action()
    late = F.col("received_at") >= F.col("event_time") + F.expr("INTERVAL 1 HOUR")
    return events.groupBy("graph_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.when(action == "add", F.lit(1))).alias("adds"),
        F.count(F.when(action == "remove", F.lit(1))).alias("removes"),
        F.count(F.when(late, F.lit(1))).alias("late"),
    ).select("graph_id", F.col("w.start").alias("window_start"), "adds", "removes", "late")


COUNT_SCHEMA = "graph_id bigint, window_start timestamp, adds bigint, removes bigint, late bigint"


def count_events_by_hour(spark: SparkSession, events: DataFrame, out: str, checkpoint: str):
    """Write what each batch adds to the hourly windows to ``<out>/windows``, however late its events are."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = write_new_events(batch, f"{out}/events", batch_id)
        write_batch(hourly_counts(fresh), f"{out}/windows", batch_id)

    return run_available(events.writeStream.foreachBatch(sink), checkpoint)


def hourly_table(spark: SparkSession, out: str) -> DataFrame:
    """Total of every window over the batches written by :func:`count_events_by_hour`."""
    rows = read_batches(spark, f"{out}/windows", COUNT_SCHEMA)
    return rows.groupBy("graph_id", "window_start").agg(*(F.sum(c).alias(c) for c in ("adds", "removes", "late")))


# ------------------------------------------------- online greedy matching


MATCH_SCHEMA = "graph_id bigint, u bigint, v bigint, event_id bigint"


def online_greedy_matching(spark: SparkSession, events: DataFrame, out: str, checkpoint: str):
    """Accept each arriving ``add`` edge whose endpoints are both still free.

    Arrival order is ``(received_at, event_id)``.  Each micro-batch drops edges
    touching vertices matched by earlier batches (read from ``<out>/matching``)
    and matches the rest exactly as a sequential sweep in arrival order would,
    using the distributed greedy rounds.  A redelivered event can never be
    accepted twice: its first copy either matched its endpoints or found one
    taken, and matched vertices stay matched.
    """
    table = f"{out}/matching"

    def sink(batch: DataFrame, batch_id: int) -> None:
        adds = (
            valid_events(batch)
            .where((F.col("action") == "add") & (F.col("src") != F.col("dst")))
            .dropDuplicates(["event_id"])
            .select("graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"),
                    "received_at", "event_id")
        )
        taken = read_batches(spark, table, MATCH_SCHEMA, before=batch_id)
        ends = taken.select("graph_id", F.explode(F.array("u", "v")).alias("id"))
        free = adds.join(ends.withColumnRenamed("id", "u"), ["graph_id", "u"], "left_anti").join(
            ends.withColumnRenamed("id", "v"), ["graph_id", "v"], "left_anti"
        )
        run, ranked = M.match_in_order(free, ["received_at", "event_id"])
        accepted = run.keyed.select("graph_id", "u", "v", F.col("key").alias("rank")).join(
            ranked.select("graph_id", "rank", "event_id"), ["graph_id", "rank"]
        )
        write_batch(accepted.select("graph_id", "u", "v", "event_id"), table, batch_id)

    return run_available(events.writeStream.foreachBatch(sink), checkpoint)
