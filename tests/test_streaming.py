"""Streaming jobs fed in several micro-batches, stopped and restarted."""

import os
import random

import duckdb
import pytest

from sqlcheck import assert_same, duck
from graphmatch.plans import stream_jobs as SJ
from graphmatch.streaming import events as E
from graphmatch.streaming import files as FL
from graphmatch.streaming import repair as R
from graphmatch.streaming.sources import latest_batch, read_batches, read_stream


def _split_table(data_dir, scale, table, folder, parts):
    """Write the table as several Parquet files, ordered by arrival, one per future batch."""
    os.makedirs(folder, exist_ok=True)
    src = os.path.join(data_dir, scale, f"{table}.parquet")
    order = "received_at, event_id" if table == "edge_events" else "line_id"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    n = con.sql(f"SELECT count(*) FROM '{src}'").fetchall()[0][0]
    step = n // parts + 1
    for i in range(parts):
        con.sql(
            f"COPY (SELECT * FROM '{src}' ORDER BY {order} LIMIT {step} OFFSET {i * step}) "
            f"TO '{folder}/part-{i:03d}.parquet' (FORMAT parquet)"
        )


@pytest.fixture
def event_parts(data_dir, tmp_out):
    folder = os.path.join(tmp_out, "events")
    _split_table(data_dir, "sf0.001", "edge_events", folder, 4)
    return folder


def _view_dir(tmp_out, folder, name):
    """A folder with the split files under the table name, for the cross-check SQL."""
    link = os.path.join(tmp_out, "view")
    os.makedirs(link, exist_ok=True)
    con = duckdb.connect()
    con.sql(f"COPY (SELECT * FROM read_parquet('{folder}/*.parquet')) TO '{link}/{name}.parquet' (FORMAT parquet)")
    return link


def _run_in_two_sessions(spark, folder, job, out):
    """Process the first half of the files, stop, then restart on all of them."""
    first = os.path.join(out, "first")
    os.makedirs(first, exist_ok=True)
    names = sorted(os.listdir(folder))
    for name in names[: len(names) // 2]:
        os.link(os.path.join(folder, name), os.path.join(first, name))
    job(spark, read_stream(spark, first, max_files_per_trigger=1), out, f"{out}/_ckpt")
    for name in names[len(names) // 2:]:
        os.link(os.path.join(folder, name), os.path.join(first, name))
    job(spark, read_stream(spark, first, max_files_per_trigger=1), out, f"{out}/_ckpt")


def test_edge_state_and_degrees_across_restarts(spark, event_parts, tmp_out):
    out = os.path.join(tmp_out, "state")
    _run_in_two_sessions(spark, event_parts, lambda s, ev, o, c: E.maintain_edge_state(s, ev, o, c, degrees=True), out)
    base = _view_dir(tmp_out, event_parts, "edge_events")
    assert_same(E.current_edges(spark, f"{out}/changes").drop("event_id"), duck(base, SJ.STREAM_EDGE_STATE_UPSERT_SQL))
    degrees = latest_batch(spark, f"{out}/degrees", "graph_id bigint, id bigint, degree bigint")
    assert_same(degrees, duck(base, SJ.STREAM_VERTEX_DEGREES_SQL))


def test_dedup_counts_and_online_matching_across_restarts(spark, event_parts, tmp_out):
    base = _view_dir(tmp_out, event_parts, "edge_events")
    out = os.path.join(tmp_out, "dedup")
    _run_in_two_sessions(spark, event_parts, E.dedup_events, out)
    assert_same(E.delivered_events(spark, out), duck(base, SJ.STREAM_DEDUP_EVENTS_SQL))
    out = os.path.join(tmp_out, "hourly")
    _run_in_two_sessions(spark, event_parts, E.count_events_by_hour, out)
    assert_same(E.hourly_table(spark, out), duck(base, SJ.STREAM_EVENT_COUNTS_BY_HOUR_SQL))
    out = os.path.join(tmp_out, "online")
    _run_in_two_sessions(spark, event_parts, E.online_greedy_matching, out)
    got = read_batches(spark, f"{out}/matching", E.MATCH_SCHEMA)
    assert_same(got, duck(base, SJ.STREAM_ONLINE_GREEDY_MATCHING_SQL))


def test_incremental_edge_load_exactly_once(spark, data_dir, tmp_out):
    folder = os.path.join(tmp_out, "lines")
    _split_table(data_dir, "sf0.001", "edge_lines", folder, 5)
    out = os.path.join(tmp_out, "load")
    _run_in_two_sessions(spark, folder, FL.load_edge_lines, out)
    # A third run with nothing new must not add rows.
    FL.load_edge_lines(spark, read_stream(spark, os.path.join(out, "first"), max_files_per_trigger=1), out, f"{out}/_ckpt")
    base = _view_dir(tmp_out, folder, "edge_lines")
    assert_same(FL.loaded_edges(spark, out), duck(base, SJ.INCREMENTAL_EDGE_FILE_LOAD_SQL))


def test_files_in_reverse_order_lose_nothing(spark, event_parts, tmp_out):
    """A backfill delivers the newest file first, one file per batch."""
    base = _view_dir(tmp_out, event_parts, "edge_events")
    for i, name in enumerate(sorted(os.listdir(event_parts), reverse=True)):
        os.utime(os.path.join(event_parts, name), (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(tmp_out, "reverse")
    E.dedup_events(spark, read_stream(spark, event_parts, 1), f"{out}/d", f"{out}/d/_ckpt")
    assert_same(E.delivered_events(spark, f"{out}/d"), duck(base, SJ.STREAM_DEDUP_EVENTS_SQL))
    E.count_events_by_hour(spark, read_stream(spark, event_parts, 1), f"{out}/h", f"{out}/h/_ckpt")
    assert_same(E.hourly_table(spark, f"{out}/h"), duck(base, SJ.STREAM_EVENT_COUNTS_BY_HOUR_SQL))


def test_compaction_keeps_removed_pairs_out(spark, tmp_out):
    """Made-up events: a pair is removed, compacted, and then an older add arrives."""
    table, out = os.path.join(tmp_out, "changes-in"), os.path.join(tmp_out, "compact")
    rows = [
        [(1, 1, 2, 1, "add", "2026-01-01 00:00:00"), (2, 1, 3, 4, "add", "2026-01-01 00:00:00")],
        [(3, 1, 1, 2, "remove", "2026-01-03 00:00:00")],
        [(4, 1, 1, 2, "add", "2026-01-02 00:00:00")],
        [(5, 1, 3, 4, "remove", "2026-01-05 00:00:00")],
    ]
    left = [{(1, 2), (3, 4)}, {(3, 4)}, {(3, 4)}, set()]
    for events, want in zip(rows, left):
        df = spark.createDataFrame(events, "event_id bigint, graph_id bigint, src bigint, dst bigint, action string, at string")
        df = df.select("*", df["at"].cast("timestamp").alias("event_time"), df["at"].cast("timestamp").alias("received_at")).drop("at")
        df.coalesce(1).write.mode("append").parquet(table)
        E.maintain_edge_state(spark, read_stream(spark, table), out, f"{out}/_ckpt", degrees=True, compact_every=1)
        assert {(r.u, r.v) for r in E.current_edges(spark, f"{out}/changes").collect()} == want
    assert latest_batch(spark, f"{out}/degrees", "graph_id bigint, id bigint, degree bigint").count() == 0


def test_live_matching_changes_only_where_it_must(spark, tmp_out):
    """Made-up events on two graphs: after each batch the matching is maximal and intact pairs stay."""
    table, out = os.path.join(tmp_out, "changes-in"), os.path.join(tmp_out, "repair")
    rng, edges, last, before, number = random.Random(3), {}, {}, set(), 0
    for size in (60, 25, 25, 10):
        rows = []
        for _ in range(size):
            number += 1
            g, a, b, at = rng.randrange(2), rng.randrange(14), rng.randrange(14), rng.randrange(1000)
            if before and rng.random() < 0.4:
                g, a, b = rng.choice(sorted(before))
            action = rng.choice(["add", "remove"] if before else ["add"])
            rows.append((number, g, a, b, action, at))
            pair = (g, min(a, b), max(a, b))
            if (at, number) > last.get(pair, (-1, 0)):
                last[pair], edges[pair] = (at, number), action == "add"
        df = spark.createDataFrame(rows + rows[:3], "event_id bigint, graph_id bigint, src bigint, dst bigint, action string, at bigint")
        df = df.selectExpr("event_id", "graph_id", "src", "dst", "action", "timestamp_seconds(at) AS event_time")
        df.coalesce(1).write.mode("append").parquet(table)
        R.repair_live_matching(spark, read_stream(spark, table), out, f"{out}/_ckpt", compact_every=2)
        got = {(r.graph_id, r.id): r.partner for r in R.live_partners(spark, out).collect()}
        now = {pair for pair, there in edges.items() if there}
        assert set(got) == {(g, x) for g, u, v in now for x in (u, v)}
        pairs = {(g, x, y) for (g, x), y in got.items() if y is not None and x < y}
        assert all(y is None or got[g, y] == x != y for (g, x), y in got.items())
        assert before & now <= pairs <= now
        assert not any(u != v and got[g, u] is None and got[g, v] is None for g, u, v in now)
        before = pairs
