"""Streaming jobs run to completion over the tables in ``base``.

Each job streams its input table with an available-now trigger, so it
processes everything present and stops; rerunning with the same ``out``
folder resumes from the saved progress.  The result table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphmatch.session import scratch_dir
from graphmatch.streaming import events as E
from graphmatch.streaming import files as FL
from graphmatch.streaming import repair as R
from graphmatch.sources.tables import table_path
from graphmatch.streaming.sources import latest_batch, read_batches, read_stream


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_stream(spark, table_path(base, "edge_events"))


def _dirs(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    out = out or scratch_dir(spark, name)
    return out, f"{out}/_checkpoint"


def stream_dedup_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each valid change event exactly once, with its action normalized."""
    out, ckpt = _dirs(spark, "stream-dedup-events", out)
    E.dedup_events(spark, _events(spark, base), out, ckpt)
    return E.delivered_events(spark, out)


def stream_edge_state_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The live graph's current edge set, kept from add and remove events."""
    out, ckpt = _dirs(spark, "stream-edge-state", out)
    E.maintain_edge_state(spark, _events(spark, base), out, ckpt)
    return E.current_edges(spark, f"{out}/changes").drop("event_id")


def stream_edge_state_compaction(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current edges of many live graphs, from a snapshot that their change log is compacted into."""
    out, ckpt = _dirs(spark, "stream-compaction", out)
    E.maintain_edge_state(spark, read_stream(spark, table_path(base, "live_changes")), out, ckpt)
    return E.current_edges(spark, f"{out}/changes")


def stream_vertex_degrees(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Degrees of the live graph's vertices, recomputed as events arrive."""
    out, ckpt = _dirs(spark, "stream-vertex-degrees", out)
    E.maintain_edge_state(spark, _events(spark, base), out, ckpt, degrees=True)
    return latest_batch(spark, f"{out}/degrees", "graph_id bigint, id bigint, degree bigint")


def stream_live_matching_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Randomized matching of the live edge set, refreshed after every batch of events."""
    out, ckpt = _dirs(spark, "stream-live-matching", out)
    E.maintain_edge_state(spark, _events(spark, base), out, ckpt, refresh_matching=True)
    return latest_batch(spark, f"{out}/matching", "graph_id bigint, u bigint, v bigint, round_no int")


def live_matching_repair(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Partner of every vertex of the live graphs, in a matching repaired after every batch of changes."""
    out, ckpt = _dirs(spark, "live-matching-repair", out)
    R.repair_live_matching(spark, read_stream(spark, table_path(base, "live_changes")), out, ckpt)
    return R.live_partners(spark, out)


def stream_event_counts_by_hour(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hourly add, remove and late-arrival counts by event time."""
    out, ckpt = _dirs(spark, "stream-hourly-counts", out)
    E.count_events_by_hour(spark, _events(spark, base), out, ckpt)
    return E.hourly_table(spark, out)


def stream_online_greedy_matching(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Matching kept online: each arriving edge is taken when both endpoints are free."""
    out, ckpt = _dirs(spark, "stream-online-greedy", out)
    E.online_greedy_matching(spark, _events(spark, base), out, ckpt)
    return read_batches(spark, f"{out}/matching", E.MATCH_SCHEMA)


def incremental_edge_file_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Newly arriving edge-file lines loaded once each into the typed edge table."""
    out, ckpt = _dirs(spark, "incremental-edge-load", out)
    FL.load_edge_lines(spark, read_stream(spark, table_path(base, "edge_lines")), out, ckpt)
    return FL.loaded_edges(spark, out)


# Cross-check SQL for the final state of each stream (DuckDB dialect).
_VALID = """
ev AS (SELECT DISTINCT ON (event_id) event_id, graph_id, src, dst, lower(trim(action)) AS action,
              event_time, received_at FROM edge_events),
valid AS (SELECT * FROM ev WHERE src IS NOT NULL AND dst IS NOT NULL AND action IN ('add', 'remove')),
edge_state AS (
  SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v,
         arg_max(action, (event_time, event_id)) AS action, max(event_time) AS added_at
  FROM valid GROUP BY ALL)
"""

STREAM_DEDUP_EVENTS_SQL = "WITH " + _VALID + "SELECT * FROM valid"

STREAM_EDGE_STATE_UPSERT_SQL = "WITH " + _VALID + """
SELECT graph_id, u, v, added_at FROM edge_state WHERE action = 'add'
"""

STREAM_EDGE_STATE_COMPACTION_SQL = """
WITH valid AS (SELECT *, lower(trim(action)) AS a FROM live_changes
               WHERE src IS NOT NULL AND dst IS NOT NULL AND lower(trim(action)) IN ('add', 'remove'))
SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v, max(event_time) AS added_at,
       arg_max(event_id, (event_time, event_id)) AS event_id
FROM valid GROUP BY ALL HAVING arg_max(a, (event_time, event_id)) = 'add'
"""

STREAM_VERTEX_DEGREES_SQL = "WITH " + _VALID + """,
present AS (SELECT * FROM edge_state WHERE action = 'add')
SELECT graph_id, id, count(*) AS degree
FROM (SELECT graph_id, u AS id FROM present UNION ALL SELECT graph_id, v FROM present)
GROUP BY ALL
"""

STREAM_EVENT_COUNTS_BY_HOUR_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM edge_events)
SELECT graph_id, date_trunc('hour', event_time) AS window_start,
       count(*) FILTER (WHERE lower(trim(action)) = 'add') AS adds,
       count(*) FILTER (WHERE lower(trim(action)) = 'remove') AS removes,
       count(*) FILTER (WHERE received_at >= event_time + INTERVAL 1 HOUR) AS late
FROM ev GROUP BY ALL
"""

STREAM_ONLINE_GREEDY_MATCHING_SQL = """
WITH RECURSIVE adds AS (
  SELECT graph_id AS g, least(src, dst) AS u, greatest(src, dst) AS v, event_id,
         row_number() OVER (PARTITION BY graph_id ORDER BY received_at, event_id) AS p
  FROM (SELECT DISTINCT ON (event_id) * FROM edge_events)
  WHERE src IS NOT NULL AND dst IS NOT NULL AND lower(trim(action)) = 'add' AND src <> dst),
s(g, r, u, v, p, won) AS (
  SELECT g, 0, u, v, p, false FROM adds
  UNION ALL (
    WITH live AS (SELECT g, r, u, v, p, p AS k FROM s WHERE NOT won),
    best AS (SELECT g, id, min(k) AS k
             FROM (SELECT g, u AS id, k FROM live UNION ALL SELECT g, v AS id, k FROM live)
             GROUP BY g, id),
    win AS (SELECT g, k FROM best GROUP BY g, k HAVING count(*) = 2),
    gone AS (SELECT b.g, b.id FROM best b JOIN win w ON w.g = b.g AND w.k = b.k)
    SELECT l.g, l.r + 1, l.u, l.v, l.p, w.k IS NOT NULL
    FROM live l
    LEFT JOIN win w ON w.g = l.g AND w.k = l.k
    LEFT JOIN gone gu ON gu.g = l.g AND gu.id = l.u
    LEFT JOIN gone gv ON gv.g = l.g AND gv.id = l.v
    WHERE w.k IS NOT NULL OR (gu.id IS NULL AND gv.id IS NULL)))
SELECT s.g AS graph_id, s.u, s.v, a.event_id FROM s JOIN adds a ON a.g = s.g AND a.p = s.p WHERE won
"""


def _luby_over_state() -> str:
    from graphmatch.plans import matching_sql as S

    source = (
        _VALID + ", e AS (SELECT graph_id, u AS src, v AS dst FROM edge_state "
        "WHERE action = 'add' AND u <> v)"
    )
    return S.LUBY_MATCHING_SQL.replace("e AS (SELECT graph_id, src, dst FROM edges)", source)


STREAM_LIVE_MATCHING_REFRESH_SQL = _luby_over_state()

INCREMENTAL_EDGE_FILE_LOAD_SQL = """
WITH el AS (SELECT graph_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM edge_lines),
p AS (SELECT graph_id, file_name, line_no, try_cast(split_part(t, ',', 1) AS BIGINT) AS src,
             try_cast(split_part(t, ',', 2) AS BIGINT) AS dst
      FROM el WHERE regexp_full_match(t, '[+-]?[0-9]+,[+-]?[0-9]+'))
SELECT * FROM p WHERE src IS NOT NULL AND dst IS NOT NULL
"""
