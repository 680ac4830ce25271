"""Reports over the log of matching runs (``match_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphmatch.operators import learn as L
from graphmatch.operators import runlog as R
from graphmatch.session import scratch_dir
from graphmatch.sources.tables import graphs_table, match_runs_table
from graphmatch.streaming.sources import finished_batches, latest_batch, write_batch


def upsert_run_log(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Merge all run reports into the run table at ``table`` (one row per run).

    Each merge writes a new version of the table next to the earlier ones, so a
    merge that fails leaves the last version in place.  Reports merged again, in
    any order or split, change nothing.
    """
    table = table or scratch_dir(spark, "run-log")
    version = max(finished_batches(spark, table), default=-1)
    stored = latest_batch(spark, table, R.RUN_SCHEMA) if version >= 0 else None
    write_batch(R.merge_run_reports(stored, match_runs_table(spark, base)), table, version + 1)
    return latest_batch(spark, table, R.RUN_SCHEMA)


UPSERT_RUN_LOG_SQL = """
SELECT run_id, arg_max(graph_id, reported_at) AS graph_id,
       arg_max(lower(trim(algorithm)), reported_at) AS algorithm,
       arg_max(status, reported_at) AS status, arg_max(started_at, reported_at) AS started_at,
       arg_max(finished_at, reported_at) AS finished_at, arg_max(run_seconds, reported_at) AS run_seconds,
       arg_max(reported_size, reported_at) AS reported_size,
       arg_max(reported_rounds, reported_at) AS reported_rounds, max(reported_at) AS reported_at
FROM match_runs GROUP BY run_id
"""


def run_report(spark: SparkSession, base: str) -> DataFrame:
    """Runs, successes, best size, fastest time and most rounds per graph and algorithm."""
    return R.run_report(match_runs_table(spark, base), graphs_table(spark, base))


RUN_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM match_runs)
SELECT r.graph_id, g.graph_name, coalesce(lower(trim(algorithm)), 'unknown') AS algorithm,
       count(*) AS n_runs, count(*) FILTER (WHERE status = 'succeeded') AS n_succeeded,
       max(reported_size) FILTER (WHERE status = 'succeeded') AS best_size,
       min(run_seconds) FILTER (WHERE status = 'succeeded') AS min_seconds,
       max(reported_rounds) FILTER (WHERE status = 'succeeded') AS max_rounds
FROM r LEFT JOIN graphs g USING (graph_id) GROUP BY ALL
"""


def algorithm_size_comparison(spark: SparkSession, base: str) -> DataFrame:
    """How much larger the best greedy matching is than the best randomized one, per graph."""
    return R.algorithm_size_comparison(match_runs_table(spark, base))


ALGORITHM_SIZE_COMPARISON_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) *, lower(trim(algorithm)) AS a FROM match_runs),
b AS (SELECT graph_id, max(reported_size) FILTER (WHERE a = 'greedy') AS greedy_best,
             max(reported_size) FILTER (WHERE a = 'luby') AS luby_best
      FROM r WHERE status = 'succeeded' AND reported_size IS NOT NULL GROUP BY graph_id)
SELECT graph_id, greedy_best, luby_best,
       CASE WHEN luby_best <> 0 THEN (greedy_best - luby_best) / luby_best END AS gain
FROM b WHERE greedy_best IS NOT NULL AND luby_best IS NOT NULL
"""


def throughput_by_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Edges per second and per core-second by cluster shape and algorithm."""
    return R.throughput_by_cluster(match_runs_table(spark, base))


THROUGHPUT_BY_CLUSTER_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM match_runs)
SELECT coalesce(cluster, 'unknown') AS cluster, coalesce(lower(trim(algorithm)), 'unknown') AS algorithm,
       count(*) AS n_runs, sum(input_edges) / sum(run_seconds) AS edges_per_second,
       sum(input_edges) / sum(run_seconds * workers * cores_per_worker) AS edges_per_core_second
FROM r WHERE status = 'succeeded' AND run_seconds > 0 AND workers IS NOT NULL
  AND cores_per_worker IS NOT NULL
GROUP BY ALL
"""


def late_run_reports(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose report arrived more than an hour after they ended."""
    return R.late_run_reports(match_runs_table(spark, base))


LATE_RUN_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM match_runs),
d AS (SELECT run_id, graph_id,
             (epoch_us(reported_at) - epoch_us(coalesce(finished_at, started_at))) / 1e6 AS delay_seconds
      FROM r)
SELECT run_id, graph_id, delay_seconds FROM d WHERE delay_seconds > 3600
"""


def predict_run_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Held-out run times (``run_id % 5 = 0``) predicted by a model fitted on the other runs."""
    return L.holdout_predictions(match_runs_table(spark, base))


def learn_algorithm_choice(spark: SparkSession, base: str) -> DataFrame:
    """Predicted greedy and randomized run times per cluster and input-size decade, and the faster one."""
    return L.algorithm_choice(match_runs_table(spark, base))
