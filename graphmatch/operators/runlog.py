"""The log of matching runs: merging reports and summarizing results.

Reports may arrive twice (identical copies) and late.  Every report here is
collapsed to one row per ``run_id`` first; rows of one run agree, and when
several reports of a run differ the latest ``reported_at`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_SCHEMA = (
    "run_id bigint, graph_id bigint, algorithm string, status string, started_at timestamp, finished_at timestamp, "
    "run_seconds double, reported_size bigint, reported_rounds int, reported_at timestamp"
)
RUN_COLUMNS = tuple(field.split()[0] for field in RUN_SCHEMA.split(","))


def algorithm_name(col: str = "algorithm", missing: str | None = None) -> F.Column:
    """Trimmed, lower-cased algorithm name; null becomes ``missing``."""
    name = F.lower(F.trim(F.col(col)))
    return name if missing is None else F.coalesce(name, F.lit(missing))


def latest_reports(reports: DataFrame, columns=RUN_COLUMNS) -> DataFrame:
    """One row per ``run_id``: the report with the latest ``reported_at``.

    An aggregate rather than a window, so copies of a run are combined
    map-side before the shuffle however many there are.
    """
    others = [c for c in columns if c != "run_id"]
    best = reports.groupBy("run_id").agg(F.max_by(F.struct(*others), "reported_at").alias("r"))
    return best.select("run_id", *[F.col(f"r.{c}").alias(c) for c in others])


def merge_run_reports(table: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Upsert ``reports`` into a run table keyed by ``run_id``.

    Algorithm names are normalized on the way in.  The result depends only on
    the set of reports seen, so re-applying reports in any order or batch
    split leaves it unchanged.
    """
    incoming = reports.select(*RUN_COLUMNS).withColumn("algorithm", algorithm_name())
    merged = incoming if table is None else table.select(*RUN_COLUMNS).unionByName(incoming)
    return latest_reports(merged)


def distinct_runs(runs: DataFrame) -> DataFrame:
    """The run log with copied rows collapsed (copies of a run are identical)."""
    return runs.dropDuplicates(["run_id"])


def run_report(runs: DataFrame, graphs: DataFrame) -> DataFrame:
    """Results per graph and algorithm: runs, successes, best size, fastest time, rounds."""
    ok = F.col("status") == "succeeded"
    stats = (
        distinct_runs(runs)
        .withColumn("algorithm", algorithm_name(missing="unknown"))
        .groupBy("graph_id", "algorithm")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count(F.when(ok, F.lit(1))).alias("n_succeeded"),
            F.max(F.when(ok, F.col("reported_size"))).alias("best_size"),
            F.min(F.when(ok, F.col("run_seconds"))).alias("min_seconds"),
            F.max(F.when(ok, F.col("reported_rounds"))).alias("max_rounds"),
        )
    )
    return stats.join(graphs.select("graph_id", "graph_name"), "graph_id", "left").select(
        "graph_id", "graph_name", "algorithm", "n_runs", "n_succeeded", "best_size", "min_seconds",
        F.col("max_rounds").cast("int").alias("max_rounds"),
    )


def algorithm_size_comparison(runs: DataFrame) -> DataFrame:
    """Best greedy against best randomized size per graph, with the relative gain."""
    best = (
        distinct_runs(runs)
        .where((F.col("status") == "succeeded") & F.col("reported_size").isNotNull())
        .withColumn("algorithm", algorithm_name())
        .groupBy("graph_id")
        .agg(
            F.max(F.when(F.col("algorithm") == "greedy", F.col("reported_size"))).alias("greedy_best"),
            F.max(F.when(F.col("algorithm") == "luby", F.col("reported_size"))).alias("luby_best"),
        )
        .where(F.col("greedy_best").isNotNull() & F.col("luby_best").isNotNull())
    )
    return best.withColumn(
        "gain",
        F.when(
            F.col("luby_best") != 0,
            (F.col("greedy_best") - F.col("luby_best")) / F.col("luby_best"),
        ),
    )


def throughput_by_cluster(runs: DataFrame) -> DataFrame:
    """Input edges per second and per core-second, by cluster shape and algorithm."""
    ok = (
        distinct_runs(runs)
        .where(
            (F.col("status") == "succeeded")
            & (F.col("run_seconds") > 0)
            & F.col("workers").isNotNull()
            & F.col("cores_per_worker").isNotNull()
        )
        .withColumn("algorithm", algorithm_name(missing="unknown"))
        .withColumn("cluster", F.coalesce("cluster", F.lit("unknown")))
    )
    return ok.groupBy("cluster", "algorithm").agg(
        F.count(F.lit(1)).alias("n_runs"),
        (F.sum("input_edges") / F.sum("run_seconds")).alias("edges_per_second"),
        (
            F.sum("input_edges")
            / F.sum(F.col("run_seconds") * F.col("workers") * F.col("cores_per_worker"))
        ).alias("edges_per_core_second"),
    )


def late_run_reports(runs: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Runs reported more than ``threshold_seconds`` after they ended (or started)."""
    ended = F.coalesce("finished_at", "started_at")
    delay = (F.unix_micros("reported_at") - F.unix_micros(ended)) / F.lit(1_000_000.0)
    return (
        distinct_runs(runs)
        .select("run_id", "graph_id", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > threshold_seconds)
    )
