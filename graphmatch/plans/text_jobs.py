"""Matching and verifying graphs that are given as paths to text files.

A path is a file or folder of lines ``a,b`` and holds one graph (number 0), or
a folder with one subfolder ``graph_id=<number>`` for each of many graphs, which
are then worked on together.  Matchings of many runs lie in subfolders
``run_id=<number>``.  LF, CR and CRLF end a line, a byte order mark that opens a
file is dropped, and empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmatch.functions.keys import DEFAULT_SEED
from graphmatch.functions.lines import lenient_pair_fields, strict_edge_fields
from graphmatch.operators import matching as M
from graphmatch.operators import verify as V
from graphmatch.session import persist, scratch_dir
from graphmatch.sources import sinks


def _lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``(key, file, line)`` of all lines that are not empty."""
    raw = spark.read.text(path)
    number = F.col(key) if key in raw.columns else F.lit(0)
    return raw.where("value <> ''").select(
        number.cast("bigint").alias(key), F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def _offending(bad: DataFrame, key: str) -> DataFrame:
    """One bad line of each file: ``(key, file, line, bad_lines)``."""
    return bad.groupBy(key, "file").agg(F.min("line").alias("line"), F.count(F.lit(1)).alias("bad_lines"))


def match_text_files(spark: SparkSession, path: str, algorithm: str = "greedy", out: str | None = None) -> DataFrame:
    """Matching of each graph at ``path``, written as text and read back: ``(graph_id, u, v)``.

    ``algorithm`` is ``greedy`` or ``luby`` in any letter case; another name is
    an error.  A graph with a line that is not exactly two integers fails: it
    gives no rows, and ``<out>/failed`` names the file with an offending line.
    Matchings are written to ``<out>/matching``, one folder per graph, empty for
    a graph without pairs.
    """
    algorithm = M.normalize_algorithm(algorithm)
    out = out or scratch_dir(spark, "match-text-files")
    parsed = _lines(spark, path, "graph_id").withColumn("p", strict_edge_fields(F.col("line")))
    sinks.write_table(_offending(parsed.where("p.reason IS NOT NULL"), "graph_id"), f"{out}/failed")
    failed = spark.read.parquet(f"{out}/failed").select("graph_id").distinct()
    edges = parsed.where("p.src IS NOT NULL").select("graph_id", "p.src", "p.dst").join(failed, "graph_id", "left_anti")
    pairs = persist(M.compute_matching(edges, algorithm, DEFAULT_SEED).pairs)
    sinks.write_matching(pairs, f"{out}/matching", graphs=edges.select("graph_id"))
    return sinks.read_matching(spark, f"{out}/matching")


def verify_text_files(
    spark: SparkSession, graph_path: str, matching_path: str, runs: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Verdict on each matching at ``matching_path``: ``(run_id, status, size)``.

    Of every line the first two fields count.  ``status`` is the first that
    applies of ``unreadable`` (either input has a line without two integers),
    ``duplicate_edge``, ``not_subset``, ``not_matching`` and ``ok``; ``size`` is null
    unless ``ok``.  ``runs (run_id, graph_id)`` names the graph of each of many
    matchings; a run without lines has an empty matching.  ``<out>/unreadable``
    names each unreadable file with an offending line.
    """
    out = out or scratch_dir(spark, "verify-text-files")
    if runs is None:
        runs = spark.createDataFrame([(0, 0)], "run_id bigint, graph_id bigint")
    graph = _lines(spark, graph_path, "graph_id").withColumn("p", lenient_pair_fields(F.col("line")))
    written = _lines(spark, matching_path, "run_id").withColumn("p", lenient_pair_fields(F.col("line")))
    bad = "NOT p.readable"
    unreadable = _offending(graph.where(bad), "graph_id").withColumn("run_id", F.lit(None).cast("bigint"))
    unreadable = unreadable.unionByName(_offending(written.where(bad), "run_id"), allowMissingColumns=True)
    sinks.write_table(unreadable, f"{out}/unreadable")
    unreadable = spark.read.parquet(f"{out}/unreadable")
    bad_runs = unreadable.select("run_id").dropna().unionByName(
        runs.join(unreadable.select("graph_id").dropna().distinct(), "graph_id").select("run_id")
    )
    ends = [F.least("p.a", "p.b").alias("u"), F.greatest("p.a", "p.b").alias("v")]
    pairs = written.where("p.readable").select("run_id", *ends)
    rows = graph.where("p.readable").select("graph_id", *ends)
    verdicts = V.verdicts(pairs, runs, rows, runs, bad_runs)
    return verdicts.withColumn("size", F.when(F.col("status") == V.STATUS_OK, F.col("size")))
