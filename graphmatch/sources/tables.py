"""Loading the input tables of a graph-matching service from one folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Only the
columns a job needs are selected right after the scan so Parquet column
pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def edges_table(spark: SparkSession, base: str) -> DataFrame:
    """Typed edge rows ``(graph_id, src, dst)``."""
    return read_table(spark, base, "edges").select("graph_id", "src", "dst")


def edge_lines_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "edge_lines").select(
        "line_id", "graph_id", "file_name", "line_no", "line"
    )


def matching_lines_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "matching_lines").select(
        "line_id", "run_id", "line_no", "line"
    )


def match_runs_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "match_runs")


def graphs_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "graphs")


def edge_events_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "edge_events")
