"""Uploaded edge files and written matching files, as DataFrames of lines.

Line DataFrames carry ``(file or run key, line_no, line)``; they come either
from the service's line tables or from text files read with
:func:`read_text_lines`.  Parsing is done by the column expressions in
:mod:`graphmatch.functions.lines`.

Edge files are read strictly: a line is good only when it is exactly two
64-bit decimal integers joined by one comma.  Matching files are read the way
the verifier reads them: the first two comma fields, further fields ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphmatch.functions.lines import lenient_pair_fields, strict_edge_fields

EDGE_FILE_KEYS = ("graph_id", "file_name")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their 1-based number: ``(file_name, line_no, line)``.

    Files may be split over several tasks.  A row id taken at the scan grows
    with the position in the file; the line number is the row's offset inside
    its split plus the line count of the file's earlier splits, so no file is
    ever read by a single task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("row_id"),
        F.spark_partition_id().alias("part"),
    )
    counts = raw.groupBy("file_name", "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return raw.join(offsets, ["file_name", "part"]).select(
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )


# ------------------------------------------------------------ edge files


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``empty``, ``src``, ``dst`` and ``reason`` to raw edge-file lines."""
    return lines.withColumn("p", strict_edge_fields(F.col("line"))).select(
        *[c for c in lines.columns], "p.empty", "p.src", "p.dst", "p.reason"
    )


def good_edge_lines(lines: DataFrame) -> DataFrame:
    """Every good line as ``(graph_id, file_name, line_no, src, dst)``.

    Bad lines are left out one by one; see :func:`read_edges` for the strict
    whole-file rule.
    """
    parsed = parse_edge_lines(lines)
    return parsed.where(F.col("src").isNotNull()).select(
        "graph_id", "file_name", "line_no", "src", "dst"
    )


def quarantined_edge_lines(lines: DataFrame) -> DataFrame:
    """Bad, non-empty lines with the reason they were refused."""
    parsed = parse_edge_lines(lines)
    keep = [c for c in ("line_id", "graph_id", "file_name", "line_no") if c in lines.columns]
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason", "line")


def rejected_edge_files(lines: DataFrame) -> DataFrame:
    """Files holding any bad line: ``(graph_id, file_name, first_bad_line, bad_lines)``."""
    return (
        quarantined_edge_lines(lines)
        .groupBy(*EDGE_FILE_KEYS)
        .agg(F.min("line_no").alias("first_bad_line"), F.count(F.lit(1)).alias("bad_lines"))
    )


def read_edges(lines: DataFrame) -> DataFrame:
    """Strict load: rows ``(graph_id, src, dst)`` of files whose every line is good.

    A file with any bad line contributes nothing, as a strict loader fails on
    it; :func:`rejected_edge_files` reports such files.  Empty lines are
    skipped; repeats, orientation and loops are kept.
    """
    good = good_edge_lines(lines)
    return good.join(rejected_edge_files(lines), list(EDGE_FILE_KEYS), "left_anti").select(
        "graph_id", "src", "dst"
    )


def parse_error_report(lines: DataFrame) -> DataFrame:
    """Bad lines per file and reason, with the first offending line number."""
    return (
        quarantined_edge_lines(lines)
        .groupBy(*EDGE_FILE_KEYS, "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


# -------------------------------------------------------- matching files


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Add ``empty``, ``u``, ``v`` (oriented) and ``readable`` to matching-file lines."""
    parsed = lines.withColumn("p", lenient_pair_fields(F.col("line")))
    return parsed.select(
        *lines.columns,
        F.col("p.empty").alias("empty"),
        F.least("p.a", "p.b").alias("u"),
        F.greatest("p.a", "p.b").alias("v"),
        F.col("p.readable").alias("readable"),
    )


def read_pairs(lines: DataFrame) -> DataFrame:
    """Every readable line as an oriented pair ``(run_id, u, v)``."""
    return parse_pair_lines(lines).where("readable").select("run_id", "u", "v")


def pair_lines(lines: DataFrame) -> DataFrame:
    """Readable lines ``(run_id, line_no, u, v)``; unreadable ones are ignored."""
    return parse_pair_lines(lines).where("readable").select("run_id", "line_no", "u", "v")


def unreadable_runs(lines: DataFrame) -> DataFrame:
    """Runs with a non-empty line that is not a pair: ``(run_id, first_bad_line, bad_lines)``."""
    parsed = parse_pair_lines(lines)
    return (
        parsed.where(~F.col("empty") & ~F.col("readable"))
        .groupBy("run_id")
        .agg(F.min("line_no").alias("first_bad_line"), F.count(F.lit(1)).alias("bad_lines"))
    )


def ingest_matching_files(lines: DataFrame) -> DataFrame:
    """Typed pairs ``(run_id, line_no, u, v)`` of runs whose every line is readable."""
    return pair_lines(lines).join(unreadable_runs(lines), "run_id", "left_anti")


def read_edge_files(spark: SparkSession, path: str, graph_id: int = 0) -> DataFrame:
    """Strictly load headerless ``src,dst`` text files at ``path`` as ``(graph_id, src, dst)``."""
    lines = read_text_lines(spark, path).withColumn("graph_id", F.lit(graph_id).cast("bigint"))
    return read_edges(lines)


def read_pair_files(spark: SparkSession, path: str, run_id: int = 0) -> DataFrame:
    """Load matching text files at ``path`` the verifier's way as ``(run_id, u, v)``."""
    lines = read_text_lines(spark, path).withColumn("run_id", F.lit(run_id).cast("bigint"))
    return read_pairs(lines)
