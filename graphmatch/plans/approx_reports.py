"""Approximate profiles and samples of the typed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphmatch.operators import approx as A
from graphmatch.sources.tables import edges_table

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct vertices per graph."""
    return A.approx_distinct_vertices(edges_table(spark, base))


def approx_distinct_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct undirected non-loop pairs per graph."""
    return A.approx_distinct_pairs(edges_table(spark, base))


def approx_degree_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate degree percentiles 50, 90, 99 and 99.9 per graph."""
    return A.approx_degree_quantiles(edges_table(spark, base))


def approx_top_hubs(spark: SparkSession, base: str) -> DataFrame:
    """Hub vertices found in one bounded-memory pass, with estimated degrees."""
    return A.approx_top_hubs(edges_table(spark, base))


def approx_graph_profile(spark: SparkSession, base: str) -> DataFrame:
    """Approximate profile per graph for choosing an algorithm on huge inputs."""
    return A.approx_graph_profile(edges_table(spark, base))


def sampled_edges(spark: SparkSession, base: str) -> DataFrame:
    """About 1% of each graph's edge rows, chosen by a seeded hash of each row and its copy number."""
    rows = A.number_copies(edges_table(spark, base))
    return A.sample_rows(rows, SAMPLE_FRACTION, SAMPLE_SEED, rows.columns).drop("copy")
