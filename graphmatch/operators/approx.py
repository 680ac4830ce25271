"""Approximate graph statistics for inputs too large to profile exactly.

All of these are single aggregations with mergeable sketches, so each map
task keeps a bounded summary per graph and only summaries are shuffled:

* distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation;
* degree quantiles use ``percentile_approx`` at a rank accuracy of 1/10000;
* heavy hitters use the frequent-items sketch behind ``approx_top_k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.operators.graph import GRAPH_KEYS, degrees, endpoints

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Heavy-hitter report: vertices whose estimated share of edge ends is at
# least HUB_SHARE are reported; the sketch tracks HUB_TRACKED items, which
# bounds its count error far below the reporting margin.
HUB_SHARE = 0.0075
HUB_TOP = 200
HUB_TRACKED = 20_000


def approx_distinct_vertices(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, n_vertices_est)`` from one HyperLogLog per graph."""
    return endpoints(edges, keys).groupBy(*keys).agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("n_vertices_est")
    )


def approx_distinct_pairs(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, n_pairs_est)``: distinct non-loop undirected pairs, without deduplicating."""
    pair = F.struct(F.least("src", "dst"), F.greatest("src", "dst"))
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(*keys)
        .agg(F.approx_count_distinct(pair, DISTINCT_RSD).alias("n_pairs_est"))
    )


def approx_degree_quantiles(
    edges: DataFrame, quantiles=DEGREE_QUANTILES, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """``(keys, q, degree_q)`` for each requested quantile of the vertex degrees."""
    qs = [float(q) for q in quantiles]
    per_graph = degrees(edges, keys).groupBy(*keys).agg(
        F.percentile_approx("degree", qs, QUANTILE_ACCURACY).alias("values")
    )
    return per_graph.select(
        *keys, F.posexplode("values").alias("i", "degree_q")
    ).select(
        *keys,
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("degree_q").cast("bigint").alias("degree_q"),
    )


def approx_top_hubs(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, id, degree_est)`` for vertices holding a large share of edge ends.

    One pass: a frequent-items sketch per graph over the edge ends, merged
    across tasks.  Vertices with an estimated share of at least
    :data:`HUB_SHARE` are reported.
    """
    k = list(keys)
    top = endpoints(edges, keys).groupBy(*k).agg(
        F.count(F.lit(1)).alias("ends"),
        F.expr(f"approx_top_k(id, {HUB_TOP}, {HUB_TRACKED})").alias("top"),
    )
    return (
        top.select(*k, "ends", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(HUB_SHARE) * F.col("ends"))
        .select(*k, F.col("t.item").alias("id"), F.col("t.count").cast("bigint").alias("degree_est"))
    )


def approx_graph_profile(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Exact row count, estimated vertex count and mean degree, approximate median and p99 degree."""
    k = list(keys)
    rows = edges.groupBy(*k).agg(F.count(F.lit(1)).alias("n_rows"))
    verts = approx_distinct_vertices(edges, keys)
    q = degrees(edges, keys).groupBy(*k).agg(
        F.percentile_approx("degree", [0.5, 0.99], QUANTILE_ACCURACY).alias("qs")
    )
    return rows.join(verts, k).join(q, k).select(
        *k,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_vertices_est").cast("bigint").alias("n_vertices_est"),
        (2.0 * F.col("n_rows") / F.col("n_vertices_est")).alias("mean_degree_est"),
        F.col("qs")[0].cast("bigint").alias("median_degree"),
        F.col("qs")[1].cast("bigint").alias("p99_degree"),
    )


def number_copies(df: DataFrame) -> DataFrame:
    """``df`` with equal rows numbered in ``copy``, wherever they are stored.

    Equal rows are counted and then spread out again, in runs of bounded length,
    so no task sorts or holds all copies of a frequent row.
    """
    run, columns = 10_000, df.columns
    counted = df.groupBy(*columns).agg((F.count(F.lit(1)) - 1).alias("last"))
    runs = counted.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"last div {run}"))).alias("run"))
    first = F.col("run") * run
    return runs.select(*columns, F.explode(F.sequence(first, F.least(first + run - 1, "last"))).alias("copy"))


def sample_rows(df: DataFrame, fraction: float, seed: int, identity: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a seeded hash of the row's ``identity`` columns, so the same
    seed selects the same rows whatever the partitioning or row order.
    """
    scale = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(scale)) / F.lit(float(scale))
    return df.where(draw < F.lit(fraction))
