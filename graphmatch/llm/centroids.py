"""Clustering vectors around centroids, in whole numbers so that every run gives the same result.

Everything is a column expression: a vector's squared distance to each centroid is an
aggregate over both arrays, the smallest pair of distance and number chooses the cluster,
and a centroid moves to the mean that plain sums per component give.  Only the centroids
pass through the Spark driver, as literals of the next round's expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmatch.session import persist

DIMENSIONS, CLUSTERS, ROUNDS, SCALE = 64, 16, 3, 64


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, x)`` with ``x = floor(scale * component)`` for the vectors of the right length.

    Vectors that are null or hold null or non-finite components are left out.
    """
    parts = F.col("embedding").cast("array<double>")
    usable = F.forall(parts, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # not-a-number is above infinity
    x = F.transform(parts, lambda c: F.floor(c * scale))
    return vectors.where((F.size("embedding") == dimensions) & usable).select(F.col("vec_id").cast("bigint"), x.alias("x"))


def _first_centroids(x: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors with the smallest hashed ids; those without an id come last, equal ids in the order of their components."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.x for row in x.orderBy(drawn.asc_nulls_last(), "x").limit(clusters).collect()]


def _nearest(centroids: list[list[int]]) -> Column:
    """The smallest ``(distance, cluster)`` of the vector ``x``."""

    def distance(centroid: list[int]) -> Column:
        literal = F.split(F.lit(",".join(map(str, centroid))), ",").cast("array<bigint>")
        return F.aggregate(F.zip_with("x", literal, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("bigint"), lambda total, d: total + d)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def _moved(x: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floored mean of its vectors, or where it was without any."""
    size = len(centroids[0])
    assigned = x.select(_nearest(centroids)["cluster"].alias("cluster"), "x").select("cluster", *(F.col("x")[i].alias(f"x{i}") for i in range(size)))
    sums = assigned.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"x{i}") for i in range(size)))
    moved = list(centroids)
    for row in sums.collect():  # one row per cluster
        moved[row.cluster] = [row[f"x{i}"] // row.n for i in range(size)]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for every usable vector.

    ``distance`` is the squared distance to the centroid, and the inertias are its
    sums over the cluster and over all.  Of equally near centroids the one with the smaller number
    wins.  Rows that repeat an id are clustered like others.  With fewer vectors than
    ``clusters`` each begins a cluster, and a table without a usable vector gives no rows.
    Distances must fit 64 bits, which holds for components below 2**22 at these parameters.
    """
    x = whole_vectors(vectors, dimensions, scale)
    centroids = _first_centroids(x, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = _moved(x, centroids)
    nearest = _nearest(centroids or [[0] * dimensions])
    # Written out without the vectors, so that distances are not computed again for their sums.
    placed = persist(x.select("vec_id", nearest.alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance"))
    sums = {row.cluster: row.total for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), c) for i, c in enumerate(centroids)]
    found = placed.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return placed.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
