"""Jobs that build on matchings: larger ones, merged graphs, and a graph drawn from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmatch.functions.keys import tie_hash
from graphmatch.operators import capacity as C
from graphmatch.operators import graph as G
from graphmatch.operators import improve as I
from graphmatch.operators import matching as M
from graphmatch.operators import schedule as SC
from graphmatch.plans import matching_sql as S
from graphmatch.session import persist, scratch_dir
from graphmatch.sources import sinks
from graphmatch.sources.tables import edges_table, read_table

_EDGES_CTE = "e AS (SELECT graph_id, src, dst FROM edges)"


def augment_matching(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with its partner in an enlarged greedy matching, null when free."""
    edges = edges_table(spark, base)
    larger = I.enlarge_matching(M.greedy_matching(edges).pairs, G.candidate_pairs(edges))
    partners = G.half_edges(larger, G.GRAPH_KEYS).withColumnRenamed("other", "partner")
    return G.vertices(edges).join(partners, ["graph_id", "id"], "left")


def coarsen_by_matching(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each graph with the pairs of its randomized matching merged, edges weighted by their rows.

    ``<out>/members`` records which new vertex each vertex became.
    """
    out = out or scratch_dir(spark, "coarsen-by-matching")
    edges = edges_table(spark, base)
    pairs = persist(M.luby_matching(edges).pairs)
    moved = pairs.select("graph_id", F.col("v").alias("id"), F.col("u").alias("merged"))
    members = G.vertices(edges).join(moved, ["graph_id", "id"], "left")
    sinks.write_table(members.select("graph_id", "id", F.coalesce("merged", "id").alias("merged_id")), f"{out}/members")
    return I.merge_matched(edges, pairs)


COARSEN_BY_MATCHING_SQL = f"""
WITH l AS ({S.LUBY_MATCHING_SQL}),
r AS (SELECT e.graph_id, coalesce(a.u, src) AS x, coalesce(b.u, dst) AS y FROM edges e
      LEFT JOIN l a ON a.graph_id = e.graph_id AND a.v = src
      LEFT JOIN l b ON b.graph_id = e.graph_id AND b.v = dst)
SELECT graph_id, least(x, y) AS u, greatest(x, y) AS v, count(*) AS weight FROM r WHERE x <> y GROUP BY ALL
"""


def capacity_matching(spark: SparkSession, base: str, capacity: int = 15) -> DataFrame:
    """A main supplier for every customer, closest trading partners first: ``(custkey, suppkey, n_lines)``.

    No supplier gets more than ``capacity`` customers; a customer whose suppliers
    are all full has none.
    """
    orders = read_table(spark, base, "orders").select(F.col("o_custkey").alias("member"), F.col("o_orderkey").alias("order"))
    lines = read_table(spark, base, "lineitem").select(F.col("l_suppkey").alias("host"), F.col("l_orderkey").alias("order"))
    traded = orders.dropna().join(lines.dropna(), "order").groupBy("member", "host").agg(F.count("*").alias("n_lines"))
    traded = persist(traded.withColumn("tie", tie_hash(42, "member", "host")))
    main = C.assign_with_capacity(traded, [F.desc("n_lines"), "tie", "member", "host"], capacity)
    found = traded.join(main, ["member", "host"]).select("member", "host", "n_lines")
    return traded.select("member").distinct().join(found, "member", "left").select(
        F.col("member").cast("bigint").alias("custkey"), F.col("host").cast("bigint").alias("suppkey"), "n_lines"
    )


def schedule_pairs(spark: SparkSession, base: str) -> DataFrame:
    """A time slot for every pair of each table graph, so that no vertex is busy twice in one slot."""
    return SC.schedule_pairs(G.candidate_pairs(edges_table(spark, base)))


def pair_parts_ordered_together(spark: SparkSession, base: str) -> DataFrame:
    """Parts paired with one they were ordered with, each part at most once: ``(u, v, round_no)``.

    Parts of one order are linked with each other, so the work grows with the
    squares of the order sizes.
    """
    lines = read_table(spark, base, "lineitem").select("l_orderkey", "l_partkey").dropna()
    lines = persist(lines.distinct())
    together = (
        lines.withColumnRenamed("l_partkey", "u")
        .join(lines.withColumnRenamed("l_partkey", "v"), "l_orderkey")
        .where("u < v")
        .select("u", "v")
        .distinct()
    )
    return M.luby_from_pairs(together, keys=()).pairs


PAIR_PARTS_ORDERED_TOGETHER_SQL = "SELECT u, v, round_no FROM (" + S.LUBY_MATCHING_SQL.replace(
    _EDGES_CTE,
    "e AS (SELECT DISTINCT 0 AS graph_id, a.l_partkey AS src, b.l_partkey AS dst "
    "FROM lineitem a JOIN lineitem b USING (l_orderkey) WHERE a.l_partkey < b.l_partkey)",
) + ")"
