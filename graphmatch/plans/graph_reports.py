"""Graph-structure reports over the typed edge table.

Each function reads ``<base>/edges.parquet`` and returns one report.  The
``*_SQL`` constants state the same reports in DuckDB SQL over a view named
``edges``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphmatch.functions.keys import DEFAULT_SEED
from graphmatch.operators import graph as G
from graphmatch.operators import matching as M
from graphmatch.sources.tables import edges_table


def canonical_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every edge row oriented smaller id first; repeats and loops kept."""
    return G.canonical_edges(edges_table(spark, base))


CANONICAL_EDGES_SQL = """
SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v FROM edges
"""


def vertices(spark: SparkSession, base: str) -> DataFrame:
    """Distinct vertices of each graph."""
    return G.vertices(edges_table(spark, base))


VERTICES_SQL = """
SELECT DISTINCT graph_id, id FROM (
  SELECT graph_id, src AS id FROM edges UNION ALL SELECT graph_id, dst FROM edges)
"""


def candidate_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct undirected non-loop pairs with the number of rows giving each."""
    return G.candidate_edges(edges_table(spark, base))


CANDIDATE_EDGES_SQL = """
SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v, count(*) AS copies
FROM edges WHERE src <> dst GROUP BY ALL
"""


def degrees(spark: SparkSession, base: str) -> DataFrame:
    """Edge ends per vertex; repeats count each time, a loop twice."""
    return G.degrees(edges_table(spark, base))


_DEGREES = """
deg AS (
  SELECT graph_id, id, count(*) AS degree
  FROM (SELECT graph_id, src AS id FROM edges UNION ALL SELECT graph_id, dst FROM edges)
  GROUP BY graph_id, id)
"""

DEGREES_SQL = "WITH " + _DEGREES + "SELECT graph_id, id, degree FROM deg"


def degree_priority(spark: SparkSession, base: str) -> DataFrame:
    """Greedy priority (smaller endpoint degree) and seeded tie-break per candidate."""
    return G.degree_priority(edges_table(spark, base), DEFAULT_SEED)


DEGREE_PRIORITY_SQL = "WITH " + _DEGREES + """,
cand AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
         FROM edges WHERE src <> dst)
SELECT c.graph_id, c.u, c.v, least(a.degree, b.degree) AS priority,
       md5(concat_ws(':', 42, c.u, c.v)) AS tie
FROM cand c JOIN deg a ON a.graph_id = c.graph_id AND a.id = c.u
            JOIN deg b ON b.graph_id = c.graph_id AND b.id = c.v
"""


def random_priority(spark: SparkSession, base: str) -> DataFrame:
    """Seeded round-0 random score of every candidate."""
    return G.random_priority(edges_table(spark, base), DEFAULT_SEED, 0)


RANDOM_PRIORITY_SQL = """
SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v,
       md5(concat_ws(':', 42, 0, least(src, dst), greatest(src, dst))) AS priority
FROM edges WHERE src <> dst
"""


def rank_edges(spark: SparkSession, base: str) -> DataFrame:
    """1-based position of every candidate in greedy order within its graph."""
    scored = M.greedy_scores(edges_table(spark, base), DEFAULT_SEED)
    return G.rank_edges(M.persist(M.greedy_rank(M.persist(scored))))


RANK_EDGES_SQL = "WITH " + _DEGREES + """,
cand AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
         FROM edges WHERE src <> dst)
SELECT c.graph_id, c.u, c.v,
       row_number() OVER (PARTITION BY c.graph_id ORDER BY least(a.degree, b.degree),
                          md5(concat_ws(':', 42, c.u, c.v)), c.u, c.v) AS rank_no
FROM cand c JOIN deg a ON a.graph_id = c.graph_id AND a.id = c.u
            JOIN deg b ON b.graph_id = c.graph_id AND b.id = c.v
"""


def best_incident_edge(spark: SparkSession, base: str) -> DataFrame:
    """Each vertex's round-0 proposal: its incident candidate with the top score."""
    return G.best_incident_edge(edges_table(spark, base), DEFAULT_SEED, 0)


_ROUND0 = """
cand AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
         FROM edges WHERE src <> dst),
scored AS (SELECT *, md5(concat_ws(':', 42, 0, u, v)) AS p FROM cand),
half AS (SELECT graph_id, u AS id, v AS other, p, u, v FROM scored
         UNION ALL SELECT graph_id, v AS id, u AS other, p, u, v FROM scored),
best AS (SELECT graph_id, id, arg_max(other, (p, u, v)) AS neighbor, arg_max(p, (p, u, v)) AS top
         FROM half GROUP BY graph_id, id),
mutual AS (SELECT graph_id, least(id, neighbor) AS u, greatest(id, neighbor) AS v
           FROM best GROUP BY ALL HAVING count(*) = 2)
"""

BEST_INCIDENT_EDGE_SQL = "WITH " + _ROUND0 + """
SELECT graph_id, id, neighbor, top AS priority FROM best
"""


def mutual_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Candidates chosen by both endpoints in round 0."""
    return G.mutual_pairs(G.best_incident_edge(edges_table(spark, base), DEFAULT_SEED, 0))


MUTUAL_PAIRS_SQL = "WITH " + _ROUND0 + "SELECT graph_id, u, v FROM mutual"


def residual_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edge rows untouched by the round-0 mutual pairs: what round 1 starts from."""
    edges = edges_table(spark, base)
    removed = G.matched_vertices(G.mutual_pairs(G.best_incident_edge(edges, DEFAULT_SEED, 0)))
    return G.residual_edges(edges, removed)


RESIDUAL_EDGES_SQL = "WITH " + _ROUND0 + """,
gone AS (SELECT graph_id, u AS id FROM mutual UNION SELECT graph_id, v FROM mutual)
SELECT e.graph_id, e.src, e.dst FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.graph_id = e.graph_id AND g.id = e.src)
  AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.graph_id = e.graph_id AND g.id = e.dst)
"""


def degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Number of vertices of each degree, per graph."""
    return G.degree_histogram(edges_table(spark, base))


DEGREE_HISTOGRAM_SQL = "WITH " + _DEGREES + """
SELECT graph_id, degree, count(*) AS n_vertices FROM deg GROUP BY ALL
"""


def top_hub_vertices(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest-degree vertices of each graph with their share of edge ends."""
    return G.top_hub_vertices(edges_table(spark, base), 10)


TOP_HUB_VERTICES_SQL = "WITH " + _DEGREES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY degree DESC, id) AS rank_no
           FROM deg),
ends AS (SELECT graph_id, 2 * count(*) AS n FROM edges GROUP BY graph_id)
SELECT r.graph_id, CAST(rank_no AS INTEGER) AS rank_no, id, degree, degree / n AS share
FROM ranked r JOIN ends USING (graph_id) WHERE rank_no <= 10
"""


def edge_anomaly_report(spark: SparkSession, base: str) -> DataFrame:
    """Loops, exact repeats and pairs listed several times or both ways, per graph."""
    return G.edge_anomaly_report(edges_table(spark, base))


EDGE_ANOMALY_REPORT_SQL = """
WITH pairs AS (
  SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v, count(*) AS n,
         count(DISTINCT (src, dst)) AS orientations
  FROM edges GROUP BY ALL)
SELECT graph_id,
       CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN u = v THEN n ELSE 0 END) AS BIGINT) AS n_loops,
       CAST(sum(n) - sum(orientations) AS BIGINT) AS n_exact_repeats,
       count(*) FILTER (WHERE u <> v) AS n_pairs,
       count(*) FILTER (WHERE u <> v AND n >= 2) AS n_multi_pairs,
       count(*) FILTER (WHERE u <> v AND orientations = 2) AS n_both_orientations
FROM pairs GROUP BY graph_id
"""


def graph_profile(spark: SparkSession, base: str) -> DataFrame:
    """Sizes, loops, degree range and mean, and density per graph."""
    return G.graph_profile(edges_table(spark, base))


GRAPH_PROFILE_SQL = "WITH " + _DEGREES + """,
r AS (SELECT graph_id, count(*) AS n_rows, count(*) FILTER (WHERE src = dst) AS n_loops
      FROM edges GROUP BY graph_id),
p AS (SELECT graph_id, count(DISTINCT (least(src, dst), greatest(src, dst))) AS n_edges
      FROM edges WHERE src <> dst GROUP BY graph_id),
d AS (SELECT graph_id, count(*) AS n_vertices, min(degree) AS min_degree,
             max(degree) AS max_degree FROM deg GROUP BY graph_id)
SELECT r.graph_id, n_vertices, n_rows, coalesce(n_edges, 0) AS n_edges, n_loops,
       min_degree, max_degree, 2.0 * n_rows / n_vertices AS mean_degree,
       CASE WHEN n_vertices >= 2
            THEN coalesce(n_edges, 0) / (n_vertices * (n_vertices - 1) / 2.0) END AS density
FROM r JOIN d USING (graph_id) LEFT JOIN p USING (graph_id)
"""
