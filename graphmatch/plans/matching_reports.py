"""Matching jobs and reports over the typed edge table.

Greedy and Luby matchings of every graph in ``<base>/edges.parquet``, their
per-round progress, comparisons, and vertex-level views.  All graphs are
matched together in one distributed loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmatch.functions.keys import DEFAULT_SEED
from graphmatch.operators import graph as G
from graphmatch.operators import matching as M
from graphmatch.plans import matching_sql as S
from graphmatch.sources.tables import edges_table

SWEEP_SEEDS = (1, 2, 3, 4, 5)


def greedy_matching(spark: SparkSession, base: str) -> DataFrame:
    """Degree-prioritized greedy maximal matching of each graph."""
    return M.greedy_matching(edges_table(spark, base), DEFAULT_SEED).pairs


GREEDY_MATCHING_SQL = S.GREEDY_MATCHING_SQL


def luby_matching(spark: SparkSession, base: str) -> DataFrame:
    """Luby-style randomized maximal matching of each graph (seed 42, 50 rounds)."""
    return M.luby_matching(edges_table(spark, base), DEFAULT_SEED).pairs


LUBY_MATCHING_SQL = S.LUBY_MATCHING_SQL


def greedy_bucketed_matching(spark: SparkSession, base: str) -> DataFrame:
    """Greedy matching ordered by degree bucket ``floor(log2(priority))``: fewer rounds."""
    return M.greedy_matching(edges_table(spark, base), DEFAULT_SEED, bucketed=True).pairs


GREEDY_BUCKETED_MATCHING_SQL = S.BUCKETED_GREEDY_MATCHING_SQL


def greedy_round_progress(spark: SparkSession, base: str) -> DataFrame:
    """Pairs accepted and candidates left after each greedy round."""
    return M.greedy_matching(edges_table(spark, base), DEFAULT_SEED).progress


GREEDY_ROUND_PROGRESS_SQL = S.GREEDY_ROUND_PROGRESS_SQL


def luby_round_progress(spark: SparkSession, base: str) -> DataFrame:
    """Pairs accepted and candidates left after each randomized round."""
    return M.luby_matching(edges_table(spark, base), DEFAULT_SEED).progress


LUBY_ROUND_PROGRESS_SQL = S.LUBY_ROUND_PROGRESS_SQL


def _graph_ids(edges: DataFrame) -> DataFrame:
    return edges.select("graph_id").distinct()


def matching_summary(spark: SparkSession, base: str) -> DataFrame:
    """Matched pairs and rounds per graph, for both algorithms."""
    edges = edges_table(spark, base)
    return M.matching_summary(edges, "greedy").unionByName(M.matching_summary(edges, "luby"))


MATCHING_SUMMARY_SQL = f"""
WITH greedy AS ({S.GREEDY_MATCHING_SQL}), luby AS ({S.LUBY_MATCHING_SQL}),
gs AS (SELECT DISTINCT graph_id FROM edges),
both_algos AS (
  SELECT graph_id, 'greedy' AS algorithm, u, round_no FROM greedy
  UNION ALL SELECT graph_id, 'luby', u, round_no FROM luby)
SELECT gs.graph_id, a.algorithm, count(b.u) AS size,
       CAST(coalesce(max(b.round_no), 0) AS INTEGER) AS rounds
FROM gs CROSS JOIN (VALUES ('greedy'), ('luby')) a(algorithm)
LEFT JOIN both_algos b ON b.graph_id = gs.graph_id AND b.algorithm = a.algorithm
GROUP BY gs.graph_id, a.algorithm
"""


def luby_seed_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Size and rounds of the randomized matching under seeds 1 to 5, per graph.

    The candidate set is replicated once per seed and all seeds run as
    separate graphs of a single loop, so the sweep costs one loop, not five.
    """
    edges = edges_table(spark, base)
    keys = ("graph_id", "seed")
    seeds = F.explode(F.array(*[F.lit(s) for s in SWEEP_SEEDS])).alias("seed")
    pairs = G.candidate_pairs(edges).select("graph_id", seeds, "u", "v")
    run = M.luby_from_pairs(pairs, "seed", M.LUBY_MAX_ROUNDS, keys)
    graphs = _graph_ids(edges).select("graph_id", seeds)
    return M.summarize(run.pairs, graphs, keys, "luby").select(
        "graph_id", F.col("seed").cast("int").alias("seed"), "size", "rounds"
    )


LUBY_SEED_SWEEP_SQL = S.LUBY_SEED_SWEEP_SQL


def compare_matchings(spark: SparkSession, base: str) -> DataFrame:
    """Pair-level overlap of the greedy and randomized matchings of each graph."""
    edges = edges_table(spark, base)
    greedy = M.greedy_matching(edges, DEFAULT_SEED).pairs
    luby = M.luby_matching(edges, DEFAULT_SEED).pairs
    out = M.compare_pair_sets(greedy, luby, _graph_ids(edges))
    return out.select(
        "graph_id",
        F.col("first_size").alias("greedy_size"),
        F.col("second_size").alias("luby_size"),
        "common",
        F.col("first_only").alias("greedy_only"),
        F.col("second_only").alias("luby_only"),
        "covered_both",
    )


COMPARE_MATCHINGS_SQL = f"""
WITH greedy AS ({S.GREEDY_MATCHING_SQL}), luby AS ({S.LUBY_MATCHING_SQL}),
gs AS (SELECT DISTINCT graph_id FROM edges),
j AS (SELECT coalesce(g.graph_id, l.graph_id) AS graph_id, g.u AS gu, l.u AS lu
      FROM greedy g FULL JOIN luby l ON g.graph_id = l.graph_id AND g.u = l.u AND g.v = l.v),
ps AS (SELECT graph_id, count(gu) AS greedy_size, count(lu) AS luby_size,
              count(*) FILTER (WHERE gu IS NOT NULL AND lu IS NOT NULL) AS common,
              count(*) FILTER (WHERE lu IS NULL) AS greedy_only,
              count(*) FILTER (WHERE gu IS NULL) AS luby_only
       FROM j GROUP BY graph_id),
gv AS (SELECT graph_id, u AS id FROM greedy UNION ALL SELECT graph_id, v FROM greedy),
lv AS (SELECT graph_id, u AS id FROM luby UNION ALL SELECT graph_id, v FROM luby),
cv AS (SELECT graph_id, count(*) AS covered_both FROM gv JOIN lv USING (graph_id, id) GROUP BY graph_id)
SELECT gs.graph_id, coalesce(greedy_size, 0) AS greedy_size, coalesce(luby_size, 0) AS luby_size,
       coalesce(common, 0) AS common, coalesce(greedy_only, 0) AS greedy_only,
       coalesce(luby_only, 0) AS luby_only, coalesce(covered_both, 0) AS covered_both
FROM gs LEFT JOIN ps USING (graph_id) LEFT JOIN cv USING (graph_id)
"""


def unmatched_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertices the greedy matching leaves free, with their degree."""
    edges = edges_table(spark, base)
    matched = G.matched_vertices(M.greedy_matching(edges, DEFAULT_SEED).pairs)
    return G.degrees(edges).join(matched, ["graph_id", "id"], "left_anti")


UNMATCHED_VERTICES_SQL = f"""
WITH greedy AS ({S.GREEDY_MATCHING_SQL}),
deg AS (SELECT graph_id, id, count(*) AS degree
        FROM (SELECT graph_id, src AS id FROM edges UNION ALL SELECT graph_id, dst FROM edges)
        GROUP BY ALL),
mv AS (SELECT graph_id, u AS id FROM greedy UNION SELECT graph_id, v FROM greedy)
SELECT graph_id, id, degree FROM deg ANTI JOIN mv USING (graph_id, id)
"""


def vertex_partner(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with its partner under the randomized matching, or null."""
    edges = edges_table(spark, base)
    mates = M.partners(M.luby_matching(edges, DEFAULT_SEED).pairs)
    return G.vertices(edges).join(mates, ["graph_id", "id"], "left").select(
        "graph_id", "id", "partner", "round_no"
    )


VERTEX_PARTNER_SQL = f"""
WITH luby AS ({S.LUBY_MATCHING_SQL}),
vs AS (SELECT DISTINCT graph_id, id
       FROM (SELECT graph_id, src AS id FROM edges UNION ALL SELECT graph_id, dst FROM edges)),
mates AS (SELECT graph_id, u AS id, v AS partner, round_no FROM luby
          UNION ALL SELECT graph_id, v, u, round_no FROM luby)
SELECT vs.graph_id, vs.id, partner, round_no FROM vs LEFT JOIN mates USING (graph_id, id)
"""


def matching_coverage_by_degree(spark: SparkSession, base: str) -> DataFrame:
    """Share of vertices the greedy matching covers, by degree bucket ``floor(log2)``."""
    edges = edges_table(spark, base)
    matched = G.matched_vertices(M.greedy_matching(edges, DEFAULT_SEED).pairs).withColumn(
        "matched", F.lit(1)
    )
    deg = G.degrees(edges).withColumn("bucket", F.floor(F.log2("degree")).cast("int"))
    return (
        deg.join(matched, ["graph_id", "id"], "left")
        .groupBy("graph_id", "bucket")
        .agg(F.count(F.lit(1)).alias("n_vertices"), F.count("matched").alias("n_matched"))
        .withColumn("covered", F.col("n_matched") / F.col("n_vertices"))
    )


MATCHING_COVERAGE_BY_DEGREE_SQL = f"""
WITH greedy AS ({S.GREEDY_MATCHING_SQL}),
deg AS (SELECT graph_id, id, count(*) AS degree
        FROM (SELECT graph_id, src AS id FROM edges UNION ALL SELECT graph_id, dst FROM edges)
        GROUP BY ALL),
mv AS (SELECT graph_id, u AS id FROM greedy UNION SELECT graph_id, v FROM greedy)
SELECT graph_id, CAST(floor(log2(degree)) AS INTEGER) AS bucket, count(*) AS n_vertices,
       count(mv.id) AS n_matched, count(mv.id) / count(*) AS covered
FROM deg LEFT JOIN mv USING (graph_id, id) GROUP BY ALL
"""


def resume_luby_after_stop(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Luby matching persisted after every round; rerunning with the same ``state`` resumes it."""
    from graphmatch.operators.resumable import resumable_luby
    from graphmatch.session import scratch_dir

    return resumable_luby(edges_table(spark, base), state or scratch_dir(spark, "resumable-luby"))


RESUME_LUBY_AFTER_STOP_SQL = S.LUBY_MATCHING_SQL


def resume_greedy_after_stop(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Greedy matching persisted after every round; rerunning with the same ``state`` resumes it."""
    from graphmatch.operators.resumable import resumable_greedy
    from graphmatch.session import scratch_dir

    return resumable_greedy(edges_table(spark, base), state or scratch_dir(spark, "resumable-greedy"))


RESUME_GREEDY_AFTER_STOP_SQL = S.GREEDY_MATCHING_SQL
