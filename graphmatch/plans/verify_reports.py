"""Verification jobs over written matchings.

A run's matching is read from ``matching_lines`` the way the verifier reads
it; its graph is the run's ``graph_id`` in ``match_runs``, with edges from the
edge table plus the good lines of uploaded edge files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmatch.operators import graph as G
from graphmatch.operators import verify as V
from graphmatch.session import persist, scratch_dir
from graphmatch.sources import sinks
from graphmatch.sources import text as T
from graphmatch.sources.tables import (
    edge_lines_table,
    edges_table,
    graphs_table,
    match_runs_table,
    matching_lines_table,
)


class Inputs:
    """The DataFrames every verification job starts from."""

    def __init__(self, spark: SparkSession, base: str):
        self.lines = matching_lines_table(spark, base)
        self.pairs = T.pair_lines(self.lines)
        self.unreadable = T.unreadable_runs(self.lines)
        self.runs = match_runs_table(spark, base).select("run_id", "graph_id").distinct()
        self.edge_rows = edges_table(spark, base).unionByName(
            T.good_edge_lines(edge_lines_table(spark, base)).select("graph_id", "src", "dst")
        )
        self.rows = V.graph_rows(self.edge_rows)
        self.graph = V.graph_pairs(self.edge_rows)

    def verdicts(self) -> DataFrame:
        subjects = self.lines.select("run_id").distinct()
        return V.verdicts(self.pairs, self.runs, self.rows, subjects, self.unreadable)

    def ok_runs(self) -> DataFrame:
        return persist(V.ok_runs(self.verdicts(), self.runs))


# Cross-check SQL building blocks over the raw tables (DuckDB dialect).
_PAIR_LINES = """
ml AS (SELECT run_id, line_no, regexp_replace(line, '\\r$', '') AS t FROM matching_lines),
mf AS (SELECT run_id, line_no, t, string_split(t, ',') AS f FROM ml WHERE t <> ''),
mr AS (SELECT run_id, line_no,
              coalesce(len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+')
                       AND regexp_full_match(f[2], '[+-]?[0-9]+')
                       AND try_cast(f[1] AS BIGINT) IS NOT NULL
                       AND try_cast(f[2] AS BIGINT) IS NOT NULL, false) AS readable,
              try_cast(f[1] AS BIGINT) AS a, try_cast(f[2] AS BIGINT) AS b
       FROM mf),
pairs AS (SELECT run_id, line_no, least(a, b) AS u, greatest(a, b) AS v FROM mr WHERE readable),
bad AS (SELECT DISTINCT run_id FROM mr WHERE NOT readable)
"""

_GRAPH = """
el AS (SELECT graph_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM edge_lines),
good AS (SELECT graph_id, try_cast(split_part(t, ',', 1) AS BIGINT) AS src,
                try_cast(split_part(t, ',', 2) AS BIGINT) AS dst
         FROM el WHERE regexp_full_match(t, '[+-]?[0-9]+,[+-]?[0-9]+')),
rows_all AS (SELECT graph_id, src, dst FROM edges
             UNION ALL SELECT graph_id, src, dst FROM good WHERE src IS NOT NULL AND dst IS NOT NULL),
gp AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v FROM rows_all),
runs AS (SELECT DISTINCT run_id, graph_id FROM match_runs)
"""

_VERDICTS = """
dup AS (SELECT DISTINCT run_id FROM pairs GROUP BY run_id, u, v HAVING count(*) >= 2),
foreign_runs AS (SELECT DISTINCT p.run_id FROM pairs p LEFT JOIN runs r USING (run_id)
                 WHERE NOT EXISTS (SELECT 1 FROM gp WHERE gp.graph_id = r.graph_id
                                   AND gp.u = p.u AND gp.v = p.v)),
ends AS (SELECT run_id, u AS id FROM pairs UNION ALL SELECT run_id, v FROM pairs),
over_runs AS (SELECT DISTINCT run_id FROM ends GROUP BY run_id, id HAVING count(*) >= 2),
sizes AS (SELECT run_id, count(*) AS size FROM pairs GROUP BY run_id),
subjects AS (SELECT DISTINCT run_id FROM matching_lines),
verdict AS (
  SELECT s.run_id,
         CASE WHEN s.run_id IN (SELECT run_id FROM bad) THEN 'unreadable'
              WHEN s.run_id IN (SELECT run_id FROM dup) THEN 'duplicate_edge'
              WHEN s.run_id IN (SELECT run_id FROM foreign_runs) THEN 'not_subset'
              WHEN s.run_id IN (SELECT run_id FROM over_runs) THEN 'not_matching'
              ELSE 'ok' END AS status,
         coalesce(size, 0) AS size
  FROM subjects s LEFT JOIN sizes USING (run_id)),
okr AS (SELECT v.run_id, r.graph_id FROM verdict v JOIN runs r USING (run_id) WHERE status = 'ok')
"""

_ALL = "WITH " + _PAIR_LINES + "," + _GRAPH + "," + _VERDICTS


def read_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every readable matching line as an oriented pair."""
    return T.read_pairs(matching_lines_table(spark, base))


READ_PAIRS_SQL = "WITH " + _PAIR_LINES + "SELECT run_id, u, v FROM pairs"


def matched_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertices covered by each submitted matching."""
    pairs = T.pair_lines(matching_lines_table(spark, base))
    return G.matched_vertices(pairs, ("run_id",))


MATCHED_VERTICES_SQL = "WITH " + _PAIR_LINES + """
SELECT run_id, u AS id FROM pairs UNION SELECT run_id, v FROM pairs
"""


def duplicate_edges(spark: SparkSession, base: str) -> DataFrame:
    """Pairs listed on two or more lines of a run, in either orientation."""
    return V.duplicate_edges(T.pair_lines(matching_lines_table(spark, base)))


DUPLICATE_EDGES_SQL = "WITH " + _PAIR_LINES + """
SELECT run_id, u, v, count(*) AS copies FROM pairs GROUP BY ALL HAVING count(*) >= 2
"""


def foreign_edges(spark: SparkSession, base: str) -> DataFrame:
    """Matched pairs that are not edges of the run's graph."""
    inp = Inputs(spark, base)
    return V.foreign_edges(inp.pairs, inp.runs, inp.rows)


FOREIGN_EDGES_SQL = "WITH " + _PAIR_LINES + "," + _GRAPH + """
SELECT DISTINCT p.run_id, p.u, p.v FROM pairs p LEFT JOIN runs r USING (run_id)
WHERE NOT EXISTS (SELECT 1 FROM gp WHERE gp.graph_id = r.graph_id AND gp.u = p.u AND gp.v = p.v)
"""


def overmatched_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertices a submitted matching uses more than once."""
    return V.overmatched_vertices(T.pair_lines(matching_lines_table(spark, base)))


OVERMATCHED_VERTICES_SQL = "WITH " + _PAIR_LINES + """,
ends AS (SELECT run_id, u AS id FROM pairs UNION ALL SELECT run_id, v FROM pairs)
SELECT run_id, id, count(*) AS degree FROM ends GROUP BY ALL HAVING count(*) >= 2
"""


def verify_matching(spark: SparkSession, base: str) -> DataFrame:
    """One verdict per submitted matching, checks in the verifier's order."""
    return Inputs(spark, base).verdicts()


VERIFY_MATCHING_SQL = _ALL + "SELECT run_id, status, CAST(size AS BIGINT) AS size FROM verdict"


def verify_runs_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Verdict of every succeeded run of a catalogued graph, written to ``<out>/verdicts``.

    Runs without lines verify as ``ok`` with size 0; ``size`` is null unless ``ok``.
    """
    inp = Inputs(spark, base)
    runs = (
        match_runs_table(spark, base)
        .where(F.col("status") == "succeeded")
        .select("run_id", "graph_id")
        .distinct()
        .join(graphs_table(spark, base).select("graph_id"), "graph_id", "left_semi")
    )
    v = V.verdicts(inp.pairs, inp.runs, inp.rows, runs, inp.unreadable)
    verdicts = runs.join(v, "run_id").select(
        "run_id",
        "graph_id",
        "status",
        F.when(F.col("status") == V.STATUS_OK, F.col("size")).cast("bigint").alias("size"),
    )
    path = f"{out or scratch_dir(spark, 'verify-runs')}/verdicts"
    sinks.write_table(verdicts, path)
    return spark.read.parquet(path)


VERIFY_RUNS_JOB_SQL = "WITH " + _PAIR_LINES + "," + _GRAPH + "," + _VERDICTS.replace(
    "subjects AS (SELECT DISTINCT run_id FROM matching_lines)",
    "subjects AS (SELECT DISTINCT run_id FROM match_runs WHERE status = 'succeeded' "
    "AND graph_id IN (SELECT graph_id FROM graphs))",
) + """
SELECT v.run_id, r.graph_id, status, CAST(CASE WHEN status = 'ok' THEN size END AS BIGINT) AS size
FROM verdict v JOIN runs r USING (run_id)
"""


def is_maximal(spark: SparkSession, base: str) -> DataFrame:
    """Whether each valid matching is maximal, with the number of addable pairs."""
    inp = Inputs(spark, base)
    return V.is_maximal(inp.pairs, inp.ok_runs(), inp.graph)


_ADDABLE = """,
cands AS (SELECT * FROM gp WHERE u <> v),
mv AS (SELECT run_id, u AS id FROM pairs UNION SELECT run_id, v FROM pairs),
addable AS (
  SELECT o.run_id, c.u, c.v FROM okr o JOIN cands c USING (graph_id)
  WHERE NOT EXISTS (SELECT 1 FROM mv WHERE mv.run_id = o.run_id AND mv.id = c.u)
    AND NOT EXISTS (SELECT 1 FROM mv WHERE mv.run_id = o.run_id AND mv.id = c.v))
"""

IS_MAXIMAL_SQL = _ALL + _ADDABLE + """
SELECT o.run_id, count(a.u) = 0 AS is_maximal, count(a.u) AS n_addable
FROM okr o LEFT JOIN addable a USING (run_id) GROUP BY o.run_id
"""


def addable_edges(spark: SparkSession, base: str) -> DataFrame:
    """Graph pairs that could still join each valid matching."""
    inp = Inputs(spark, base)
    return V.addable_edges(inp.pairs, inp.ok_runs(), inp.graph)


ADDABLE_EDGES_SQL = _ALL + _ADDABLE + "SELECT run_id, u, v FROM addable"


def matching_quality(spark: SparkSession, base: str) -> DataFrame:
    """Size of each valid matching against half its graph's vertex count."""
    inp = Inputs(spark, base)
    return V.matching_quality(inp.pairs, inp.ok_runs(), G.vertices(inp.edge_rows))


MATCHING_QUALITY_SQL = _ALL + """,
gv AS (SELECT graph_id, count(DISTINCT id) AS n
       FROM (SELECT graph_id, src AS id FROM rows_all UNION ALL SELECT graph_id, dst FROM rows_all)
       GROUP BY graph_id)
SELECT o.run_id, CAST(v.size AS BIGINT) AS size, CAST(floor(coalesce(n, 0) / 2) AS BIGINT) AS upper_bound,
       CASE WHEN floor(coalesce(n, 0) / 2) > 0 THEN round(v.size / floor(n / 2), 6) END AS ratio
FROM okr o JOIN verdict v USING (run_id) LEFT JOIN gv USING (graph_id)
"""


def extend_to_maximal(spark: SparkSession, base: str) -> DataFrame:
    """Each valid matching completed to a maximal one by greedy addition."""
    inp = Inputs(spark, base)
    return V.extend_to_maximal(inp.pairs, inp.ok_runs(), inp.graph, G.degrees(inp.edge_rows))


def extend_to_maximal_bucketed(spark: SparkSession, base: str) -> DataFrame:
    """Each valid matching completed to a maximal one, by degree bucket: fewer rounds on dense graphs."""
    inp = Inputs(spark, base)
    return V.extend_to_maximal(inp.pairs, inp.ok_runs(), inp.graph, G.degrees(inp.edge_rows), bucketed=True)


def repair_invalid_matching(spark: SparkSession, base: str) -> DataFrame:
    """Each faulty matching turned into a valid maximal one keeping a greedy subset of its pairs.

    Of a matching with unreadable lines, the readable ones are repaired.
    """
    inp = Inputs(spark, base)
    bad = persist(inp.verdicts().where(F.col("status") != V.STATUS_OK).select("run_id").join(inp.runs, "run_id"))
    return V.repair_matching(inp.pairs, bad, inp.graph, G.degrees(inp.edge_rows))


def merge_matchings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pairs over all runs of each graph with the number of runs listing them."""
    inp = Inputs(spark, base)
    return (
        inp.pairs.join(inp.runs, "run_id")
        .groupBy("graph_id", "u", "v")
        .agg(F.countDistinct("run_id").alias("runs"))
    )


MERGE_MATCHINGS_SQL = "WITH " + _PAIR_LINES + "," + _GRAPH + """
SELECT r.graph_id, u, v, count(DISTINCT run_id) AS runs FROM pairs JOIN runs r USING (run_id)
GROUP BY ALL
"""


def ingest_matching_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed pairs of runs whose every line is readable.

    They are written to ``<out>/pairs``, and the other runs to ``<out>/unreadable``.
    """
    out = out or scratch_dir(spark, "ingest-matching-files")
    lines = matching_lines_table(spark, base)
    sinks.write_table(T.unreadable_runs(lines), f"{out}/unreadable")
    sinks.write_table(T.ingest_matching_files(lines), f"{out}/pairs")
    return spark.read.parquet(f"{out}/pairs")


INGEST_MATCHING_FILES_SQL = "WITH " + _PAIR_LINES + """
SELECT run_id, line_no, u, v FROM pairs WHERE run_id NOT IN (SELECT run_id FROM bad)
"""


def reported_vs_actual_size(spark: SparkSession, base: str) -> DataFrame:
    """Audit of each succeeded run's reported size against the lines it wrote."""
    from graphmatch.functions.lines import strip_cr

    runs = (
        match_runs_table(spark, base)
        .where(F.col("status") == "succeeded")
        .select("run_id", "reported_size")
        .distinct()
    )
    written = (
        matching_lines_table(spark, base)
        .where(strip_cr(F.col("line")) != "")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("written"))
    )
    return runs.join(written, "run_id", "left").select(
        "run_id",
        "reported_size",
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
        (F.col("reported_size") == F.coalesce("written", F.lit(0))).alias("agrees"),
    )


REPORTED_VS_ACTUAL_SIZE_SQL = """
WITH runs AS (SELECT DISTINCT run_id, reported_size FROM match_runs WHERE status = 'succeeded'),
w AS (SELECT run_id, count(*) AS written FROM matching_lines
      WHERE regexp_replace(line, '\\r$', '') <> '' GROUP BY run_id)
SELECT run_id, reported_size, coalesce(written, 0) AS written,
       reported_size = coalesce(written, 0) AS agrees
FROM runs LEFT JOIN w USING (run_id)
"""
