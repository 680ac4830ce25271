"""Verification of submitted matchings against their graphs.

Inputs are DataFrames of

* pair lines ``(run_id, line_no, u, v)``, oriented ``u <= v`` (one row per
  readable line, so repeats stay);
* runs ``(run_id, graph_id)``, one row per run;
* graph pairs ``(graph_id, u, v)``, the distinct oriented rows of each graph,
  loops included.

Checks run in a fixed order -- a pair listed twice, a pair that is not an
edge, a vertex used twice -- and the first failing one names the verdict.
The reports return the offending rows themselves, not just a flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.functions.keys import tie_hash
from graphmatch.operators import matching as M
from graphmatch.operators.completion import match_without
from graphmatch.operators.graph import with_endpoint_degrees
from graphmatch.session import persist_table

STATUS_OK = "ok"
STATUS_UNREADABLE = "unreadable"
STATUS_DUPLICATE = "duplicate_edge"
STATUS_NOT_SUBSET = "not_subset"
STATUS_NOT_MATCHING = "not_matching"

#: Runs whose matched vertices share one BIGINT mask.
RUNS_PER_MASK = 63


def graph_rows(*edge_sets: DataFrame) -> DataFrame:
    """Oriented rows ``(graph_id, u, v)`` of one or more edge lists, repeats kept."""
    out = None
    for edges in edge_sets:
        part = edges.select(
            "graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
        )
        out = part if out is None else out.unionByName(part)
    return out


def graph_pairs(*edge_sets: DataFrame) -> DataFrame:
    """Distinct oriented rows ``(graph_id, u, v)`` of one or more edge lists."""
    return graph_rows(*edge_sets).distinct()


def duplicate_edges(pairs: DataFrame) -> DataFrame:
    """Pairs on two or more lines of one run: ``(run_id, u, v, copies)``."""
    return (
        pairs.groupBy("run_id", "u", "v")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def foreign_edges(pairs: DataFrame, runs: DataFrame, graph: DataFrame) -> DataFrame:
    """Distinct ``(run_id, u, v)`` that are not rows of the run's graph.

    A loop is an edge only if the graph has that loop; a run whose graph has
    no edges reports all its pairs.  ``graph`` may repeat rows.  The graph
    streams through a semi-join against the distinct submitted pairs, so it
    is never deduplicated or used as a join's build side; only the pairs
    found in it come back to meet the submissions.  The distinct submitted
    pairs are materialized and counted, and broadcast when they fit the
    broadcast threshold, so the graph is then scanned without a shuffle.
    """
    tagged = pairs.select("run_id", "u", "v").distinct().join(runs, "run_id", "left")
    wanted = M.persist(tagged.select("graph_id", "u", "v").distinct())
    if wanted.count() <= M.broadcast_row_limit(wanted.sparkSession):
        wanted = F.broadcast(wanted)
    present = graph.select("graph_id", "u", "v").join(wanted, ["graph_id", "u", "v"], "left_semi").distinct()
    return tagged.join(present, ["graph_id", "u", "v"], "left_anti").select("run_id", "u", "v")


def overmatched_vertices(pairs: DataFrame) -> DataFrame:
    """Vertices used twice or more in one run: ``(run_id, id, degree)``; a loop counts twice."""
    return (
        pairs.select("run_id", F.explode(F.array("u", "v")).alias("id"))
        .groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).alias("degree"))
        .where(F.col("degree") >= 2)
    )


def verdicts(
    pairs: DataFrame,
    runs: DataFrame,
    graph: DataFrame,
    subjects: DataFrame,
    unreadable: DataFrame | None = None,
) -> DataFrame:
    """``(run_id, status, size)`` for every run in ``subjects`` ``(run_id)``.

    ``size`` is the number of pair lines.  All checks are aggregated to one
    flag row per run and combined with one ordered ``when`` chain.
    """
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("run_id").distinct().withColumn(name, F.lit(True))

    size = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("size"))
    out = subjects.select("run_id").distinct().join(size, "run_id", "left")
    checks = [
        (flag(duplicate_edges(pairs), "dup"), "dup", STATUS_DUPLICATE),
        (flag(foreign_edges(pairs, runs, graph), "foreign"), "foreign", STATUS_NOT_SUBSET),
        (flag(overmatched_vertices(pairs), "over"), "over", STATUS_NOT_MATCHING),
    ]
    if unreadable is not None:
        checks.insert(0, (flag(unreadable, "bad"), "bad", STATUS_UNREADABLE))
    status = None
    for df, name, label in checks:
        out = out.join(df, "run_id", "left")
        status = (F.when(F.col(name), F.lit(label)) if status is None else status.when(F.col(name), F.lit(label)))
    return out.select(
        "run_id",
        status.otherwise(F.lit(STATUS_OK)).alias("status"),
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
    )


def ok_runs(verdict: DataFrame, runs: DataFrame) -> DataFrame:
    """``(run_id, graph_id)`` of runs whose verdict is ``ok``."""
    return verdict.where(F.col("status") == STATUS_OK).select("run_id").join(runs, "run_id")


def _free_pairs(pairs: DataFrame, good_runs: DataFrame, graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates free in some run, with the set of those runs as bits of one number.

    The runs of a graph are numbered in blocks of ``RUNS_PER_MASK``.  Every
    vertex gets one mask per block of the runs that match it, so an edge meets
    all runs of a block at once instead of once per run.  Returns
    ``(graph_id, block, u, v, free)`` with ``free`` not zero, and the numbering
    ``(run_id, graph_id, block, bit)``.
    """
    number = F.monotonically_increasing_id()
    runs = M.persist(
        good_runs.select("run_id", "graph_id")
        .orderBy("graph_id")
        .withColumn("number", number)
        .select(
            "run_id",
            "graph_id",
            F.floor(F.col("number") / RUNS_PER_MASK).alias("block"),
            (F.col("number") % RUNS_PER_MASK).cast("int").alias("bit"),
        )
    )
    if runs.count() <= M.broadcast_row_limit(runs.sparkSession):
        runs = F.broadcast(runs)
    flag = F.expr("shiftleft(1L, bit)")
    blocks = runs.groupBy("graph_id", "block").agg(F.bit_or(flag).alias("free"))
    taken = M.persist(  # written out so that Spark can split hub vertices below
        pairs.select("run_id", F.explode(F.array("u", "v")).alias("id"))
        .join(runs, "run_id")
        .groupBy("graph_id", "block", "id")
        .agg(F.bit_or(flag).alias("taken"))
    )
    free = graph.where(F.col("u") != F.col("v")).join(blocks, "graph_id")
    for end in ("u", "v"):
        free = (
            free.join(taken.withColumnRenamed("id", end), ["graph_id", "block", end], "left")
            .withColumn("free", F.col("free").bitwiseAND(F.bitwise_not(F.coalesce("taken", F.lit(0)))))
            .drop("taken")
            .where(F.col("free") != 0)
        )
    return free, runs


def _per_run(free: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows with a ``free`` mask, once for each run whose bit is set."""
    return free.join(runs, ["graph_id", "block"]).where("shiftright(free, bit) & 1 = 1")


def addable_edges(pairs: DataFrame, good_runs: DataFrame, graph: DataFrame) -> DataFrame:
    """Non-loop graph pairs with both endpoints free in the run: ``(run_id, u, v)``."""
    return _per_run(*_free_pairs(pairs, good_runs, graph)).select("run_id", "u", "v")


def is_maximal(pairs: DataFrame, good_runs: DataFrame, graph: DataFrame) -> DataFrame:
    """``(run_id, is_maximal, n_addable)`` for the given valid runs.

    The addable pairs are counted without looking at them: they are the candidates of the
    graph, less those at each matched vertex, plus those that join two
    matched vertices and were taken off twice.  The last are found from the end that
    fewer runs match, so the work follows the submitted pairs and the graph, not their product.
    """
    links = persist_table(graph.where(F.col("u") != F.col("v")))
    ends = pairs.select("run_id", F.explode(F.array("u", "v")).alias("id")).distinct()
    ends = persist_table(ends.join(good_runs.select("run_id", "graph_id"), "run_id"))
    degrees = links.select("graph_id", F.explode(F.array("u", "v")).alias("id")).groupBy("graph_id", "id").agg(F.count(F.lit(1)).alias("n"))
    total = links.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n"))
    at_ends = ends.join(degrees, ["graph_id", "id"]).select("run_id", (-F.col("n")).alias("n"))

    uses = persist_table(ends.groupBy("graph_id", "id").agg(F.count(F.lit(1)).alias("uses")))
    for end in ("u", "v"):
        links = links.join(uses.toDF("graph_id", end, f"uses_{end}"), ["graph_id", end])
    u_first = F.col("uses_u") <= F.col("uses_v")
    between = links.select("graph_id", F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("id"), F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("other"))
    inside = between.join(ends, ["graph_id", "id"]).select("run_id", "graph_id", F.col("other").alias("id"))
    inside = inside.join(ends, ["run_id", "graph_id", "id"], "left_semi").select("run_id", F.lit(1).cast("bigint").alias("n"))

    every = good_runs.join(total, "graph_id").select("run_id", "n")
    found = every.unionByName(at_ends).unionByName(inside).groupBy("run_id").agg(F.sum("n").alias("n"))
    n_addable = F.coalesce("n", F.lit(0)).cast("bigint")
    return good_runs.select("run_id").join(found, "run_id", "left").select(
        "run_id", (n_addable == 0).alias("is_maximal"), n_addable.alias("n_addable")
    )


def matching_quality(
    pairs: DataFrame, good_runs: DataFrame, graph_vertices: DataFrame
) -> DataFrame:
    """``(run_id, size, upper_bound, ratio)``: size against half the vertex count."""
    n_v = graph_vertices.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_vertices"))
    size = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("size"))
    bound = F.floor(F.coalesce("n_vertices", F.lit(0)) / 2).cast("bigint")
    return (
        good_runs.join(size, "run_id", "left")
        .join(n_v, "graph_id", "left")
        .select(
            "run_id",
            F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
            bound.alias("upper_bound"),
        )
        .withColumn(
            "ratio",
            F.when(
                F.col("upper_bound") > 0, F.round(F.col("size") / F.col("upper_bound"), 6)
            ),
        )
    )


def _greedy_scores(
    pairs: DataFrame, graph_degrees: DataFrame, seed: int, bucketed: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Greedy order of ``(graph_id, *carry, u, v)``: degrees of the whole graph, then the seeded tie-break."""
    scored = with_endpoint_degrees(pairs, graph_degrees, carry=carry)
    priority = F.least("deg_u", "deg_v")
    if bucketed:
        priority = F.floor(F.log2(priority)).cast("bigint")
    return scored.select("graph_id", *carry, "u", "v", priority.alias("priority"), tie_hash(seed).alias("tie"))


def _completing_pairs(
    pairs: DataFrame, runs: DataFrame, graph: DataFrame, graph_degrees: DataFrame, seed: int, bucketed: bool = False
) -> DataFrame:
    """``(run_id, u, v)`` that a greedy sweep over the graph adds to the matching ``pairs`` of each run."""
    taken = pairs.select("run_id", F.explode(F.array("u", "v")).alias("id")).distinct().join(runs, "run_id")
    cands = graph.where(F.col("u") != F.col("v")).join(runs.select("graph_id").distinct(), "graph_id", "left_semi")
    done = match_without(taken, _greedy_scores(cands, graph_degrees, seed, bucketed))
    # A pair of the whole graph's matching stays in every run that changed neither end.
    same = addable_edges(done.changed.select("run_id", F.col("id").alias("u"), F.col("id").alias("v")), runs, done.whole)
    new = done.changed.where("id < partner").select("run_id", F.col("id").alias("u"), F.col("partner").alias("v"))
    return same.unionByName(new)


def extend_to_maximal(
    pairs: DataFrame,
    good_runs: DataFrame,
    graph: DataFrame,
    graph_degrees: DataFrame,
    seed: int = 42,
    bucketed: bool = False,
) -> DataFrame:
    """Complete valid matchings greedily: ``(run_id, u, v, added)``.

    Submitted pairs stay (``added = false``).  The addable pairs of each run
    are then matched greedily in degree order -- smaller endpoint degree in
    the whole graph first, seeded md5 tie-break.  They are never listed: see
    :mod:`graphmatch.operators.completion`.  ``bucketed`` orders by
    ``floor(log2(degree))`` instead, which takes far fewer rounds on dense graphs.
    """
    kept = pairs.select("run_id", "u", "v").join(good_runs.select("run_id"), "run_id")
    added = _completing_pairs(kept, good_runs, graph, graph_degrees, seed, bucketed)
    return kept.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))


def repair_matching(
    pairs: DataFrame,
    bad_runs: DataFrame,
    graph: DataFrame,
    graph_degrees: DataFrame,
    seed: int = 42,
) -> DataFrame:
    """Turn faulty matchings into valid maximal ones: ``(run_id, u, v, submitted)``.

    Rule: keep the distinct submitted pairs that are non-loop edges of the
    run's graph; resolve conflicts among them by greedy matching in degree
    order (a maximal conflict-free subset); then complete with free graph
    pairs in the same order.  ``submitted`` marks pairs taken from the file.
    """
    cands = graph.where(F.col("u") != F.col("v"))
    submitted = (
        pairs.select("run_id", "u", "v")
        .distinct()
        .join(bad_runs, "run_id")
        .join(cands, ["graph_id", "u", "v"], "left_semi")
    )
    scored = _greedy_scores(submitted, graph_degrees, seed, carry=("run_id",))
    kept = M.greedy_from_scores(scored, ("run_id",)).pairs.select("run_id", "u", "v")
    extra = _completing_pairs(kept, bad_runs, graph, graph_degrees, seed)
    return kept.withColumn("submitted", F.lit(True)).unionByName(
        extra.withColumn("submitted", F.lit(False))
    )
