"""Basic graph operators: orientation, vertices, degrees, candidates, scores.

An edge list is a DataFrame with the graph key columns plus ``src`` and
``dst`` (BIGINT).  It may repeat rows, list a pair in both orientations and
contain loops; all of that is kept as loaded.  The matching algorithms
consider *candidates*: the distinct undirected non-loop pairs ``(u, v)`` with
``u < v``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.functions.keys import DEFAULT_SEED, round_hash, score_key, tie_hash
from graphmatch.session import persist, persist_table

GRAPH_KEYS: tuple[str, ...] = ("graph_id",)


def _k(keys: Sequence[str]) -> list[str]:
    return list(keys)


def canonical_edges(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Orient every row so that ``u <= v``; repeats and loops stay."""
    return edges.select(
        *_k(keys),
        F.least("src", "dst").alias("u"),
        F.greatest("src", "dst").alias("v"),
    )


def endpoints(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """One row per edge end ``(keys, id)``; a loop gives its vertex twice."""
    return edges.select(*_k(keys), F.explode(F.array("src", "dst")).alias("id"))


def vertices(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Distinct vertices ``(keys, id)`` taken from edge endpoints."""
    return endpoints(edges, keys).distinct()


def degrees(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, id, degree)``: edge ends per vertex; repeats count, a loop twice.

    The count is partially aggregated before the shuffle, so a hub vertex that
    ends a large share of all rows costs one row per map task.
    """
    return endpoints(edges, keys).groupBy(*_k(keys), "id").agg(F.count(F.lit(1)).alias("degree"))


def candidate_edges(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Distinct non-loop pairs ``(keys, u, v, copies)`` with ``u < v``.

    ``copies`` counts the rows giving the pair in either orientation.
    """
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(*_k(keys), F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .groupBy(*_k(keys), "u", "v")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def pair_counts(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Rows per oriented pair ``(keys, u, v, copies)``, loops included (``u = v``)."""
    return (
        edges.select(*_k(keys), F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .groupBy(*_k(keys), "u", "v")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def degrees_from_pair_counts(counts: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Raw degrees from :func:`pair_counts`: each pair adds its copies to both ends, a loop twice.

    Equal to :func:`degrees` but aggregates the distinct pairs instead of the
    raw rows, so a job needing both candidates and degrees scans the edges once.
    """
    return (
        counts.select(*_k(keys), F.explode(F.array("u", "v")).alias("id"), "copies")
        .groupBy(*_k(keys), "id")
        .agg(F.sum("copies").alias("degree"))
    )


def candidate_pairs(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Candidates without the copy count: ``(keys, u, v)``."""
    return candidate_edges(edges, keys).select(*_k(keys), "u", "v")


def with_endpoint_degrees(
    pairs: DataFrame, deg: DataFrame, keys: Sequence[str] = GRAPH_KEYS, carry: Sequence[str] = ()
) -> DataFrame:
    """Attach ``deg_u`` and ``deg_v`` to ``(keys, *carry, u, v)``.

    A hub shares its join key with every pair it is in.  The degrees are written out
    first, so that both sides are shuffled for the join and Spark can split such a key.
    """
    k = _k(keys)
    deg = persist_table(deg.select(*k, "id", "degree"))
    out = pairs.select(*k, *carry, "u", "v")
    for end in ("u", "v"):
        out = out.join(deg.withColumnsRenamed({"id": end, "degree": f"deg_{end}"}), [*k, end])
    return out


def degree_priority(
    edges: DataFrame, seed: int = DEFAULT_SEED, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Greedy scores ``(keys, u, v, priority, tie)`` of every candidate.

    ``priority`` is the smaller raw degree of the two endpoints (degrees come
    from all rows, loops and repeats included); ``tie`` is the seeded md5
    tie-break.  Greedy takes candidates in ascending ``(priority, tie, u, v)``.
    """
    k = _k(keys)
    counts = persist_table(pair_counts(edges, keys))
    pairs = counts.where(F.col("u") != F.col("v")).select(*k, "u", "v")
    scored = with_endpoint_degrees(pairs, degrees_from_pair_counts(counts, keys), keys)
    return scored.select(
        *k,
        "u",
        "v",
        F.least("deg_u", "deg_v").alias("priority"),
        tie_hash(seed).alias("tie"),
    )


def random_priority(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    round_idx: int = 0,
    keys: Sequence[str] = GRAPH_KEYS,
) -> DataFrame:
    """Randomized-round scores ``(keys, u, v, priority)`` of every candidate."""
    return candidate_pairs(edges, keys).select(
        *_k(keys), "u", "v", round_hash(seed, round_idx).alias("priority")
    )


def half_edges(pairs: DataFrame, keys: Sequence[str], *extra: str) -> DataFrame:
    """Each pair seen from both ends: ``(keys, id, other, *extra)``."""
    k = _k(keys)
    ends = F.explode(
        F.array(
            F.struct(F.col("u").alias("id"), F.col("v").alias("other")),
            F.struct(F.col("v").alias("id"), F.col("u").alias("other")),
        )
    ).alias("end")
    return pairs.select(*k, ends, *extra).select(*k, "end.id", "end.other", *extra)


def best_incident_edge(
    edges: DataFrame, seed: int = DEFAULT_SEED, round_idx: int = 0, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Each vertex's proposal in one randomized round: ``(keys, id, neighbor, priority)``.

    The proposal is the incident candidate with the largest score.  Scores are compared by the
    numeric key of :func:`graphmatch.functions.keys.score_key`, as in the matching loop: a task then keeps
    one short row per vertex, where texts would make it sort all the pairs it reads.  Repeated
    rows score alike, so they need not be removed first.
    """
    k = _k(keys)
    pairs = canonical_edges(edges, keys).where(F.col("u") != F.col("v"))
    pairs = pairs.select(*k, "u", "v", score_key(round_hash(seed, round_idx)).alias("key"))
    best = half_edges(pairs, keys, "key").groupBy(*k, "id").agg(F.max_by("other", "key").alias("neighbor"))
    score = round_hash(seed, round_idx, F.least("id", "neighbor"), F.greatest("id", "neighbor"))
    return best.select(*k, "id", "neighbor", score.alias("priority"))


def mutual_pairs(proposals: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Pairs chosen by both endpoints, from ``(keys, id, neighbor)`` proposals."""
    k = _k(keys)
    return (
        proposals.select(*k, F.least("id", "neighbor").alias("u"), F.greatest("id", "neighbor").alias("v"))
        .groupBy(*k, "u", "v")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 2)
        .select(*k, "u", "v")
    )


def matched_vertices(pairs: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Distinct vertices ``(keys, id)`` covered by a set of pairs."""
    return pairs.select(*_k(keys), F.explode(F.array("u", "v")).alias("id")).distinct()


def residual_edges(
    edges: DataFrame, removed: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Rows of ``edges`` with neither endpoint among ``removed`` ``(keys, id)``.

    Two anti-joins, one per endpoint.  The removed set is broadcast when it is
    small at run time; otherwise Spark splits the partitions of hub vertices.
    """
    k = _k(keys)
    removed = persist(removed.select(*k, "id"))  # see join_hot
    kept = edges.join(removed.withColumnRenamed("id", "src"), [*k, "src"], "left_anti").join(
        removed.withColumnRenamed("id", "dst"), [*k, "dst"], "left_anti"
    )
    return kept.select(*edges.columns)


def merge_matchings(*parts: DataFrame) -> DataFrame:
    """Distinct union of several pair sets with the same columns."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def degree_histogram(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, degree, n_vertices)``: how many vertices have each degree."""
    return (
        degrees(edges, keys)
        .groupBy(*_k(keys), "degree")
        .agg(F.count(F.lit(1)).alias("n_vertices"))
    )


def top_hub_vertices(
    edges: DataFrame, n: int = 10, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """The ``n`` highest-degree vertices per graph: ``(keys, rank_no, id, degree, share)``.

    Ranked by degree descending, then id ascending.  ``share`` is the degree
    over all edge ends of the graph.  The row-number filter lets Spark keep
    only the first ``n`` rows of each graph in every map task before the
    shuffle, so a huge graph never sorts all its vertices in one task.
    """
    from pyspark.sql import Window

    k = _k(keys)
    deg = degrees(edges, keys)
    w = Window.partitionBy(*k).orderBy(F.col("degree").desc(), F.col("id").asc())
    top = deg.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= n)
    ends = edges.groupBy(*k).agg((2 * F.count(F.lit(1))).alias("ends"))
    return top.join(ends, k).select(
        *k,
        F.col("rank_no").cast("int").alias("rank_no"),
        "id",
        "degree",
        (F.col("degree") / F.col("ends")).alias("share"),
    )


def edge_anomaly_report(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Per graph counts of loops, exact repeats and multiply-listed pairs.

    One aggregation by oriented pair collects, per pair, its rows and whether
    it occurs in each orientation; a second, tiny one sums per graph.
    """
    k = _k(keys)
    per_pair = (
        edges.select(
            *k,
            F.least("src", "dst").alias("u"),
            F.greatest("src", "dst").alias("v"),
            (F.col("src") <= F.col("dst")).alias("forward"),
        )
        .groupBy(*k, "u", "v")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.col("forward").cast("int")).alias("fwd"),
            F.max((~F.col("forward")).cast("int")).alias("bwd"),
        )
    )
    loop = F.col("u") == F.col("v")
    return per_pair.groupBy(*k).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(loop, F.col("n")).otherwise(0)).cast("bigint").alias("n_loops"),
        (F.sum("n") - F.sum(F.col("fwd") + F.col("bwd"))).cast("bigint").alias("n_exact_repeats"),
        F.count(F.when(~loop, F.lit(1))).cast("bigint").alias("n_pairs"),
        F.count(F.when(~loop & (F.col("n") >= 2), F.lit(1))).cast("bigint").alias("n_multi_pairs"),
        F.count(F.when(~loop & (F.col("fwd") + F.col("bwd") == 2), F.lit(1)))
        .cast("bigint")
        .alias("n_both_orientations"),
    )


def graph_profile(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """One row per graph: sizes, loops, degree statistics and density.

    Everything derives from one aggregation of the rows by oriented pair, so
    the edge table is scanned once.
    """
    k = _k(keys)
    counts = pair_counts(edges, keys)
    loop = F.col("u") == F.col("v")
    rows = counts.groupBy(*k).agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.when(loop, F.col("copies")).otherwise(0)).alias("n_loops"),
        F.count(F.when(~loop, F.lit(1))).alias("n_edges"),
    )
    deg = degrees_from_pair_counts(counts, keys).groupBy(*k).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.min("degree").alias("min_degree"),
        F.max("degree").alias("max_degree"),
    )
    n_v = F.col("n_vertices")
    return rows.join(deg, k).select(
        *k,
        n_v.cast("bigint").alias("n_vertices"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_edges").cast("bigint").alias("n_edges"),
        F.col("n_loops").cast("bigint").alias("n_loops"),
        F.col("min_degree").cast("bigint").alias("min_degree"),
        F.col("max_degree").cast("bigint").alias("max_degree"),
        (2.0 * F.col("n_rows") / n_v).alias("mean_degree"),
        F.when(n_v >= 2, F.col("n_edges") / (n_v.cast("double") * (n_v - 1) / 2.0)).alias("density"),
    )


def rank_edges(scored_ranked: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Dense 1-based positions per graph from a sorted, id-stamped candidate set.

    ``scored_ranked`` holds ``(keys, u, v, rank, part)`` where ``rank`` grows
    with the sort order and ``part`` is the sorted partition the row sits in
    (both taken right after the sort, and materialized).  Rows of one graph
    inside one partition are contiguous, so a row's position is the number of
    that graph's rows in earlier partitions plus its offset in its own one.
    Only the small per-partition counts are windowed.
    """
    from pyspark.sql import Window

    k = _k(keys)
    counts = scored_ranked.groupBy(*k, "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("first_rank")
    )
    before = Window.partitionBy(*k).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return scored_ranked.join(offsets, [*k, "part"]).select(
        *k,
        "u",
        "v",
        (F.col("offset") + F.col("rank") - F.col("first_rank") + 1).cast("bigint").alias("rank_no"),
    )
