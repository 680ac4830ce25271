"""Maximal matching by synchronous rounds over a shrinking candidate set.

Both algorithms share one loop.  Every candidate pair carries an order key.  In
each round every vertex picks its best remaining incident candidate; a pair
picked by both of its endpoints is accepted; then every candidate touching an
accepted vertex is removed.  The loop stops when no candidate is left.

* Greedy uses one fixed total order: ascending
  ``(least(deg u, deg v), md5('seed:u:v'), u, v)`` with degrees from the raw
  rows.  Accepting, each round, every pair that comes first at both endpoints
  yields exactly the matching of a sequential sweep in that order (Blelloch,
  Fineman and Shun, SPAA 2012), so the sweep never has to run on one machine.
  The order is materialized once by a distributed sort into a BIGINT rank, so
  every round is a hash aggregate over BIGINTs.
* Luby draws a fresh score per round, ``md5('seed:r:u:v')``, and each vertex
  picks its largest ``(score, u, v)``; rounds are capped (50 by default) and a
  warning is issued if candidates remain.

Per round the plan is: explode candidates into half-edges, partially aggregate
the best key per vertex (hub vertices collapse map-side), count pairs picked
twice, then drop candidates touching matched vertices with two anti-joins
(broadcast at run time when the matched set is small).  Accepted pairs are written
out every round and the remaining candidates at least every third one, in place of
those before them, so lineage stays short and the disk holds one set of candidates.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmatch.functions.keys import DEFAULT_SEED, round_hash, score_key, tie_hash
from graphmatch.operators.graph import (
    GRAPH_KEYS,
    candidate_pairs,
    degrees_from_pair_counts,
    pair_counts,
    with_endpoint_degrees,
)
from graphmatch.session import drop_tables, persist, persist_table

log = logging.getLogger(__name__)

LUBY_MAX_ROUNDS = 50
ALGORITHMS = ("greedy", "luby")


@dataclass
class MatchingRun:
    """Result of a matching loop.

    ``pairs``: ``(keys, u, v, round_no)``, one row per accepted pair.
    ``progress``: ``(keys, round_no, matched, remaining)``, one row per round in
    which a graph accepted pairs.
    ``rounds``: rounds executed; ``capped``: candidates were left at the cap.
    ``keyed``: ``pairs`` plus the order ``key`` each pair won with.
    """

    pairs: DataFrame
    progress: DataFrame
    rounds: int
    capped: bool
    keys: tuple[str, ...] = field(default=GRAPH_KEYS)
    keyed: DataFrame | None = None


def match_round(live: DataFrame, keys: Sequence[str], key: Column, prefer: str, round_no: int) -> DataFrame:
    """Pairs accepted in one round: ``(keys, u, v, round_no)``.

    ``key`` must be unique per candidate within a graph; the best key per
    vertex identifies the proposed pair, and a key proposed by two vertices is
    a mutual choice whose endpoints are the smallest and largest proposer.
    """
    k = list(keys)
    pick = F.min if prefer == "min" else F.max
    keyed = live.select(*k, "u", "v", key.alias("key"))
    half = keyed.select(*k, "key", F.explode(F.array("u", "v")).alias("id"))
    best = half.groupBy(*k, "id").agg(pick("key").alias("key"))
    return (
        best.groupBy(*k, "key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("u"), F.max("id").alias("v"))
        .where(F.col("n") == 2)
        .select(*k, "u", "v", F.lit(round_no).cast("int").alias("round_no"), "key")
    )


def broadcast_row_limit(spark) -> int:
    """Rows of ``(keys, id)`` that fit the session's broadcast threshold.

    The matched set of a round is broadcast only when its counted size is
    below this bound; larger sets take the shuffled join.
    """
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30, "b": 1}
    factor = 1
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            factor, text = units[suffix], text[: -len(suffix)]
            break
    limit = int(float(text) * factor)
    return max(limit, 0) // 32


def drop_touching(live: DataFrame, accepted: DataFrame, keys: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Candidates with neither endpoint in an accepted pair.

    With ``broadcast`` the matched vertices are shipped to every task and both
    anti-joins run inside the scan of ``live``.  Otherwise both sides shuffle, and
    Spark splits the partition of a hub when it grows too large for one task.
    """
    k = list(keys)
    ends = accepted.select(*k, F.explode(F.array("u", "v")).alias("id"))
    if broadcast:
        ends = F.broadcast(ends)
    return live.join(ends.withColumnRenamed("id", "u"), [*k, "u"], "left_anti").join(
        ends.withColumnRenamed("id", "v"), [*k, "v"], "left_anti"
    )


def run_rounds(
    candidates: DataFrame,
    keys: Sequence[str],
    key_for_round: Callable[[int], Column],
    prefer: str,
    max_rounds: int | None = None,
    start_round: int = 0,
    on_round: Callable[[int, DataFrame, DataFrame], None] | None = None,
    checkpoint_every: int = 3,
) -> MatchingRun:
    """Run matching rounds until no candidate is left (or ``max_rounds``).

    ``candidates`` holds ``(keys, u, v, ...)`` and should already be
    written out; ``key_for_round(r)`` gives the order key of round index
    ``r`` (0-based); ``prefer`` is ``"min"`` or ``"max"``.

    Each round's accepted pairs are written out (they are small: a matching)
    and counted.  Removing their vertices from the live candidates is a
    broadcast anti-join when the count fits the broadcast threshold, stacked
    on the last written live set, which is written anew every
    ``checkpoint_every`` rounds or right after a shuffled removal.  A round
    that accepts nothing means no candidate was left, since the best
    remaining candidate of a graph always wins.

    ``on_round(r, accepted, live)`` is called after each round; when given,
    the live set is written every round and kept, so the callback sees it
    materialized (e.g. to persist it for a later resume).
    """
    k = list(keys)
    spark = candidates.sparkSession
    limit = broadcast_row_limit(spark)
    every = 1 if on_round is not None else max(1, checkpoint_every)
    live = candidates
    accepted_parts: list[DataFrame] = []
    written: DataFrame | None = None
    r = start_round
    stacked = 0
    capped = False
    while True:
        if max_rounds is not None and r >= max_rounds:
            capped = not live.isEmpty()
            break
        accepted = persist_table(match_round(live, k, key_for_round(r), prefer, r + 1))
        n_accepted = accepted.count()
        if n_accepted == 0:
            break
        small = 2 * n_accepted <= limit
        live = drop_touching(live, accepted, k, broadcast=small)
        stacked = stacked + 1 if small else every
        if stacked >= every:
            live = persist_table(live)
            if written is not None and on_round is None:
                drop_tables(written)
            written = live
            stacked = 0
        accepted_parts.append(accepted)
        if on_round is not None:
            on_round(r, accepted, live)
        r += 1
    if written is not None and on_round is None:
        drop_tables(written)
    if capped:
        message = f"candidates remain after {max_rounds} rounds; the matching may not be maximal"
        log.warning(message)
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    if not accepted_parts:
        empty = spark.createDataFrame([], _pairs_schema(candidates, k))
        return MatchingRun(empty, _progress(candidates, empty, k), 0, capped, tuple(k))
    keyed = _union(accepted_parts)
    pairs = keyed.select(*k, "u", "v", "round_no")
    return MatchingRun(pairs, _progress(candidates, pairs, k), r - start_round, capped, tuple(k), keyed)


def _pairs_schema(candidates: DataFrame, k: list[str]) -> str:
    types = dict(candidates.dtypes)
    cols = [f"`{c}` {types[c]}" for c in k]
    return ", ".join(cols + ["u bigint", "v bigint", "round_no int"])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _progress(candidates: DataFrame, pairs: DataFrame, k: list[str]) -> DataFrame:
    """Pairs accepted in each round, and candidates left after it.

    A candidate is removed in the round that matches the first of its ends.
    """
    matched = pairs.groupBy(*k, "round_no").agg(F.count(F.lit(1)).alias("matched"))
    ends = pairs.select(*k, F.explode(F.array("u", "v")).alias("id"), "round_no")
    gone = candidates.select(*k, "u", "v")
    for end in ("u", "v"):
        gone = gone.join(ends.toDF(*k, end, f"round_{end}"), [*k, end], "left")
    removed = gone.groupBy(*k, F.least("round_u", "round_v").alias("round_no")).agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy(*k).orderBy(F.desc_nulls_first("round_no")).rowsBetween(Window.unboundedPreceding, -1)
    remaining = removed.select(*k, "round_no", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("remaining"))
    return matched.join(remaining, [*k, "round_no"], "left").select(
        *k, "round_no", "matched", F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining")
    )


# ---------------------------------------------------------------- greedy


def greedy_scores(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = GRAPH_KEYS,
    bucketed: bool = False,
) -> DataFrame:
    """Candidates with greedy sort keys ``(keys, u, v, priority, tie)``.

    ``bucketed`` replaces the priority by ``floor(log2(priority))``, which ties
    far more pairs and so needs far fewer rounds, at a small cost in size.
    """
    k = list(keys)
    counts = persist_table(pair_counts(edges, keys))
    pairs = counts.where(F.col("u") != F.col("v")).select(*k, "u", "v")
    scored = with_endpoint_degrees(pairs, degrees_from_pair_counts(counts, keys), keys)
    priority = F.least("deg_u", "deg_v")
    if bucketed:
        priority = F.floor(F.log2(priority)).cast("bigint")
    return scored.select(*k, "u", "v", priority.alias("priority"), tie_hash(seed).alias("tie"))


def greedy_rank(scored: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, u, v, rank)`` with ``rank`` increasing in ``(priority, tie, u, v)``.

    A distributed sort range-partitions the candidates; an id taken right after
    the sort grows with the sort order across partitions, giving a unique,
    order-preserving BIGINT without numbering rows in a single task.
    """
    k = list(keys)
    ordered = scored.orderBy(*k, "priority", "tie", "u", "v")
    return ordered.select(
        *k,
        "u",
        "v",
        F.monotonically_increasing_id().alias("rank"),
        F.spark_partition_id().alias("part"),
    )


def match_in_order(
    candidates: DataFrame, order: Sequence[str], keys: Sequence[str] = GRAPH_KEYS
) -> tuple[MatchingRun, DataFrame]:
    """Greedy matching of candidate rows ``(keys, u, v, *order)`` taken in ``order``.

    Equal to a sequential sweep that accepts a row when both endpoints are
    still free.  Returns the run and the ranked candidates; the run's
    ``keyed`` pairs carry the winning row's ``rank`` in ``key``.
    """
    ranked = persist(ranked_candidates(candidates, order, keys))
    return run_rounds(ranked.select(*keys, "u", "v", "rank"), keys, lambda r: F.col("rank"), "min"), ranked


def ranked_candidates(candidates: DataFrame, order: Sequence[str], keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Candidates with an order-preserving unique BIGINT ``rank`` (see :func:`greedy_rank`)."""
    k = list(keys)
    return candidates.orderBy(*k, *order).withColumn("rank", F.monotonically_increasing_id())


def greedy_from_scores(
    scored: DataFrame,
    keys: Sequence[str] = GRAPH_KEYS,
    on_round: Callable[[int, DataFrame, DataFrame], None] | None = None,
) -> MatchingRun:
    """Greedy matching of scored candidates ``(keys, u, v, priority, tie)``.

    The scores are materialized before the sort: the range partitioner samples
    its input in a separate pass, which would otherwise recompute degrees and
    joins twice.
    """
    scored = persist_table(scored)
    ranked = persist_table(greedy_rank(scored, keys).select(*keys, "u", "v", "rank"))
    drop_tables(scored)
    return run_rounds(ranked, keys, lambda r: F.col("rank"), "min", on_round=on_round)


def greedy_matching(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = GRAPH_KEYS,
    bucketed: bool = False,
) -> MatchingRun:
    """Degree-prioritized greedy maximal matching of every graph in ``edges``.

    Equal to scanning the candidates in ascending
    ``(least(deg u, deg v), md5('seed:u:v'), u, v)`` and accepting a pair when
    both endpoints are free.  ``round_no`` is the parallel round that accepted
    the pair.  Loops count toward degrees but are never matched.
    """
    return greedy_from_scores(greedy_scores(edges, seed, keys, bucketed), keys)


# ------------------------------------------------------------------ luby


def luby_key(seed, round_idx: int) -> Column:
    """Numeric order key of a randomized round (largest wins)."""
    return score_key(round_hash(seed, round_idx))


def luby_from_pairs(
    pairs: DataFrame,
    seed: int | str = DEFAULT_SEED,
    max_rounds: int = LUBY_MAX_ROUNDS,
    keys: Sequence[str] = GRAPH_KEYS,
    start_round: int = 0,
    on_round: Callable[[int, DataFrame, DataFrame], None] | None = None,
) -> MatchingRun:
    """Luby-style matching of distinct candidates ``(keys, u, v)``.

    ``seed`` is an integer, or the name of a key column holding each graph's
    seed (to run several seeds as separate graphs of one job).
    """
    seed_value = F.col(seed) if isinstance(seed, str) else seed
    live = persist_table(pairs.select(*keys, "u", "v"))
    return run_rounds(
        live,
        keys,
        lambda r: luby_key(seed_value, r),
        "max",
        max_rounds=max_rounds,
        start_round=start_round,
        on_round=on_round,
    )


def luby_matching(
    edges: DataFrame,
    seed: int | str = DEFAULT_SEED,
    max_rounds: int = LUBY_MAX_ROUNDS,
    keys: Sequence[str] = GRAPH_KEYS,
) -> MatchingRun:
    """Randomized Luby-style maximal matching of every graph in ``edges``.

    Repeated rows and orientation do not matter (one score per distinct
    pair), loops are never candidates, and ``round_no`` is ``r + 1``.
    """
    return luby_from_pairs(candidate_pairs(edges, keys), seed, max_rounds, keys)


# --------------------------------------------------------------- summary


def normalize_algorithm(name: str) -> str:
    """Trim and lower-case an algorithm name; unknown names are an error."""
    algorithm = (name or "").strip().lower()
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown matching algorithm {name!r}; expected one of {ALGORITHMS}")
    return algorithm


def compute_matching(
    edges: DataFrame, algorithm: str, seed: int = DEFAULT_SEED, keys: Sequence[str] = GRAPH_KEYS
) -> MatchingRun:
    if normalize_algorithm(algorithm) == "greedy":
        return greedy_matching(edges, seed, keys)
    return luby_matching(edges, seed, LUBY_MAX_ROUNDS, keys)


def matching_summary(
    edges: DataFrame, algorithm: str, seed: int = DEFAULT_SEED, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """``(keys, algorithm, size, rounds)`` per graph of ``edges``."""
    name = normalize_algorithm(algorithm)
    k = list(keys)
    run = compute_matching(edges, name, seed, keys)
    return summarize(run.pairs, edges.select(*k).distinct(), k, name)


def summarize(pairs: DataFrame, graphs: DataFrame, keys: Sequence[str], algorithm: str) -> DataFrame:
    k = list(keys)
    stats = pairs.groupBy(*k).agg(
        F.count(F.lit(1)).alias("size"), F.max("round_no").alias("rounds")
    )
    return graphs.join(stats, k, "left").select(
        *k,
        F.lit(algorithm).alias("algorithm"),
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds"),
    )


# ------------------------------------------------------------ comparisons


def partners(pairs: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(keys, id, partner, round_no)`` for every matched vertex."""
    k = list(keys)
    ends = F.explode(
        F.array(
            F.struct(F.col("u").alias("id"), F.col("v").alias("partner")),
            F.struct(F.col("v").alias("id"), F.col("u").alias("partner")),
        )
    )
    return pairs.select(*k, ends.alias("e"), "round_no").select(*k, "e.id", "e.partner", "round_no")


def compare_pair_sets(
    first: DataFrame, second: DataFrame, graphs: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Pair-level overlap of two matchings per graph.

    ``(keys, first_size, second_size, common, first_only, second_only,
    covered_both)``; ``graphs`` lists the graphs to report (zeros when a graph
    has no pairs).
    """
    k = list(keys)
    a = first.select(*k, "u", "v", F.lit(1).alias("in_a"))
    b = second.select(*k, "u", "v", F.lit(1).alias("in_b"))
    both = a.join(b, [*k, "u", "v"], "full")
    pair_stats = both.groupBy(*k).agg(
        F.count("in_a").alias("first_size"),
        F.count("in_b").alias("second_size"),
        F.count(F.when(F.col("in_a").isNotNull() & F.col("in_b").isNotNull(), 1)).alias("common"),
        F.count(F.when(F.col("in_b").isNull(), 1)).alias("first_only"),
        F.count(F.when(F.col("in_a").isNull(), 1)).alias("second_only"),
    )
    va = first.select(*k, F.explode(F.array("u", "v")).alias("id"))
    vb = second.select(*k, F.explode(F.array("u", "v")).alias("id"))
    covered = va.join(vb, [*k, "id"]).groupBy(*k).agg(F.count(F.lit(1)).alias("covered_both"))
    cols = ["first_size", "second_size", "common", "first_only", "second_only", "covered_both"]
    return (
        graphs.join(pair_stats, k, "left")
        .join(covered, k, "left")
        .select(*k, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    )
