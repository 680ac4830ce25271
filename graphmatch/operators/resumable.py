"""Matchings that can be stopped after any round and resumed exactly.

State lives in a folder (on shared storage) given by the caller:

* ``ranked``             -- greedy only: candidates with their fixed order rank,
                            written once (it holds the degree priorities);
* ``live/round=<r>``     -- candidates left after round ``r``;
* ``accepted/round=<r>`` -- pairs accepted in round ``r``;
* ``done/round=<r>``     -- written last: round ``r`` is complete.

A restart reads the highest completed round and continues from its live
candidates.  A round interrupted half-way is simply run again: every folder
is written with ``overwrite``, so nothing is lost or applied twice, and the
final matching equals an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from graphmatch.functions.keys import DEFAULT_SEED
from graphmatch.operators import matching as M
from graphmatch.operators.graph import GRAPH_KEYS, candidate_pairs
from graphmatch.streaming.sources import finished_batches, write_batch


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_completed_round(spark: SparkSession, state: str) -> int | None:
    done = _read(spark, f"{state}/done")
    if done is None:
        return None
    return done.agg(F.max("round")).first()[0]


def _rounds(
    spark: SparkSession,
    state: str,
    start: DataFrame,
    keys: Sequence[str],
    key_for_round,
    prefer: str,
    max_rounds: int | None,
    stop_after: int | None,
) -> tuple[bool, int]:
    """Run rounds from the last completed one; returns ``(finished, last_round)``."""
    k = list(keys)
    last = last_completed_round(spark, state)
    if last is None:
        live, r = start, 0
    else:
        live, r = spark.read.parquet(f"{state}/live/round={last}"), last + 1
    limit = M.broadcast_row_limit(spark)
    ran = 0
    while max_rounds is None or r < max_rounds:
        if stop_after is not None and ran >= stop_after:
            return False, r - 1
        M.match_round(live, k, key_for_round(r), prefer, r + 1).write.mode("overwrite").parquet(
            f"{state}/accepted/round={r}"
        )
        accepted = spark.read.parquet(f"{state}/accepted/round={r}")
        n = accepted.count()
        if n:
            live = M.drop_touching(live, accepted, k, broadcast=2 * n <= limit)
        live.write.mode("overwrite").parquet(f"{state}/live/round={r}")
        live = spark.read.parquet(f"{state}/live/round={r}")
        spark.createDataFrame([(n,)], "accepted bigint").write.mode("overwrite").parquet(
            f"{state}/done/round={r}"
        )
        ran += 1
        if n == 0:
            return True, r
        r += 1
    return True, r - 1


def _result(spark: SparkSession, state: str, keys: Sequence[str], last: int) -> DataFrame:
    accepted = _read(spark, f"{state}/accepted")
    if accepted is None:
        return spark.createDataFrame([], ", ".join([f"{c} bigint" for c in keys] + ["u bigint", "v bigint", "round_no int"]))
    accepted.where(F.col("round") <= last).select(*keys, "u", "v", "round_no").write.mode("overwrite").parquet(f"{state}/matching")
    return spark.read.parquet(f"{state}/matching")


def resumable_luby(
    edges: DataFrame,
    state: str,
    seed: int = DEFAULT_SEED,
    max_rounds: int = M.LUBY_MAX_ROUNDS,
    keys: Sequence[str] = GRAPH_KEYS,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Luby matching persisted round by round in ``state``.

    Returns the matching ``(keys, u, v, round_no)`` when finished, or ``None``
    when ``stop_after`` rounds were run in this call and work remains.
    """
    spark = edges.sparkSession
    start = candidate_pairs(edges, keys)
    finished, last = _rounds(
        spark, state, start, keys, lambda r: M.luby_key(seed, r), "max", max_rounds, stop_after
    )
    return _result(spark, state, keys, last) if finished else None


def resumable_greedy(
    edges: DataFrame,
    state: str,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = GRAPH_KEYS,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Greedy matching persisted round by round in ``state`` (see :func:`resumable_luby`).

    The ranked candidates -- degrees folded into a fixed order -- are written
    once, so a resumed run continues with exactly the same order.
    """
    spark = edges.sparkSession
    if not finished_batches(spark, f"{state}/ranked"):  # a half-written order is written anew
        scored = M.greedy_scores(edges, seed, keys)
        write_batch(M.greedy_rank(scored, keys).select(*keys, "u", "v", "rank"), f"{state}/ranked", 0)
    ranked = spark.read.parquet(f"{state}/ranked/batch=0")
    finished, last = _rounds(
        spark, state, ranked, keys, lambda r: F.col("rank"), "min", None, stop_after
    )
    return _result(spark, state, keys, last) if finished else None
