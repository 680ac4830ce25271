"""Giving each row values of the next one in id order, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmatch.llm.batches import free_name

#: Rows that are ordered together, as far as ``MOST_RANGES`` allows; beyond that, ranges grow.
ROWS, MOST_RANGES = 4096, 1 << 14
_LAST_ID = 2**63 - 1


def _range_starts(ids: DataFrame, key: str) -> list[int]:
    """Ids that occur in ``ids`` and cut it into ranges of about ``ROWS`` rows; the first is the smallest id."""
    n = min(ids.count() // ROWS + 1, MOST_RANGES)
    cuts = F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], max(10 * n, 10_000))
    lowest, found = ids.agg(F.min(key), cuts).first()
    return sorted({lowest, *(found if n > 1 else [])}) if lowest is not None else []


def _ranges_begun(starts: Column, n: int, key: Column) -> Column:
    """How many of the ascending ``starts`` are at most ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(n.bit_length()))]
    reached = lambda at, step: F.get(starts, at + step - 1) <= key
    return F.reduce(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(reached(at, step), at + step).otherwise(at))


def with_next(rows: DataFrame, key: str, tie: Column, values: list[str], prefix: str = "next_") -> DataFrame:
    """``rows`` with the ``values`` of the row that follows by ``key``; the first row follows the last.

    Rows are cut into ranges of ids that are ordered apart from each other; the row that
    begins a range is also sent to the range before it.  Rows with equal keys follow
    one another in the order of ``tie``, and rows without a key come last.
    """
    at, turn, order, tied = (free_name(rows, name) for name in ("range", "turn", "order", "tie"))
    keyed = rows.withColumns({order: F.coalesce(F.col(key).cast("bigint"), F.lit(_LAST_ID)), tied: tie})
    starts = _range_starts(keyed.select(order), order)
    if not starts:
        return rows.withColumns({prefix + v: F.col(v) for v in values})
    known = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    placed = keyed.withColumn(at, _ranges_begun(known, len(starts), F.col(order)))
    before = F.when(F.col(at) == 1, len(starts)).otherwise(F.col(at) - 1)
    sent = F.when(F.col(order) == F.get(known, F.col(at) - 1), F.array(F.col(at), before)).otherwise(F.array(F.col(at)))
    ordered = Window.partitionBy(at).orderBy(turn, order, tied)
    spread = placed.select(*rows.columns, order, tied, F.posexplode(sent).alias(turn, at))
    following = spread.withColumns({prefix + v: F.lead(v).over(ordered) for v in values})
    return following.where(F.col(turn) == 0).drop(at, turn, order, tied)
