"""Collapsing logged conversation snapshots and rendering what remains.

A chat service often logs a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  Every turn gets a rolling hash
of all turns up to it; a conversation whose last hash is an earlier hash of
another one is dropped by an anti-join, and of equal conversations one stays.

A turn without ``conv_id`` is a conversation of its own: nothing says which others it
belongs to, and no task has to gather them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmatch.session import persist


def _hashed_turns(conversations: DataFrame) -> DataFrame:
    content = [F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return conversations.select("conv_id", "turn", "role", "text", F.xxhash64(*content).alias("h"), F.xxhash64(F.lit(1), *content).alias("g"))


def _lone_turns(conversations: DataFrame) -> DataFrame:
    """Turns without ``conv_id``, with their hashes ``a`` and ``b`` as first turns."""
    first = F.lit(1)
    turns = _hashed_turns(conversations.where("conv_id is null"))
    return turns.withColumns({"a": F.xxhash64(first, "h", "g"), "b": F.xxhash64("g", "h", first)})


def _said(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>"))


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """``(conv_id, position, n_turns, a, b)``: the two hashes of all turns up to each position.

    Turns are ordered by ``turn``, then role and text by their hashes; a row
    that repeats another one exactly counts once.
    """
    turns = _hashed_turns(conversations.where("conv_id is not null")).select("conv_id", "turn", "h", "g").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "h", "g")
    numbered = turns.withColumn("position", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rolling = numbered.select(
        "conv_id",
        "position",
        F.bit_xor(F.xxhash64("position", "h", "g")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("g", "h", "position")).over(so_far).alias("b"),
    )
    lengths = turns.groupBy("conv_id").agg(F.count(F.lit(1)).cast("int").alias("n_turns"))
    alone = _lone_turns(conversations).select("conv_id", F.lit(1).alias("position"), "a", "b", F.lit(1).alias("n_turns"))
    return rolling.join(lengths, "conv_id").unionByName(alone)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, copies, a, b)`` of the conversations that begin no longer one.

    Of equal conversations the smallest ``conv_id`` stays; ``copies`` counts them.
    """
    hashes = persist(prefix_hashes(conversations))
    whole = hashes.where("position = n_turns").groupBy("position", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")
    )
    continued = hashes.where("position < n_turns").select("position", "a", "b").distinct()
    return whole.join(continued, ["position", "a", "b"], "left_anti").select(
        "conv_id", F.col("position").alias("n_turns"), "copies", "a", "b"
    )


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as training text: ``(conv_id, n_turns, copies, text)``.

    Each turn reads ``<|im_start|>role``, a line end, the text and ``<|im_end|>``.
    A missing role reads ``unknown`` and a missing text is empty.  Turns with equal numbers
    come in the order in which they were compared, and repeated rows count once.  Rows without
    ``conv_id`` are conversations of one turn each.  An empty table gives an empty result.
    """
    kept = persist(maximal_conversations(conversations))
    turns = _hashed_turns(conversations).join(kept, "conv_id")
    said = F.transform(
        F.array_sort(F.collect_set(F.struct("turn", "h", "g", "role", "text"))),
        lambda t: _said(t["role"], t["text"]),
    )
    whole = turns.groupBy("conv_id", "n_turns", "copies").agg(F.array_join(said, "\n").alias("text"))
    lone = _lone_turns(conversations).select("a", "b", _said(F.col("role"), F.col("text")).alias("text")).dropDuplicates(["a", "b"])
    alone = kept.where("conv_id is null").join(lone, ["a", "b"]).select("conv_id", "n_turns", "copies", "text")
    return whole.unionByName(alone)
