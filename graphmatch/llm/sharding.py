"""Placing rows in shards through a lookup table that changes little when shards do.

The table has a prime number of slots (Eisenbud et al., "Maglev", NSDI 2016).
Every shard has its own order of preference over all slots, and shards take turns
to claim their next free one.  Shards thus own equally many slots, give or take
one, and when a shard is added or removed, few rows move between the others.
Rows find their slot by a hash and their shard by a broadcast of the table, whose
size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmatch.llm.batches import free_name

#: A prime, at least a hundred times the number of shards for an even spread.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Number of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and at least one")
    step = [crc32(f"step:{name}".encode()) % (slots - 1) + 1 for name in shards]
    at = [crc32(f"start:{name}".encode()) % slots for name in shards]
    owner = [-1] * slots
    for claim in range(slots):
        shard = claim % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def _hash(docs: DataFrame, key: str) -> Column:
    whole = [name for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    return F.when(F.col(key).isNull(), F.xxhash64(*whole)).otherwise(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``slot`` and ``shard`` of every row.

    All columns are kept; existing ones of these names are replaced.  Rows with
    equal keys share a shard; rows without a key are spread by their whole content.
    """
    docs = docs.drop(*({"slot", "shard"} - {key}))
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    own = free_name(docs, "slot")
    table = docs.sparkSession.range(slots).select(
        F.col("id").alias(own), F.element_at(names, F.element_at(owners, F.col("id").cast("int") + 1).cast("int") + 1).alias("shard")
    )
    return docs.withColumn(own, F.pmod(_hash(docs, key), F.lit(slots)).cast("bigint")).join(F.broadcast(table), own, "left")


def write_shards(docs: DataFrame, path: str, shards: Sequence[str], key: str = "doc_id", files_per_shard: int = 1) -> None:
    """Write ``docs`` as Parquet, one folder ``shard=<name>`` per shard, each of ``files_per_shard`` files at most."""
    placed = assign_shards(docs, shards, key)
    part = F.pmod(F.xxhash64("slot"), F.lit(files_per_shard))
    placed.repartition(len(shards) * files_per_shard, "shard", part).drop("slot").write.partitionBy("shard").parquet(path)
