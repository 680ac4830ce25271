"""SimHash near-duplicate groups by tiled exact comparison of fingerprints.

A document's fingerprint has one bit per bit of the hashes of its word
shingles, set when more than half of them have it.  Documents whose
fingerprints differ in at most ``max_distance`` bits are near-duplicates.

Equal fingerprints collapse to one row first.  The distinct ones are laid out
in tiles by the bit counts of their upper and lower halves.  Two fingerprints
cannot differ in fewer bits than their bit counts do, so only tiles whose
counts differ by no more than the radius meet; each such pair of tiles is
compared completely with numpy exclusive-or and bit counts.  No pair within the
radius is missed, whatever the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.llm.batches import free_name, map_rows
from graphmatch.llm.links import group_labels, spanning_links
from graphmatch.session import persist

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints in a tile; a task holds one pair of tiles at a time.
TILE_ROWS = 2048
HASH_SEED = 42

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``.

    Bits are summed eight at a time, one per byte lane, in runs of 255 so that
    no lane overflows.
    """
    n = len(hashes)
    if not n:
        return 0
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    lanes = ((padded >> _SHIFTS) & _LANES).reshape(8, -1, 255).sum(axis=2, dtype=np.uint64)
    counts = lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (2 * counts > n).T.reshape(64)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as an unsigned number; zero without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)] if words else []
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(s, HASH_SEED) for s in shingles], np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs (doc_id, text)``; ``fp`` is the signed BIGINT."""

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            fps = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            return pa.record_batch({"doc_id": batch["doc_id"], "fp": fps.view(np.int64)})

        return apply

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), make, "doc_id bigint, fp bigint")


def _tiles(distinct: DataFrame, tile_rows: int) -> tuple[DataFrame, DataFrame]:
    """Tiles ``(high, low, part, fps)`` and the number of parts of each cell.

    A cell holds the fingerprints with the same two bit counts; there are at
    most 33 x 33 cells, so the table of their sizes may be broadcast.
    """
    cells = distinct.select(
        "fp",
        F.bit_count(F.shiftrightunsigned("fp", 32)).alias("high"),
        F.bit_count(F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )
    sizes = persist(cells.groupBy("high", "low").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("parts")))
    tiles = (
        cells.join(F.broadcast(sizes), ["high", "low"])
        .groupBy("high", "low", F.pmod(F.xxhash64("fp"), "parts").cast("int").alias("part"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    return persist(tiles), sizes


def _compare(max_distance: int):
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            for a, b in zip(batch["fps"], batch["others"]):
                a, b = a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64)
                match = np.empty((len(a), len(b)), bool)
                for i in range(0, len(a), 64):  # a strip of the tile stays in the processor's cache
                    np.less_equal(np.bitwise_count(a[i : i + 64, None] ^ b), max_distance, out=match[i : i + 64])
                if match.any():
                    found.append(spanning_links(a, b, match))
            x = np.concatenate([f[0] for f in found] or [np.zeros(0, np.uint64)]).view(np.int64)
            y = np.concatenate([f[1] for f in found] or [np.zeros(0, np.uint64)]).view(np.int64)
            return pa.record_batch({"x": x[x != y], "y": y[x != y]})

        return apply

    return make


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(x, y)`` that connect all of ``distinct (fp)`` within ``max_distance`` bits."""
    tiles, sizes = _tiles(distinct, tile_rows)
    steps = [
        (dh, dl)
        for dh in range(max_distance + 1)
        for dl in range(-max_distance, max_distance + 1)
        if dh + abs(dl) <= max_distance and (dh, dl) >= (0, 0)
    ]
    step = F.explode(F.array(*(F.struct(F.lit(h).alias("h"), F.lit(l).alias("l")) for h, l in steps))).alias("step")
    first = (
        tiles.select("high", "low", "part", "fps", step)
        .select(
            (F.col("high") + F.col("step.h")).alias("high"),
            (F.col("low") + F.col("step.l")).alias("low"),
            ((F.col("step.h") == 0) & (F.col("step.l") == 0)).alias("same"),
            F.col("part").alias("first_part"),
            "fps",
        )
        .join(F.broadcast(sizes), ["high", "low"])
        .withColumn("part", F.explode(F.sequence(F.when(F.col("same"), F.col("first_part")).otherwise(0), F.col("parts") - 1)))
    )
    met = first.join(tiles.withColumnRenamed("fps", "others"), ["high", "low", "part"])
    return map_rows(met.select("fps", "others"), _compare(max_distance), "x bigint, y bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between near-duplicates.  Null and empty texts have fingerprint zero and
    are linked like any other; rows without ``doc_id`` take part, and get a
    null component only when no row of their group has an id.  Rows that repeat
    a ``doc_id`` each get their own row.  An empty table gives an empty result.
    """
    marked = persist(fingerprints(docs, shingle_words))
    classes = persist(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    labels = persist(group_labels(persist(fingerprint_links(classes.select("fp"), max_distance))).withColumnRenamed("id", "fp"))
    smallest = labels.join(classes, "fp").groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = labels.join(smallest, "component").select("fp", "component_id")
    copied = classes.where("copies > 1").join(labels, "fp", "left_anti").select("fp", F.col("first_id").alias("component_id"))
    # Written out, the lookup table is shuffled anew for the join, which lets Spark split a frequent fingerprint.
    lookup = persist(linked.unionByName(copied)).select("fp", "component_id", F.lit(True).alias("grouped"))
    return marked.join(lookup, "fp", "left").select(
        "doc_id", "fp", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all columns.

    The row with the smallest ``doc_id`` stays; rows without one come last.  Rows
    that repeat an id, and rows without one, are compared like any other.
    """
    row = free_name(docs, "row")
    rows = persist(docs.withColumn(row, F.monotonically_increasing_id()))  # written out, so that the numbers stay
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_distance)
    ids = rows.select(F.col(row).alias("at"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    placed = persist(groups.select(F.col("doc_id").alias("at"), "component_id").join(ids, "at"))
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "version", "at")).getField("at").alias("at"))
    dropped = persist(placed.select("at").join(first, "at", "left_anti").withColumnRenamed("at", row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
