"""Near-duplicate vectors by sorted passes over random hashes.

Each pass gives every vector a chain of random hashes, the signs of its products
with random directions, and sorts all vectors by it.  Similar vectors share a
long beginning and so come to lie near each other; every vector is compared
exactly with the next ``window`` ones.  Passes use independent directions, and
their number grows with the table, because the more vectors there are, the fewer
of them a window covers.  The pairs verified in any pass join into groups.

Two linked vectors are always in one group, so links are counted inside the groups
and there completely, however many vectors lie between two of them in every pass.
Large groups are compared in tiles spread over tasks.  Their vectors within half the
allowed angle of the group's mean are all linked, and are counted without comparing
them with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphmatch.llm.batches import map_rows
from graphmatch.llm.links import group_labels, link_forest, spanning_links
from graphmatch.session import persist

THRESHOLD = 0.9
#: Passes over a small table.
PASSES = 12
WINDOW = 1024
#: Expected share of pairs exactly at the threshold that no pass brings together, among evenly spread vectors.
MISSED = 1e-4
#: Vectors of one group on each side of a comparison.
TILE_ROWS = 4096
_STRIP = 256


def _usable(name: str):
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(name, lambda x: x != 0), F.lit(False))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``(a, b, node, first_id, copies, embedding)``: one row per different usable vector.

    ``a`` and ``b`` are two hashes of the vector, ``node`` a number of its own.
    """
    found = (
        vectors.where(_usable("embedding"))
        .groupBy(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    )
    return persist(found.withColumn("node", F.monotonically_increasing_id()))


def passes_for(rows: int, threshold: float = THRESHOLD, window: int = WINDOW) -> int:
    """Passes that bring all but ``MISSED`` of the pairs at the threshold together in a table of ``rows`` vectors."""
    signs = math.log2(max(rows / window, 2))  # that two vectors must share to lie in one window
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return max(PASSES, math.ceil(math.log(MISSED) / math.log1p(-together))) if together < 1 else PASSES


def hash_chains(nodes: DataFrame, passes: int, seed: int = 42) -> DataFrame:
    """``(node, chains)``: per pass the signs of 64 random products, as a number that sorts by the first sign first."""

    def make():
        directions: dict[int, np.ndarray] = {}

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            chains = np.zeros((batch.num_rows, passes), np.int64)
            for i, vector in enumerate(batch["embedding"]):
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if len(x) not in directions:
                    directions[len(x)] = np.random.default_rng([seed, len(x)]).standard_normal((passes * 64, len(x)))
                signs = np.packbits(directions[len(x)] @ x > 0)
                chains[i] = signs.view(">i8")
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * passes
            return pa.record_batch({"node": batch["node"], "chains": pa.ListArray.from_arrays(ends, chains.ravel())})

        return apply

    return map_rows(nodes.select("node", "embedding"), make, "node bigint, chains array<bigint>")


def sorted_places(chains: DataFrame) -> DataFrame:
    """``(node, turn, place)``: the place of every vector in the order of all passes.

    All passes are sorted as one table.  A row's place is the number of rows in
    earlier partitions plus its place in its own.
    """
    rows = chains.select("node", F.posexplode("chains").alias("turn", "chain"))
    ordered = persist(
        rows.orderBy("turn", "chain", "node").select(
            "node", "turn", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")
        )
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return ordered.join(F.broadcast(parts), "part").select("node", "turn", (F.col("offset") + F.col("at")).alias("place"))


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length one, filled up with zeros to one size, and their sizes."""
    sizes = np.array([len(v) for v in vectors])
    unit = np.zeros((len(vectors), sizes.max()))
    for row, vector in zip(unit, vectors):
        row[: len(vector)] = vector
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # squares of extreme components neither vanish nor overflow
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return unit, sizes


def _compare_block(threshold: float, window: int):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        turn, block = (k.as_py() for k in key)
        table = table.combine_chunks()
        place = table["place"].to_numpy()
        order = np.argsort(place)
        node = table["node"].to_numpy()[order]
        home = int((place // (2 * window) == block).sum())
        unit, sizes = _units(table["embedding"].to_numpy()[order])
        x, y = [node[:0]], [node[:0]]
        for i in range(0, home, _STRIP):
            rows, cols = slice(i, min(i + _STRIP, home)), slice(i, i + _STRIP + window)
            match = np.triu((unit[rows] @ unit[cols].T >= threshold) & (sizes[rows, None] == sizes[cols]), 1)
            if match.any():
                left, right = spanning_links(node[rows], node[cols], match)
                x.append(left)
                y.append(right)
        x, y = link_forest(np.concatenate(x), np.concatenate(y))
        return pa.table({"x": pa.array(x, pa.int64()), "y": pa.array(y, pa.int64())})

    return compare


def vector_links(nodes: DataFrame, threshold: float, passes: int, window: int) -> DataFrame:
    """Links ``(x, y)`` that join the groups of ``nodes (node, embedding)``."""
    rows = nodes.select("node", "embedding").join(persist(sorted_places(hash_chains(nodes, passes))), "node")
    size = 2 * window
    block = F.floor(F.col("place") / size).cast("bigint")
    # The first vectors of a block also follow the block before it.
    blocks = F.when(F.col("place") % size < window, F.array(block, block - 1)).otherwise(F.array(block))
    sent = rows.select("node", "embedding", "turn", "place", F.explode(blocks).alias("block"))
    return sent.groupBy("turn", "block").applyInArrow(_compare_block(threshold, window), "x bigint, y bigint")


def _sum_units():
    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        component = batch["component"].to_numpy()
        vectors = batch["embedding"].to_numpy(zero_copy_only=False)
        found = np.unique(component)
        sums = [_units(vectors[component == c])[0].sum(axis=0) for c in found]
        return pa.record_batch({"component": pa.array(found, pa.int64()), "sums": pa.array(sums, pa.list_(pa.float64()))})

    return apply


def _find_core(threshold: float):
    def make():
        # A little less than half the angle, so that rounding cannot add a pair.
        least = math.cos(max(math.acos(threshold) / 2 - 1e-6, 0))

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            unit, _ = _units(batch["embedding"].to_numpy(zero_copy_only=False))
            mean = np.stack(batch["mean"].to_numpy(zero_copy_only=False))
            near = (unit * mean).sum(axis=1) >= least * np.linalg.norm(mean, axis=1)
            core = near & mean.any(axis=1)
            return pa.record_batch({"node": batch["node"], "core": pa.array(core)})

        return apply

    return make


def _count_tile(threshold: float):
    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, i, j = (k.as_py() for k in key)
        table = table.combine_chunks().sort_by([("component", "ascending"), ("part", "ascending")])
        component, part, node = (table[c].to_numpy() for c in ("component", "part", "node"))
        copies, vectors = table["copies"].to_numpy().astype(float), table["embedding"].to_numpy()
        counts = np.zeros(len(node))
        starts = np.flatnonzero(np.r_[True, component[1:] != component[:-1]])
        for start, end in zip(starts, [*starts[1:], len(node)]):
            unit, _ = _units(vectors[start:end])
            middle = start + int((part[start:end] == i).sum())
            first = middle if i < j else start  # a tile is compared with itself or with another one
            for at in range(start, middle, _STRIP):
                to = min(at + _STRIP, middle)
                match = (unit[at - start : to - start] @ unit[first - start :].T >= threshold).astype(float)
                if i == j:
                    match[np.arange(to - at), np.arange(at, to) - start] = 0
                else:
                    counts[first:end] += copies[at:to] @ match
                counts[at:to] += match @ copies[first:end]
        return pa.table({"node": node, "n": pa.array(counts.astype(np.int64))})

    return count


def link_counts(nodes: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(node, n)``: the vectors linked with each of ``nodes (node, copies, embedding)`` in its group.

    ``labels (node, component)`` are the groups.  Copies of the node itself do not count.
    """
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    large = persist(sizes.where(F.col("size") > tile_rows).select("component"))  # at most one row for every tile
    members = nodes.select("node", "copies", "embedding").join(labels, "node")
    bins = labels.count() // tile_rows * 4 + 8
    small = members.join(F.broadcast(large), "component", "left_anti").select(
        (-1 - F.pmod(F.xxhash64("component"), F.lit(bins))).alias("bin"), F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(0).alias("part"),
        "component", "node", "copies", "embedding",
    )
    crowded = persist(members.join(F.broadcast(large), "component"))
    sums = map_rows(crowded.select("component", "embedding"), _sum_units, "component bigint, sums array<double>")
    means = (
        sums.select("component", F.posexplode("sums").alias("at", "x"))
        .groupBy("component", "at")
        .agg(F.sum("x").alias("x"))
        .groupBy("component")
        .agg(F.array_sort(F.collect_list(F.struct("at", "x"))).getField("x").alias("mean"))
    )
    core = map_rows(crowded.join(F.broadcast(means), "component").select("node", "embedding", "mean"), _find_core(threshold), "node bigint, core boolean")
    crowded = persist(crowded.join(core, "node"))
    tiles = lambda of: F.ceil(F.count_if(of) / tile_rows).cast("int")
    cells = persist(
        crowded.groupBy("component").agg(
            tiles(~F.col("core")).alias("outer"), tiles(F.col("core")).alias("inner"), F.sum(F.when(F.col("core"), F.col("copies"))).alias("together")
        )
    )
    placed = crowded.join(F.broadcast(cells), "component")
    spread = F.xxhash64("node")
    part = F.when(F.col("core"), F.col("outer") + F.pmod(spread, "inner")).otherwise(F.pmod(spread, "outer")).cast("int")
    # Vectors of the core only meet the others.
    meets = F.when(F.col("core"), F.col("outer")).otherwise(F.col("outer") + F.col("inner"))
    met = placed.where(meets > 0).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
    tiled = met.select(
        F.col("component").alias("bin"), F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part",
        "component", "node", "copies", "embedding",
    )
    compared = small.unionByName(tiled).groupBy("bin", "i", "j").applyInArrow(_count_tile(threshold), "node bigint, n bigint")
    counted = placed.where("core").select("node", (F.col("together") - F.col("copies")).alias("n"))
    return compared.unionByName(counted).groupBy("node").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, passes: int | None = None, window: int = WINDOW, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding)``.

    ``n_links`` counts the other rows of the group with a cosine of at least
    ``threshold``, ``component_id`` is the smallest ``vec_id`` that links lead to, and
    ``kept`` marks its row.  Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing, and so do vectors of different
    lengths.  Rows without ``vec_id`` take part; alone, they have no component and
    are kept.  Without ``passes``, their number follows the number of vectors.  An
    empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    nodes = distinct_vectors(vectors)
    links = persist(vector_links(nodes, threshold, passes or passes_for(nodes.count(), threshold, window), window))
    labels = persist(group_labels(links).withColumnRenamed("id", "node"))
    counts = link_counts(nodes, labels, threshold, tile_rows)
    smallest = labels.join(nodes.select("node", "first_id"), "node").groupBy("component").agg(F.min("first_id").alias("smallest"))
    grouped = labels.join(smallest, "component").select("node", "smallest")
    summary = persist(
        nodes.select("a", "b", "node", "first_id", "copies")
        .join(counts, "node", "left")
        .join(grouped, "node", "left")
        .where("copies > 1 or n is not null")
        .select("a", "b", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("smallest", "first_id").alias("component_id"))
    )
    hashed = vectors.select(
        "vec_id",
        F.when(_usable("embedding"), F.xxhash64("embedding")).alias("a"),
        F.when(_usable("embedding"), F.xxhash64(F.lit(1), "embedding")).alias("b"),
    )
    return hashed.join(summary, ["a", "b"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
