"""Fingerprints of texts that tell how much two texts, or two collections, share.

A fingerprint is a bottom-k sketch (Cohen and Kaplan, "Summarizing data using
bottom-k sketches", PODC 2007): the ``K`` smallest hashes of a text's word shingles.
Those of a union are the smallest of its parts' hashes, so sketches of parts merge
into the sketch of the whole.  The hashes that two sketches have among the smallest of
their union are a random sample of all shingles of both texts, from which resemblance
and containment follow; the largest hash kept tells how many distinct shingles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmatch.llm.batches import free_name

#: Hashes in a sketch; the standard error of a resemblance is at most ``1 / (2 * sqrt(K))``.
K = 64
#: Words in a shingle.
WIDTH = 5


def add_sketch(rows: DataFrame, text: str = "text", sketch: str = "sketch", k: int = K, width: int = WIDTH) -> DataFrame:
    """``rows`` with the sketch of the column ``text``: at most ``k`` hashes in ascending order.

    Words are separated by white space.  A text of fewer than ``width`` words has
    one shingle, and a null or empty one none.  Other columns, repeated rows and empty
    tables pass through; a column named like ``sketch`` is replaced.
    """
    words = free_name(rows, "words")
    cut = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), "")
    firsts = F.slice(words, F.lit(1), F.greatest(F.size(words) - F.lit(width - 1), F.lit(1)))
    hashes = F.transform(firsts, lambda word, i: F.xxhash64(word, *(F.get(words, i + step) for step in range(1, width))))
    lowest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
    none = F.array().cast("array<bigint>")
    return rows.withColumn(words, cut).withColumn(sketch, F.when(F.size(words) > 0, lowest).otherwise(none)).drop(words)


def merge_sketches(parts: DataFrame, by: list[str], sketch: str = "sketch", k: int = K) -> DataFrame:
    """``(*by, sketch)``: one sketch per group of ``parts``, as if their texts were one set of shingles.

    Each task keeps only the lowest hashes of a group before they are shuffled, so
    a group may hold any share of the rows.  Null keys are a group of their own; a
    group without any hash has an empty sketch.
    """
    value = free_name(parts, "hash")
    place = free_name(parts, "place")
    distinct = parts.select(*by, F.explode_outer(sketch).alias(value)).distinct()
    lowest = distinct.withColumn(place, F.row_number().over(Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last()))).where(F.col(place) <= k)
    return lowest.groupBy(*by).agg(F.sort_array(F.collect_list(value)).alias(sketch))


def _sampled(a: Column, b: Column, k: int) -> Column:
    """The lowest hashes of both sketches; all of them where both sketches are complete."""
    either = F.array_union(a, b)
    complete = (F.size(a) < k) & (F.size(b) < k)
    return F.when(complete, either).otherwise(F.slice(F.sort_array(either), 1, k))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two sketches without any."""
    sample = _sampled(a, b, k)
    return F.when(F.size(sample) == 0, 1.0).otherwise(F.size(F.array_intersect(sample, F.array_intersect(a, b))) / F.size(sample))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; null if the sample has none of ``a``, 1 if ``a`` is empty."""
    mine = F.array_intersect(_sampled(a, b, k), a)
    return F.when(F.size(a) == 0, 1.0).when(F.size(mine) > 0, F.size(F.array_intersect(mine, b)) / F.size(mine))


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles, exact below ``k``."""
    reach = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / reach)


def as_text(sketch: Column) -> Column:
    """A sketch as a string: its hashes as decimal numbers, joined by commas."""
    return F.array_join(sketch.cast("array<string>"), ",")
