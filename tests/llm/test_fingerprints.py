"""Sketches against exact sets of shingles, and next rows against a sorted list."""

import random

import pytest
from pyspark.sql import functions as F

from graphmatch.llm import fingerprints, neighbours

random.seed(5)
WORDS = [f"w{i}" for i in range(400)]
# Invented texts: odd ones first, then a base text with growing parts of another one.
BASE, OTHER = (random.choices(WORDS, k=3000) for _ in range(2))
TEXTS = [None, "", " \n\t", "one", "one  two\nthree", *(" ".join(BASE[: 3000 - cut] + OTHER[:cut]) for cut in range(0, 3001, 500))]


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.fixture(scope="module")
def sketched(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return fingerprints.add_sketch(spark.createDataFrame(rows, "doc_id bigint, text string, words string"))


def test_sketches_estimate_what_texts_share(sketched):
    a, b = sketched.alias("a"), sketched.alias("b")
    x, y = F.col("a.sketch"), F.col("b.sketch")
    pairs = a.join(b, F.col("a.doc_id") <= F.col("b.doc_id")).select(
        F.col("a.doc_id").alias("i"),
        F.col("b.doc_id").alias("j"),
        fingerprints.resemblance(x, y).alias("resemblance"),
        fingerprints.containment(x, y).alias("containment"),
        fingerprints.distinct_shingles(x).alias("distinct"),
    )
    for row in pairs.collect():
        one, two = shingles(TEXTS[row.i]), shingles(TEXTS[row.j])
        exact = len(one & two) / len(one | two) if one | two else 1
        short = len(one) < fingerprints.K and len(two) < fingerprints.K
        assert row.resemblance == pytest.approx(exact, abs=1e-9 if short else 0.25)
        if row.containment is None:  # too few shingles to be in the sample of a long text
            assert 0 < len(one) < 5 and len(two) > fingerprints.K
        else:
            assert row.containment == pytest.approx(len(one & two) / len(one) if one else 1, abs=1e-9 if short else 0.3)
        assert row.distinct == pytest.approx(len(one), rel=0.5)
        assert TEXTS[row.i] != TEXTS[row.j] or row.resemblance == 1


def test_sketches_of_parts_merge_into_that_of_the_whole(spark, sketched):
    """A union of texts has the sketch of its set of shingles, however its rows are dealt; copies change nothing."""
    parts = sketched.withColumn("part", F.when(F.col("doc_id") < 3, None).otherwise(F.col("doc_id") % 2))
    merged = {row.part: row.sketch for row in fingerprints.merge_sketches(parts.union(parts).repartition(7), ["part"]).collect()}
    hashed = {row.doc_id: set(row.sketch) for row in fingerprints.add_sketch(sketched, k=10**6).collect()}
    assert merged.keys() == {None, 0, 1} and merged[None] == []
    for part in (0, 1):
        assert merged[part] == sorted(set().union(*(hashed[i] for i in range(3, len(TEXTS)) if i % 2 == part)))[: fingerprints.K]
    assert fingerprints.merge_sketches(parts.limit(0), ["part"]).count() == 0


@pytest.mark.parametrize("rows_per_range", [1, 3, 4096])
def test_next_rows_follow_in_id_order(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(neighbours, "ROWS", rows_per_range)
    ids = [5, -3, 2**62, 7, 7, 0, 40, 41, 42, None, -(2**63)]  # a repeated id, a missing one and far ones
    rows = spark.createDataFrame([(i, f"t{n}", "clash") for n, i in enumerate(ids)], "doc_id bigint, text string, range string")
    found = neighbours.with_next(rows, "doc_id", F.col("text"), ["text"]).collect()
    order = sorted(range(len(ids)), key=lambda n: (ids[n] is None, ids[n] or 0, f"t{n}"))
    following = {f"t{a}": f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    assert {row.text: row.next_text for row in found} == following and len(found) == len(ids)
    assert neighbours.with_next(rows.limit(0), "doc_id", F.col("text"), ["text"]).count() == 0
    assert neighbours.with_next(rows.limit(1), "doc_id", F.col("text"), ["text"]).first().next_text == "t0"
