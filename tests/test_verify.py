import random
from collections import Counter
from hashlib import md5

import pytest

from graphmatch.functions.keys import DEFAULT_SEED
from graphmatch.operators import verify as V
from graphmatch.operators.graph import degrees

GRAPH = [(1, 2), (2, 3), (3, 4), (5, 5)]
CASES = [
    ([(1, 2), (3, 4)], "ok", True),
    ([(3, 2)], "ok", True),
    ([(1, 2)], "ok", False),
    ([(1, 2), (2, 1)], "duplicate_edge", None),
    ([(1, 4), (4, 1)], "duplicate_edge", None),
    ([(1, 4)], "not_subset", None),
    ([(1, 2), (1, 4)], "not_subset", None),
    ([(1, 2), (2, 3)], "not_matching", None),
    ([(5, 5)], "not_matching", None),
]


@pytest.fixture
def inputs(spark):
    pairs = [(run, i, min(a, b), max(a, b)) for run, (cand, _, _) in enumerate(CASES) for i, (a, b) in enumerate(cand)]
    pairs_df = spark.createDataFrame(pairs, "run_id bigint, line_no bigint, u bigint, v bigint")
    runs = spark.createDataFrame([(run, 1) for run in range(len(CASES) + 1)], "run_id bigint, graph_id bigint")
    edges = spark.createDataFrame([(1, a, b) for a, b in GRAPH], "graph_id bigint, src bigint, dst bigint")
    return pairs_df, runs, V.graph_pairs(edges)


def test_verdicts_in_order(spark, inputs):
    pairs, runs, graph = inputs
    got = {r.run_id: r.status for r in V.verdicts(pairs, runs, graph, runs).collect()}
    for run, (_, status, _) in enumerate(CASES):
        assert got[run] == status, CASES[run]
    assert got[len(CASES)] == "ok"


def test_maximality_of_valid_runs(spark, inputs):
    pairs, runs, graph = inputs
    ok = V.ok_runs(V.verdicts(pairs, runs, graph, runs), runs)
    got = {r.run_id: r.is_maximal for r in V.is_maximal(pairs, ok, graph).collect()}
    listed = {}
    for r in V.addable_edges(pairs, ok, graph).collect():
        listed.setdefault(r.run_id, []).append((r.u, r.v))
    for run, (_, status, maximal) in enumerate(CASES):
        if status == "ok":
            assert got[run] == maximal
            assert (run not in listed) == maximal
    assert got[len(CASES)] is False


def test_extend_and_repair_give_valid_maximal_matchings(spark, inputs):
    from brute import is_valid_maximal
    from graphmatch.operators.graph import degrees

    pairs, runs, graph = inputs
    edges = spark.createDataFrame([(1, a, b) for a, b in GRAPH], "graph_id bigint, src bigint, dst bigint")
    verdict = V.verdicts(pairs, runs, graph, runs)
    ok = V.ok_runs(verdict, runs)
    ext = V.extend_to_maximal(pairs, ok, graph, degrees(edges)).collect()
    bad = verdict.where("status <> 'ok'").select("run_id").join(runs, "run_id")
    rep = V.repair_matching(pairs, bad, graph, degrees(edges)).collect()
    for rows, expect_runs in ((ext, [r for r, c in enumerate(CASES) if c[1] == "ok"]), (rep, [r for r, c in enumerate(CASES) if c[1] != "ok"])):
        for run in expect_runs:
            mine = [(r.u, r.v) for r in rows if r.run_id == run]
            assert is_valid_maximal(GRAPH, mine), (run, mine)
    kept = [(r.u, r.v) for r in ext if r.run_id == 2 and not r.added]
    assert kept == [(1, 2)]


def test_addable_pairs_are_counted_without_listing_them(spark, monkeypatch):
    draw = random.Random(3)
    graphs = {g: {tuple(sorted(draw.sample(range(30), 2))) for _ in range(120)} | {(0, i) for i in range(1, 30)} for g in (1, 2)}
    matchings = {}
    for run in range(140):
        used, chosen = set(), []
        for u, v in draw.sample(sorted(graphs[run % 2 + 1]), draw.randrange(40)):
            if not used & {u, v}:
                used |= {u, v}
                chosen.append((u, v))
        matchings[run] = chosen
    pairs = spark.createDataFrame([(r, i, u, v) for r, m in matchings.items() for i, (u, v) in enumerate(m)], "run_id bigint, line_no bigint, u bigint, v bigint")
    runs = spark.createDataFrame([(r, r % 2 + 1) for r in matchings] + [(999, 7)], "run_id bigint, graph_id bigint")
    graph = spark.createDataFrame([(g, u, v) for g, rows in graphs.items() for u, v in rows] + [(1, 4, 4)], "graph_id bigint, u bigint, v bigint")

    def listed(*_):
        raise AssertionError("every pair met every run")

    monkeypatch.setattr(V, "_free_pairs", listed)
    want = {999: 0}
    for run, chosen in matchings.items():
        used = {x for pair in chosen for x in pair}
        want[run] = sum(not used & set(pair) for pair in graphs[run % 2 + 1])
    got = V.is_maximal(pairs, runs, graph).collect()
    assert {r.run_id: (r.n_addable, r.is_maximal) for r in got} == {run: (n, n == 0) for run, n in want.items()}


@pytest.mark.parametrize("bucketed", [False, True])
def test_matchings_are_completed_without_listing_every_addable_pair(spark, monkeypatch, bucketed):
    draw = random.Random(5)
    graphs = {g: sorted({tuple(sorted(draw.sample(range(60), 2))) for _ in range(150)} | {(0, i) for i in range(1, 25)}) for g in (1, 2)}
    matchings = {}
    for run in range(80):
        used, chosen = set(), []
        for u, v in draw.sample(graphs[run % 2 + 1], draw.randrange(60)):
            if not used & {u, v}:
                used |= {u, v}
                chosen.append((u, v))
        matchings[run] = chosen
    pairs = spark.createDataFrame([(r, i, u, v) for r, m in matchings.items() for i, (u, v) in enumerate(m)], "run_id bigint, line_no bigint, u bigint, v bigint")
    runs = spark.createDataFrame([(r, r % 2 + 1) for r in matchings] + [(999, 7)], "run_id bigint, graph_id bigint")
    edges = spark.createDataFrame([(g, u, v) for g, rows in graphs.items() for u, v in rows] + [(1, 4, 4)], "graph_id bigint, src bigint, dst bigint")
    listed = V.addable_edges

    def only_of_a_matching(taken, good, graph):
        ends = [(r.graph_id, x) for r in graph.collect() for x in (r.u, r.v)]
        assert len(ends) == len(set(ends)), "every pair met every run"
        return listed(taken, good, graph)

    monkeypatch.setattr(V, "addable_edges", only_of_a_matching)
    got = V.extend_to_maximal(pairs, runs, V.graph_pairs(edges), degrees(edges), bucketed=bucketed).collect()
    want = set()
    for run, chosen in matchings.items():
        rows = graphs[run % 2 + 1]
        degree = Counter(x for pair in rows + [(4, 4)] * (run % 2 == 0) for x in pair)
        rank = {x: n.bit_length() if bucketed else n for x, n in degree.items()}
        used = {x for pair in chosen for x in pair}
        want |= {(run, u, v, False) for u, v in chosen}
        for u, v in sorted(rows, key=lambda p: (min(rank[p[0]], rank[p[1]]), md5(f"{DEFAULT_SEED}:{p[0]}:{p[1]}".encode()).hexdigest(), p)):
            if not used & {u, v}:
                used |= {u, v}
                want.add((run, u, v, True))
    assert len(got) == len(want)
    assert set(map(tuple, got)) == want


def test_repaired_matchings_are_completed_without_listing_every_addable_pair(spark, inputs, monkeypatch):
    pairs, runs, graph = inputs
    edges = spark.createDataFrame([(1, a, b) for a, b in GRAPH], "graph_id bigint, src bigint, dst bigint")
    listed = V.addable_edges

    def only_of_a_matching(taken, good, rows):
        ends = [x for r in rows.collect() for x in (r.u, r.v)]
        assert len(ends) == len(set(ends)), "every pair met every run"
        return listed(taken, good, rows)

    monkeypatch.setattr(V, "addable_edges", only_of_a_matching)
    bad = runs.where("run_id in (5, 7)")
    got = {tuple(r) for r in V.repair_matching(pairs, bad, graph, degrees(edges)).collect()}
    assert got == {(5, 1, 2, False), (5, 3, 4, False), (7, 1, 2, True), (7, 3, 4, False)}
