import random
from hashlib import md5
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from brute import greedy_sweep, is_valid_maximal, luby_rounds
from conftest import edges_df
from graphmatch.operators import graph as G
from graphmatch.operators import matching as M
from graphmatch.session import checkpoint_dir

HAND_CASES = [
    # name, rows, greedy pairs, luby pairs
    ("reversed", [(2, 1)], [(1, 2)], [(1, 2)]),
    ("path", [(1, 2), (2, 3), (3, 4)], [(1, 2), (3, 4)], [(1, 2), (3, 4)]),
    ("triangle", [(1, 2), (2, 3), (1, 3)], [(1, 2)], [(1, 2)]),
    ("star", [(0, 1), (0, 2), (0, 3)], [(0, 2)], [(0, 3)]),
    ("multigraph", [(1, 2), (2, 1), (1, 2), (2, 3)], [(2, 3)], [(1, 2)]),
    ("loop", [(5, 5)], [], []),
    ("wide ids", [(3000000000, -1)], [(-1, 3000000000)], [(-1, 3000000000)]),
    (
        "not maximum",
        [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (1, 7), (7, 2), (6, 8), (8, 5)],
        [(1, 2), (4, 5), (6, 8)],
        [(1, 2), (4, 5), (6, 8)],
    ),
]


def _pairs(df):
    return sorted((r.u, r.v) for r in df.select("u", "v").collect())


@pytest.mark.parametrize("name,rows,greedy,luby", HAND_CASES, ids=[c[0] for c in HAND_CASES])
def test_hand_cases(spark, name, rows, greedy, luby):
    edges = edges_df(spark, rows)
    assert _pairs(M.greedy_matching(edges).pairs) == greedy
    assert _pairs(M.luby_matching(edges).pairs) == luby


def test_empty_graph_keeps_schema(spark):
    edges = edges_df(spark, [])
    for run in (M.greedy_matching(edges), M.luby_matching(edges)):
        assert run.pairs.count() == 0
        assert [c for c, _ in run.pairs.dtypes] == ["graph_id", "u", "v", "round_no"]


def _random_multigraph(rng, n_vertices, n_rows):
    rows = []
    for _ in range(n_rows):
        a = rng.randrange(n_vertices)
        b = a if rng.random() < 0.05 else rng.randrange(n_vertices)
        rows.append((a, b) if rng.random() < 0.5 else (b, a))
    hub = rng.randrange(n_vertices)
    rows += [(hub, rng.randrange(n_vertices)) for _ in range(n_rows // 4)]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_greedy_equals_sequential_sweep(spark, seed):
    rng = random.Random(seed)
    graphs = {g: _random_multigraph(rng, rng.randint(5, 60), rng.randint(5, 200)) for g in range(1, 5)}
    data = [(g, a, b) for g, rows in graphs.items() for a, b in rows]
    edges = spark.createDataFrame(data, "graph_id bigint, src bigint, dst bigint")
    got = M.greedy_matching(edges).pairs.collect()
    bucketed = M.greedy_matching(edges, bucketed=True).pairs.collect()
    for g, rows in graphs.items():
        mine = sorted((r.u, r.v) for r in got if r.graph_id == g)
        assert mine == greedy_sweep(rows)
        assert is_valid_maximal(rows, mine)
        mine_b = sorted((r.u, r.v) for r in bucketed if r.graph_id == g)
        assert mine_b == greedy_sweep(rows, bucketed=True)


@pytest.mark.parametrize("seed", [4, 5])
def test_luby_equals_round_simulation(spark, seed):
    rng = random.Random(seed)
    graphs = {g: _random_multigraph(rng, rng.randint(5, 60), rng.randint(5, 200)) for g in range(1, 4)}
    data = [(g, a, b) for g, rows in graphs.items() for a, b in rows]
    edges = spark.createDataFrame(data, "graph_id bigint, src bigint, dst bigint")
    got = M.luby_matching(edges).pairs.collect()
    for g, rows in graphs.items():
        mine = sorted((r.u, r.v, r.round_no) for r in got if r.graph_id == g)
        assert mine == luby_rounds(rows)
        assert is_valid_maximal(rows, [(u, v) for u, v, _ in mine])


def test_order_orientation_and_partitions_do_not_matter(spark):
    rng = random.Random(7)
    rows = _random_multigraph(rng, 40, 150)
    base = edges_df(spark, rows)
    flipped = edges_df(spark, [(b, a) for a, b in reversed(rows)]).repartition(7)
    for algo in ("greedy", "luby"):
        a = _pairs(M.compute_matching(base, algo).pairs)
        b = _pairs(M.compute_matching(flipped, algo).pairs)
        assert a == b


def test_round_progress_adds_up(spark):
    rows = _random_multigraph(random.Random(9), 50, 200)
    run = M.greedy_matching(edges_df(spark, rows))
    prog = sorted(run.progress.collect(), key=lambda r: r.round_no)
    assert sum(r.matched for r in prog) == run.pairs.count()
    assert prog[-1].remaining == 0
    assert all(a.remaining > b.remaining for a, b in zip(prog, prog[1:]))


def test_luby_cap_warns(spark):
    rows = [(i, i + 1) for i in range(30)]
    with pytest.warns(RuntimeWarning):
        run = M.luby_matching(edges_df(spark, rows), max_rounds=1)
    assert run.capped


def test_unknown_algorithm_is_an_error():
    with pytest.raises(ValueError):
        M.normalize_algorithm("matching-x")
    assert M.normalize_algorithm("  LUBY ") == "luby"


def test_seed_column_runs_several_seeds(spark):
    rows = _random_multigraph(random.Random(11), 30, 100)
    edges = edges_df(spark, rows)
    from graphmatch.operators.graph import candidate_pairs

    pairs = candidate_pairs(edges).select("graph_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("seed"), "u", "v")
    run = M.luby_from_pairs(pairs, "seed", keys=("graph_id", "seed"))
    got = run.pairs.collect()
    for s in (1, 2):
        mine = sorted((r.u, r.v, r.round_no) for r in got if r.seed == s)
        assert mine == luby_rounds(rows, seed=s)


def _maximum_matching_size(pairs):
    """Exhaustive maximum matching size of a small simple graph."""
    best = 0

    def grow(i, used, size):
        nonlocal best
        best = max(best, size)
        if size + (len(pairs) - i) <= best:
            return
        for j in range(i, len(pairs)):
            u, v = pairs[j]
            if u not in used and v not in used:
                grow(j + 1, used | {u, v}, size + 1)

    grow(0, frozenset(), 0)
    return best


def test_half_of_maximum_on_many_small_graphs(spark):
    from brute import candidates

    rng = random.Random(21)
    graphs = {g: _random_multigraph(rng, rng.randint(2, 9), rng.randint(1, 14)) for g in range(1, 41)}
    data = [(g, a, b) for g, rows in graphs.items() for a, b in rows]
    edges = spark.createDataFrame(data, "graph_id bigint, src bigint, dst bigint")
    for algo in ("greedy", "luby"):
        got = M.compute_matching(edges, algo).pairs.collect()
        for g, rows in graphs.items():
            mine = [(r.u, r.v) for r in got if r.graph_id == g]
            assert is_valid_maximal(rows, mine)
            assert 2 * len(mine) >= _maximum_matching_size(candidates(rows))


def test_hub_split_degree_join_equals_plain_join(spark):
    from graphmatch.operators.graph import candidate_pairs, degrees, with_endpoint_degrees

    rng = random.Random(31)
    rows = [(0, rng.randrange(1, 400)) for _ in range(3000)] + _random_multigraph(rng, 400, 1000)
    edges = edges_df(spark, rows)
    pairs, deg = candidate_pairs(edges), degrees(edges)
    split = with_endpoint_degrees(pairs, deg)
    plain = pairs
    for end in ("u", "v"):
        plain = plain.join(deg.withColumnsRenamed({"id": end, "degree": f"deg_{end}"}), ["graph_id", end])
    cols = ["graph_id", "u", "v", "deg_u", "deg_v"]
    assert sorted(map(tuple, split.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))


def test_shuffled_removal_path(spark):
    """With broadcasting disabled the loop removes matched vertices by shuffled anti-joins."""
    rng = random.Random(41)
    graphs = {g: _random_multigraph(rng, rng.randint(10, 60), rng.randint(20, 200)) for g in range(1, 4)}
    data = [(g, a, b) for g, rows in graphs.items() for a, b in rows]
    edges = spark.createDataFrame(data, "graph_id bigint, src bigint, dst bigint")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert M.broadcast_row_limit(spark) == 0
        greedy = M.greedy_matching(edges).pairs.collect()
        luby = M.luby_matching(edges).pairs.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    for g, rows in graphs.items():
        assert sorted((r.u, r.v) for r in greedy if r.graph_id == g) == greedy_sweep(rows)
        assert sorted((r.u, r.v, r.round_no) for r in luby if r.graph_id == g) == luby_rounds(rows)


def test_rounds_replace_their_candidates_on_disk(spark):
    pairs = spark.createDataFrame([(1, i, i + 1) for i in range(300)], "graph_id bigint, u bigint, v bigint")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before, old = {p.name for p in folder.iterdir()}, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every round then writes its candidates
    try:
        run = M.luby_from_pairs(pairs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert run.rounds > 2
    # The first candidates, and the pairs accepted in each round and in the empty one at the end.
    assert len({p.name for p in folder.iterdir()} - before) <= run.rounds + 2


def test_proposals_are_found_without_sorting_pairs(spark):
    rows = [(1, 2), (2, 1), (1, 2), (2, 3), (3, 3), (3, 4), (4, 1)]
    best = G.best_incident_edge(edges_df(spark, rows), seed=42)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan
    scores = {(u, v): md5(f"42:0:{u}:{v}".encode()).hexdigest() for u, v in {tuple(sorted(p)) for p in rows if p[0] != p[1]}}
    want = set()
    for x in range(1, 5):
        score, pair = max((s, p) for p, s in scores.items() if x in p)
        want.add((1, x, sum(pair) - x, score))
    assert set(map(tuple, best.collect())) == want
