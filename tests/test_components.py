import random
from pathlib import Path

from brute import components
from graphmatch.operators import components as C
from graphmatch.session import checkpoint_dir


def test_components_and_sides_match_bfs(spark):
    rng = random.Random(3)
    graphs = {}
    for g in range(1, 6):
        n = rng.randint(3, 80)
        rows = [(rng.randrange(-5, n), rng.randrange(-5, n)) for _ in range(rng.randint(1, 120))]
        if g == 2:
            rows = [(2 * rng.randrange(n), 2 * rng.randrange(n) + 1) for _ in range(60)]
        if g == 3:
            rows = [(i, i + 1) for i in range(0, 40)] + [(3000000000, -7)]
        graphs[g] = rows
    data = [(g, a, b) for g, rows in graphs.items() for a, b in rows]
    edges = spark.createDataFrame(data, "graph_id bigint, src bigint, dst bigint")
    sides = C.bipartite_sides(edges).collect()
    cc = {(r.graph_id, r.id): r.component for r in C.connected_components(edges).collect()}
    for g, rows in graphs.items():
        expect = components(rows)
        mine = {r.id: (r.component, r.side) for r in sides if r.graph_id == g}
        assert mine == expect
        assert {v: cc[(g, v)] for v in expect} == {v: c for v, (c, _) in expect.items()}
    summary = {r.graph_id: r for r in C.bipartite_summary(edges).collect()}
    assert summary[2].is_bipartite and summary[3].is_bipartite
    bound = {r.graph_id: r for r in C.component_matching_bound(edges).collect()}
    assert all(r.bound <= r.naive_bound for r in bound.values())


def test_loop_makes_component_odd(spark):
    edges = spark.createDataFrame([(1, 1, 2), (1, 2, 2), (1, 7, 8)], "graph_id bigint, src bigint, dst bigint")
    sides = {r.id: r.side for r in C.bipartite_sides(edges).collect()}
    assert sides == {1: None, 2: None, 7: 0, 8: 1}


def test_contraction_leaves_one_table_on_disk(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    chain = spark.createDataFrame([(1, i + 1, i) for i in range(200)], "graph_id bigint, a bigint, b bigint")
    before = {p.name for p in folder.iterdir()}
    stars = C.star_forest(chain)
    assert {r.b for r in stars.collect()} == {0}
    assert len({p.name for p in folder.iterdir()} - before) == 1


def test_sides_follow_odd_and_even_links(spark):
    links = [(1, 2, 1), (2, 3, 0), (3, 4, 1), (4, 1, 0), (5, 6, 0), (6, 7, 1), (7, 5, 0), (8, 8, 0), (9, 9, 1), (10, 11, 0), (10, 11, 1)]
    found = C.contract(spark.createDataFrame([(1, *link) for link in links], "graph_id bigint, x bigint, y bigint, odd int"))
    sides = {1: (1, 0), 2: (1, 1), 3: (1, 1), 4: (1, 0), 8: (8, 0)}
    sides |= {5: (5, None), 6: (5, None), 7: (5, None), 9: (9, None), 10: (10, None), 11: (10, None)}
    assert {r.id: (r.component, r.side) for r in found.collect()} == sides
