import random
from collections import Counter

import pytest
from brute import candidates, greedy_sweep, is_valid_maximal
from conftest import edges_df

from graphmatch.operators import capacity as C
from graphmatch.operators import graph as G
from graphmatch.operators import improve as I
from graphmatch.operators import matching as M
from graphmatch.operators import schedule as SC
from graphmatch.operators import verify as V
from graphmatch.plans import text_jobs as TJ


def test_enlarged_matchings_allow_no_replacement(spark):
    rng = random.Random(5)
    graphs = {g: [(rng.randrange(n), rng.randrange(n)) for _ in range(n * 3 // 2)] for g, n in enumerate([6, 30, 90])}
    graphs[3] = [(1, 2), (2, 3), (3, 4)]  # a path whose middle pair may be taken first
    data = [(g, a, b) for g, rows in graphs.items() for a, b in rows]
    edges = spark.createDataFrame(data, "graph_id bigint, src bigint, dst bigint")
    middle = spark.createDataFrame([(3, 2, 3)], "graph_id bigint, u bigint, v bigint")
    start = M.greedy_matching(edges).pairs.where("graph_id < 3").select("graph_id", "u", "v").union(middle)
    got = I.enlarge_matching(start, G.candidate_pairs(edges)).collect()
    for g, rows in graphs.items():
        mine = [(r.u, r.v) for r in got if r.graph_id == g]
        before = {x for p in greedy_sweep(rows) for x in p} if g < 3 else {2, 3}
        used = {x for p in mine for x in p}
        assert is_valid_maximal(rows, mine)
        assert before <= used
        near = {x: set() for r in rows for x in r}
        for a, b in candidates(rows):
            near[a].add(b)
            near[b].add(a)
        for x, y in mine:
            a, b = near[x] - used, near[y] - used
            assert not (a and b and len(a | b) > 1), (g, x, y)
    assert sorted((r.u, r.v) for r in got if r.graph_id == 3) == [(1, 2), (3, 4)]


def test_merging_keeps_all_rows_between_merged_vertices(spark):
    edges = edges_df(spark, [(1, 2), (2, 3), (3, 1), (3, 4), (4, 2), (5, 5), (5, 4)])
    pairs = spark.createDataFrame([(1, 1, 2), (1, 3, 4)], "graph_id bigint, u bigint, v bigint")
    got = sorted((r.u, r.v, r.weight) for r in I.merge_matched(edges, pairs).collect())
    assert got == [(1, 3, 3), (3, 5, 1)]


def test_many_runs_share_masks(spark):
    """More runs of one graph than fit one mask, each checked by brute force."""
    rng = random.Random(8)
    rows = [(rng.randrange(12), rng.randrange(12)) for _ in range(30)]
    cands = candidates(rows)
    runs, pairs = [], []
    for run in range(150):
        used = set()
        runs.append((run, 1))
        for u, v in rng.sample(cands, rng.randrange(len(cands))):
            if not {u, v} & used:
                used |= {u, v}
                pairs.append((run, u, v))
    pairs_df = spark.createDataFrame(pairs, "run_id bigint, u bigint, v bigint")
    runs_df = spark.createDataFrame(runs, "run_id bigint, graph_id bigint")
    graph = V.graph_pairs(edges_df(spark, rows))
    taken = {run: {x for r, u, v in pairs if r == run for x in (u, v)} for run, _ in runs}
    want = Counter((run, u, v) for run, _ in runs for u, v in cands if not {u, v} & taken[run])
    assert Counter(map(tuple, V.addable_edges(pairs_df, runs_df, graph).collect())) == want
    counts = Counter(run for run, _, _ in want)
    got = {r.run_id: (r.is_maximal, r.n_addable) for r in V.is_maximal(pairs_df, runs_df, graph).collect()}
    assert got == {run: (counts[run] == 0, counts[run]) for run, _ in runs}
    none = spark.createDataFrame([], "run_id bigint, u bigint, v bigint")
    full = V.extend_to_maximal(none, runs_df.where("run_id = 0"), graph, G.degrees(edges_df(spark, rows)), bucketed=True)
    assert sorted((r.u, r.v) for r in full.collect()) == greedy_sweep(rows, bucketed=True)


def _file(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_text_paths(spark, tmp_out):
    graph = _file(tmp_out, "graph.txt", "﻿1,2\r\n2,3\r3,4\n\n+4,4\n")
    bad = _file(tmp_out, "bad.txt", "1,2\nsrc,dst\n")
    empty = _file(tmp_out, "empty.txt", "")
    out = f"{tmp_out}/out"
    got = TJ.match_text_files(spark, graph, "Greedy", out)
    assert sorted((r.graph_id, r.u, r.v) for r in got.collect()) == [(0, 1, 2), (0, 3, 4)]
    verdict = lambda g, m: tuple(TJ.verify_text_files(spark, g, m, out=f"{tmp_out}/verify").first())
    assert verdict(graph, f"{out}/matching/graph_id=0") == (0, "ok", 2)
    assert verdict(graph, empty) == (0, "ok", 0)
    assert verdict(graph, _file(tmp_out, "twice.txt", "1,2,x\n2,1\n")) == (0, "duplicate_edge", None)
    assert verdict(graph, _file(tmp_out, "foreign.txt", "1,4\n")) == (0, "not_subset", None)
    assert verdict(graph, _file(tmp_out, "loop.txt", "4,4\n")) == (0, "not_matching", None)
    assert verdict(bad, empty) == (0, "unreadable", None)
    assert spark.read.parquet(f"{tmp_out}/verify/unreadable").first().line == "src,dst"
    assert TJ.match_text_files(spark, bad, "luby", f"{tmp_out}/failing").count() == 0
    assert spark.read.parquet(f"{tmp_out}/failing/failed").first().line == "src,dst"
    assert TJ.match_text_files(spark, empty).count() == 0
    with pytest.raises(ValueError):
        TJ.match_text_files(spark, graph, "blossom")


@pytest.mark.parametrize("capacity, broadcast", [(1, "10m"), (3, "10m"), (3, "-1")])
def test_capacity_matching_equals_a_sweep(spark, capacity, broadcast):
    rng = random.Random(capacity)
    pairs = {(rng.randrange(60), 9 if rng.random() < 0.3 else rng.randrange(15)) for _ in range(300)}
    rows = [(m, h, rng.randrange(5)) for m, h in sorted(pairs)]
    room, host = Counter(), {}
    for weight, m, h in sorted((w, m, h) for m, h, w in rows):
        if m not in host and room[h] < capacity:
            host[m] = h
            room[h] += 1
    df = spark.createDataFrame(rows, "member bigint, host bigint, weight int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = C.assign_with_capacity(df, ["weight", "member", "host"], capacity).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, got)) == sorted(host.items())
    assert C.assign_with_capacity(df.where("false"), ["weight", "member", "host"], capacity).count() == 0


def test_schedules_never_use_a_vertex_twice_in_a_slot(spark):
    rng = random.Random(6)
    graphs = {
        1: [(a, b) for a in range(12) for b in range(12)],  # every slot count is tight here
        2: [(0, b) for b in range(40)] + [(1, b) for b in range(40)],
        3: [(rng.randrange(50), rng.randrange(50)) for _ in range(120)],
        4: [(7, 8), (8, 7), (9, 9)],
    }
    edges = spark.createDataFrame([(g, a, b) for g, rows in graphs.items() for a, b in rows], "graph_id bigint, src bigint, dst bigint")
    got = SC.schedule_pairs(G.candidate_pairs(edges)).collect()
    for g, rows in graphs.items():
        mine = [r for r in got if r.graph_id == g]
        assert sorted((r.u, r.v) for r in mine) == candidates(rows)
        most = max(Counter(x for p in candidates(rows) for x in p).values())
        assert all(1 <= r.slot <= 2 * most - 1 for r in mine)
        assert max(Counter((x, r.slot) for r in mine for x in (r.u, r.v)).values()) == 1
    assert SC.schedule_pairs(G.candidate_pairs(edges.where("src = dst"))).count() == 0
