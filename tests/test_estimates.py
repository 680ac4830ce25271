"""Approximate reports, sampling and the learned model, checked against exact answers."""

import os

import numpy as np

from graphmatch.operators import approx as A
from graphmatch.operators import graph as G
from graphmatch.plans import approx_reports as AR
from graphmatch.plans import run_reports as RR


def test_approximate_counts_and_quantiles(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    edges = spark.read.parquet(f"{base}/edges.parquet")
    exact_v = {r.graph_id: r["count"] for r in G.vertices(edges).groupBy("graph_id").count().collect()}
    for r in A.approx_distinct_vertices(edges).collect():
        assert abs(r.n_vertices_est / exact_v[r.graph_id] - 1) <= 0.05
    exact_p = {r.graph_id: r["count"] for r in G.candidate_pairs(edges).groupBy("graph_id").count().collect()}
    for r in A.approx_distinct_pairs(edges).collect():
        assert abs(r.n_pairs_est / exact_p[r.graph_id] - 1) <= 0.05
    deg = G.degrees(edges).toPandas()
    for r in A.approx_degree_quantiles(edges).collect():
        d = np.sort(deg[deg.graph_id == r.graph_id].degree.values)
        n = len(d)
        lo, hi = np.searchsorted(d, r.degree_q, "left"), np.searchsorted(d, r.degree_q, "right")
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_heavy_hitters(spark, data_dir):
    edges = spark.read.parquet(os.path.join(data_dir, "sf0.01", "edges.parquet"))
    deg = G.degrees(edges).toPandas()
    ends = edges.groupBy("graph_id").count().toPandas().set_index("graph_id")["count"] * 2
    hubs = A.approx_top_hubs(edges).toPandas()
    for g, grp in deg.groupby("graph_id"):
        n = ends[g]
        found = hubs[hubs.graph_id == g].merge(grp, on=["graph_id", "id"])
        assert set(grp[grp.degree >= 0.01 * n].id) <= set(found.id)
        assert (found.degree >= 0.005 * n).all()
        assert ((found.degree_est - found.degree).abs() <= 0.001 * n).all()


def test_sample_is_seeded_and_partition_free(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    a = sorted(tuple(r) for r in AR.sampled_edges(spark, base).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = sorted(tuple(r) for r in AR.sampled_edges(spark, base).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    rows = spark.read.parquet(f"{base}/edges.parquet").groupBy("graph_id").count().toPandas()
    kept = {}
    for g, *_ in a:
        kept[g] = kept.get(g, 0) + 1
    for g, n in zip(rows.graph_id, rows["count"]):
        assert abs(kept.get(g, 0) - 0.01 * n) <= 3 * np.sqrt(n * 0.01 * 0.99)


def test_run_time_model_holdout_error(spark, data_dir):
    pred = RR.predict_run_seconds(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    err = (pred.predicted_seconds - pred.run_seconds).abs() / pred.run_seconds
    assert len(pred) > 0 and (pred.predicted_seconds > 0).all()
    assert err.median() <= 0.35
    choice = RR.learn_algorithm_choice(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert all(r.algorithm in ("greedy", "luby") for r in choice)


def test_resumable_matching_equals_straight_run(spark, data_dir, tmp_out):
    from graphmatch.operators import matching as M
    from graphmatch.operators.resumable import resumable_greedy, resumable_luby

    edges = spark.read.parquet(os.path.join(data_dir, "sf0.001", "edges.parquet"))
    for fn, straight in ((resumable_luby, M.luby_matching), (resumable_greedy, M.greedy_matching)):
        state = os.path.join(tmp_out, fn.__name__)
        result, calls = None, 0
        while result is None:
            result = fn(edges, state, stop_after=1)
            calls += 1
        assert calls > 1
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, straight(edges).pairs.collect()))
