"""Tables and folders that jobs leave behind, read back."""

import os

import duckdb
import pytest

from graphmatch.plans import approx_reports as AR
from graphmatch.plans import matching_reports as MR
from graphmatch.plans import run_reports as RR


@pytest.fixture
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_run_log_merges_batches_in_any_order(spark, base, tmp_out):
    halves = []
    for rest in (0, 1):
        halves.append(f"{tmp_out}/half{rest}")
        os.makedirs(halves[-1])
        duckdb.sql(
            f"COPY (SELECT * FROM '{base}/match_runs.parquet' WHERE run_id % 2 = {rest}) "
            f"TO '{halves[-1]}/match_runs.parquet' (FORMAT parquet)"
        )
    whole = _rows(RR.upsert_run_log(spark, base))
    for name, order in (("ab", halves), ("ba", halves[::-1]), ("aba", [*halves, halves[0]])):
        for half in order:
            merged = RR.upsert_run_log(spark, half, f"{tmp_out}/{name}")
        assert _rows(merged) == whole


def test_half_written_order_is_written_anew(spark, base, tmp_out):
    want = _rows(MR.resume_greedy_after_stop(spark, base, f"{tmp_out}/a"))
    assert _rows(spark.read.parquet(f"{tmp_out}/a/matching")) == want
    # An interrupted commit leaves files without the mark of success.
    spark.range(3).selectExpr("id graph_id", "id u", "id + 1 v", "id rank").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_out}/b/ranked/batch=0")
    assert _rows(MR.resume_greedy_after_stop(spark, base, f"{tmp_out}/b")) == want


def test_sample_does_not_depend_on_the_files(spark, base, tmp_out):
    spark.read.parquet(f"{base}/edges.parquet").repartition(3).write.parquet(f"{tmp_out}/edges.parquet")
    assert _rows(AR.sampled_edges(spark, base)) == _rows(AR.sampled_edges(spark, tmp_out))
