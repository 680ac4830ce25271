from graphmatch.sources import text as T


def _lines(spark, items, key="graph_id"):
    # Made-up upload lines for the test, including deliberately malformed ones.
    if key == "graph_id":
        data = [(i + 1, 1, fname, no, line) for i, (fname, no, line) in enumerate(items)]
        return spark.createDataFrame(data, "line_id bigint, graph_id bigint, file_name string, line_no bigint, line string")
    data = [(i + 1, run, no, line) for i, (run, no, line) in enumerate(items)]
    return spark.createDataFrame(data, "line_id bigint, run_id bigint, line_no bigint, line string")


STRICT = [
    ("2,1", (2, 1), None),
    ("2,1\r", (2, 1), None),
    ("+7,-3", (7, -3), None),
    ("3000000000,-1", (3000000000, -1), None),
    ("-9223372036854775808,9223372036854775807", (-9223372036854775808, 9223372036854775807), None),
    ("9223372036854775808,1", None, "overflow"),
    ("1,2,9", None, "field_count"),
    ("1,2,", None, "field_count"),
    ("1", None, "field_count"),
    ("1,", None, "empty_field"),
    ("1, 2", None, "whitespace"),
    ("1\t2", None, "whitespace"),
    ("src,dst", None, "header"),
    ("﻿1,2", None, "byte_order_mark"),
    ("١,2", None, "non_ascii"),
    ("a,1", None, "not_integer"),
    ("u,v", None, "header"),
    ("x" * 5000, None, "junk"),
    ("1,2\r\r", None, "whitespace"),
]


def test_strict_edge_lines(spark):
    items = [("f.csv", i + 1, line) for i, (line, _, _) in enumerate(STRICT)] + [("f.csv", 99, ""), ("f.csv", 100, "\r")]
    parsed = {r.line_no: r for r in T.parse_edge_lines(_lines(spark, items)).collect()}
    for i, (line, pair, reason) in enumerate(STRICT):
        row = parsed[i + 1]
        assert (None if row.src is None else (row.src, row.dst)) == pair, line
        assert row.reason == reason, line
    assert parsed[99].empty and parsed[99].reason is None
    assert parsed[100].empty and parsed[100].reason is None


def test_read_edges_rejects_whole_files(spark):
    items = [("good.csv", 1, "1,2"), ("good.csv", 2, ""), ("good.csv", 3, "2,1\r"), ("good.csv", 4, "3,3"),
             ("bad.csv", 1, "5,6"), ("bad.csv", 2, "src,dst"), ("bad.csv", 3, "7,8")]
    lines = _lines(spark, items)
    rows = sorted((r.src, r.dst) for r in T.read_edges(lines).collect())
    assert rows == [(1, 2), (2, 1), (3, 3)]
    rejected = T.rejected_edge_files(lines).collect()
    assert [(r.file_name, r.first_bad_line) for r in rejected] == [("bad.csv", 2)]
    report = T.parse_error_report(lines).collect()
    assert [(r.file_name, r.reason, r.n_lines) for r in report] == [("bad.csv", "header", 1)]


def test_lenient_pair_lines(spark):
    items = [(1, 1, "2,1"), (1, 2, "1,2,9"), (1, 3, "1,2,"), (1, 4, "3000000000,-1\r"), (1, 5, ""),
             (2, 1, "u,v"), (2, 2, "1, 2"), (2, 3, "4,5")]
    lines = _lines(spark, items, key="run_id")
    pairs = sorted((r.run_id, r.u, r.v) for r in T.read_pairs(lines).collect())
    assert pairs == [(1, -1, 3000000000), (1, 1, 2), (1, 1, 2), (1, 1, 2), (2, 4, 5)]
    bad = {r.run_id: r.first_bad_line for r in T.unreadable_runs(lines).collect()}
    assert bad == {2: 1}
    ingested = T.ingest_matching_files(lines).collect()
    assert sorted(r.run_id for r in ingested) == [1, 1, 1, 1]


def test_line_numbers_survive_split_files(spark, tmp_out):
    path = f"{tmp_out}/edges.csv"
    with open(path, "w") as fh:
        for i in range(20000):
            fh.write(f"{i},{i + 1}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = T.read_text_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((i + 1, f"{i},{i + 1}") for i in range(20000))


def test_edge_and_pair_files_from_paths(spark, tmp_out):
    good, bad = f"{tmp_out}/up/good", f"{tmp_out}/up/bad"
    import os

    os.makedirs(good)
    os.makedirs(bad)
    with open(f"{good}/a.csv", "w") as fh:
        fh.write("1,2\r\n\r\n2,3\r\n3,3\r\n")
    with open(f"{bad}/b.csv", "w") as fh:
        fh.write("1,2\nsrc,dst\n")
    assert sorted(tuple(r)[1:] for r in T.read_edge_files(spark, good).collect()) == [(1, 2), (2, 3), (3, 3)]
    assert T.read_edge_files(spark, bad).count() == 0
    assert sorted(tuple(r)[1:] for r in T.read_pair_files(spark, bad).collect()) == [(1, 2)]
