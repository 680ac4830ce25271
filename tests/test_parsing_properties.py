"""Line grammars checked against a plain-Python parser on generated lines."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from graphmatch.sources import text as T

INT = re.compile(r"[+-]?[0-9]+")
LO, HI = -(2**63), 2**63 - 1


def _fits(s):
    return LO <= int(s) <= HI


def strict(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "empty"
    parts = text.split(",")
    if len(parts) == 2 and all(INT.fullmatch(p) for p in parts) and all(_fits(p) for p in parts):
        return (int(parts[0]), int(parts[1]))
    return None


def lenient(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "empty"
    parts = text.split(",")
    if len(parts) >= 2 and all(INT.fullmatch(p) for p in parts[:2]) and all(_fits(p) for p in parts[:2]):
        a, b = int(parts[0]), int(parts[1])
        return (min(a, b), max(a, b))
    return None


number = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.integers(0, 999).map(lambda n: f"+{n}"),
    st.sampled_from(["", "-", "+", "0x1", "١", " 1", "1 ", "\t2", "1.0", "9223372036854775808"]),
)
line = st.one_of(
    st.builds(lambda a, b: f"{a},{b}", number, number),
    st.builds(lambda a, b, c: f"{a},{b},{c}", number, number, number),
    st.builds(lambda a, b: f"{a},{b}\r", number, number),
    number,
    st.text(alphabet=st.sampled_from(list("0123456789,-+ \r\tab﻿")), max_size=12),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(line, min_size=1, max_size=300))
def test_grammars_match_python(spark, lines):
    # Generated lines stand in for uploaded files; many are malformed on purpose.
    data = [(i, 1, "f", i, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(data, "line_id bigint, graph_id bigint, file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in T.parse_edge_lines(df).collect()}
    for i, text in enumerate(lines):
        want = strict(text)
        row = got[i]
        if want == "empty":
            assert row.empty and row.reason is None, text
        elif want is None:
            assert row.src is None and row.reason is not None, text
        else:
            assert (row.src, row.dst) == want and row.reason is None, text
    pairs = df.withColumnRenamed("graph_id", "run_id")
    got = {r.line_no: r for r in T.parse_pair_lines(pairs).collect()}
    for i, text in enumerate(lines):
        want = lenient(text)
        row = got[i]
        if want == "empty":
            assert row.empty and not row.readable, text
        elif want is None:
            assert not row.readable, text
        else:
            assert row.readable and (row.u, row.v) == want, text
