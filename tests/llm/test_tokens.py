"""Encoding, decoding and packing against the public tokenizer libraries."""

import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from graphmatch.llm import byte_bpe, packing
from graphmatch.llm.batches import tokenizer_file

random.seed(3)
ALPHABETS = ["ab", "aàé ", "the and", "一字漢 .", " \n\t'sx12", "🙂á", "a　 b\n!", "a\x1c !b", "'re<|endoftext|>ÀΣσ́"]
# Invented texts: every alphabet at several lengths, one long word and one long run of spaces.
TEXTS = [None, "", " ", *("".join(random.choices(a, k=n)) for a in ALPHABETS for n in (1, 6, 70, 2000)), "abcde" * 9000, " " * 5000]


@pytest.fixture
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, None, "clash"), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string")


def test_bpe_matches_tiktoken_and_decodes_back(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text) and bytes(row.decoded).decode() == text
    in_one_pass = byte_bpe.encode_texts(docs, path, decode=True).collect()
    assert sorted(map(tuple, in_one_pass), key=str) == sorted(map(tuple, rows), key=str)
    assert byte_bpe.encode_texts(docs.limit(0), path, decode=True).count() == 0


def test_one_merge_at_a_time_gives_the_same():
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    parts = [t.encode() for t in TEXTS if t and t.encode() not in bpe.ranks]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in bpe.merge(parts)] == [bpe.merge_one(p) for p in parts]


@pytest.mark.parametrize("window", [16, 4096])
def test_packing_keeps_every_token_once(docs, window):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path, window).toPandas()
    for doc, rows in pieces[pieces.doc_id > 0].groupby("doc_id"):
        rows = rows.sort_values("start")
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == tokenizer.encode(TEXTS[int(doc)], add_special_tokens=False).ids + [packing.END_ID]
        assert (rows.start == rows.length.cumsum() - rows.length).all() and (rows.doc_tokens == len(ids)).all()
    for _, rows in pieces.groupby("sequence_id"):
        rows, total = rows.sort_values("offset"), rows.length.sum()
        assert (rows.offset == rows.length.cumsum() - rows.length).all()
        assert total == window or total < window and total & (total - 1) == 0
    assert (pieces.doc_id == 0).sum() == 2  # repeated rows are packed each
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_sum_of_squares_prefers_what_evens_out_the_levels():
    windows = packing.OpenWindows(10)
    for size in (6, 6, 3):
        assert windows.place(("doc", 0, b"", 0), size) is None
    assert windows.counts.tolist() == [0, 0, 0, 0, 0, 0, 1, 0, 0, 1, 0]  # 3 joined one of the two windows at 6
    assert len(windows.place(("doc", 0, b"", 0), 4)) == 2  # and 4 fills the other
