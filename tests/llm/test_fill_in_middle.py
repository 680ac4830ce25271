"""Rearranged texts against the rule written with plain strings, and rebuilt exactly."""

import hashlib
import random

import pytest

from graphmatch.llm import fill_in_middle as fim

random.seed(8)
# Invented texts: empty, with markers, beyond one frame, and of several alphabets.
TEXTS = [None, "", "a", "has <S> inside", "<", "<<P", "x" * 70, *("".join(random.choices("aé🙂一 <>PSM\n", k=n)) for n in [1, 2, 5, 9, 30] * 12)]
TEXTS = [t if t is None or "<M>" not in t else "plain" for t in TEXTS]


def by_plain_strings(doc_id, text):
    drawn = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    i, j = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    if h[3] % 100 < 20:
        return "spm", i, j - i, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", i, j - i, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_rebuilt(spark):
    texts = [*TEXTS, "0123456789é" * 40_000]  # the last one fills several frames
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(2, "a", "clash"), (None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    made = fim.fill_in_middle(docs)
    outputs = {row.doc_id: row.text for row in fim.read_frames(made).collect()}
    found = fim.add_restored_digest(made).collect()
    assert len(found) == len(rows) and {row.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        form, prefix, middle, output = by_plain_strings("" if row.doc_id is None else row.doc_id, text)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(text), form, prefix, middle)
        assert outputs[row.doc_id] == output and row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert fim.add_restored_digest(fim.fill_in_middle(docs.limit(0))).count() == 0


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_pair_of_cuts_in_small_frames(monkeypatch, form):
    monkeypatch.setattr(fim, "FRAME", 4)
    text = "abcdé🙂ghijk<lm"
    framed = fim.FramedText.of(text)
    for i in range(len(text) + 1):
        for j in range(i, len(text) + 1):
            output = fim.FramedText(fim.rearrange(framed, form, i, j).stored())
            spans = fim.original_spans(output, form)
            assert output.digest(*spans) == hashlib.sha256(text.encode()).hexdigest()
            assert [b - a for a, b in spans] == [i, j - i, len(text) - j]
    moved = fim.rearrange(framed, form, 4, 8)
    assert framed.frames[1] in moved.frames and framed.frames[2] in moved.frames  # not compressed again
