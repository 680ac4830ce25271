"""The quality model on held-out rows, and the rules against plain counts."""

import random
import re

from pyspark.sql import functions as F

from graphmatch.llm import quality_model, quality_rules
from graphmatch.sources.tables import read_table


def test_model_tells_held_out_documents_apart(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    weights = quality_model.train_on_labels(docs, labels)
    scored = quality_model.score_texts(docs, weights)
    assert scored.columns == [*docs.columns, "score"] and scored.count() == docs.count()
    rows = scored.join(labels, "doc_id").where(quality_model.is_held_out(F.col("doc_id"))).collect()
    for quality in (0, 1):
        of = [r for r in rows if r.quality == quality]
        assert sum((r.score >= 0.5) == bool(quality) for r in of) >= 0.9 * len(of) > 0


def test_model_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 9.0), (None, "some text", 9.0)], "doc_id bigint, text string, score double")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    weights = quality_model.train_on_labels(docs, none)
    assert [r.score for r in quality_model.score_texts(docs, weights).collect()] == [0.5, 0.5]
    assert quality_model.score_texts(docs.limit(0), weights).count() == 0


def plain_measures(text):
    words, at = re.findall(r"[^\x20\x09-\x0D]+", text), {}
    for i in range(len(words) - 2):
        at.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + j for places in at.values() if len(places) > 1 for i in places for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rules_and_measures(spark):
    random.seed(2)
    texts = ["", "a b c a b c", "\x0b é　ü \x85", "x\n\nx\n \nx"]
    texts += ["".join(random.choices("ab é#\n\t|", k=n)) for n in (10, 100, 3000) for _ in range(5)]
    prose = " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(90))
    texts += [prose, prose.upper(), prose.replace(" ", "** "), "\n".join([prose, *["one line"] * 8])]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate([*texts, None])], "doc_id bigint, text string, kept int")
    rows = quality_rules.judge(docs).orderBy("doc_id").collect()
    for text, row in zip([*texts, ""], rows):
        n, *_, repeated = want = plain_measures(text)
        assert tuple(row[m] for m in quality_rules.MEASURES) == want
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n) and not (row.kept and row.base_failed)
    assert [r.kept for r in rows[-5:]] == [True, False, False, False, False]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_order_of_rules_does_not_change_the_verdict(spark):
    docs = spark.createDataFrame([(i, f"{'word%d ' * 60}{'| ' * (i % 9)}" % tuple(range(60))) for i in range(40)], "doc_id bigint, text string")
    verdicts = [
        quality_rules.judge(docs, rules, sample_rows=n).where("kept").count()
        for rules in (quality_rules.RULES, quality_rules.RULES[::-1])
        for n in (0, 40)
    ]
    assert len(set(verdicts)) == 1 and 0 < verdicts[0] < 40
