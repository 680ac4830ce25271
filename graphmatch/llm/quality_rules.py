"""Quality rules as a cascade that stops at the first rule a text breaks.

Every text is measured and held to two base rules.  Texts that pass meet the
further rules one after the other.  A document is kept if it breaks none, so the
order changes the cost, not the result: each rule is first timed on a sample of
the documents, and the rules run in descending order of texts rejected per
second.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.llm.batches import free_name, map_rows

#: Documents that the rules are timed on, about.
SAMPLE_ROWS = 2_000
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Text:
    """A text and its measures.  Words are runs without ASCII white space."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.words = self.text.encode().split()
        self.n_words = len(self.words)
        self.word_chars = len(b"".join(self.words).decode())
        self.n_symbols = sum(map(self.text.count, SYMBOLS))
        self.n_dup_lines = self._dup_lines()
        self.n_repeat_words = self._repeat_words()

    def _dup_lines(self) -> int:
        lines = self.text.split("\n")
        if len(lines) == len(set(lines)):
            return 0
        lines = [line for line in lines if line.encode().split()]
        return len(lines) - len(set(lines))

    def _repeat_words(self) -> int:
        """Words that lie in a window of three words which occurs more than once."""
        n = self.n_words
        if n < 4:
            return 0
        numbers: dict[bytes, int] = {}
        code = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, n)
        pairs = code[:-2] * len(numbers) + code[1:-1]
        if len(numbers) > 2_000_000:  # the product of three would overflow
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, at, copies = np.unique(pairs * len(numbers) + code[2:], return_inverse=True, return_counts=True)
        twice = np.flatnonzero(copies[at] > 1)
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[twice + shift] = True
        return int(covered.sum())

    @property
    def base_failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > 50 * self.n_words


@dataclass(frozen=True)
class Rule:
    """A named test; ``breaks`` says whether a text is to be rejected."""

    name: str
    breaks: Callable[[Text], bool]


RULES = (
    Rule("word_length", lambda t: not 2 <= t.word_chars / t.n_words <= 15),
    Rule("symbols", lambda t: t.n_symbols > 0.1 * t.n_words),
    Rule("copied_lines", lambda t: t.n_dup_lines > 0.5 * (t.text.count("\n") + 1)),
    Rule("capitals", lambda t: sum(map(str.isupper, t.text.split())) > 0.3 * t.n_words),
    Rule("compressible", lambda t: len(zlib.compress(t.text.encode(), 1)) < 0.1 * len(t.text)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by texts rejected per second on a sample of ``docs (text)``, best first."""

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
            for value in batch["text"]:
                text = Text(value.as_py())
                if text.base_failed:
                    continue
                for i, rule in enumerate(rules):
                    began = perf_counter()
                    rejected[i] += bool(rule.breaks(text))
                    seconds[i] += perf_counter() - began
            return pa.record_batch({"rule": np.arange(len(rules)), "seconds": seconds, "rejected": rejected})

        return apply

    total = docs.count()
    sample = docs.select(F.col("text").cast("string")).sample(fraction=min(1.0, sample_rows / max(total, 1)), seed=7)
    measured = map_rows(sample, make, "rule bigint, seconds double, rejected bigint")
    rates = {r.rule: r.rate for r in measured.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()}
    return sorted(rules, key=lambda r: -(rates.get(rules.index(r)) or 0))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    All columns stay; existing ones of these names are replaced.  A null text
    has no words and fails the base rules, like an empty one.
    """
    docs = docs.drop(*MEASURES, "base_failed", "kept")
    text_column = free_name(docs, "judged_text")
    ordered = order_rules(docs, rules, sample_rows)

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for value in batch[text_column]:
                text = Text(value.as_py())
                failed = text.base_failed
                kept = not failed and not any(rule.breaks(text) for rule in ordered)
                rows.append((*(getattr(text, m) for m in MEASURES), failed, kept))
            columns = {name: batch[name] for name in batch.schema.names if name != text_column}
            return pa.record_batch({**columns, **{n: pa.array(c) for n, c in zip((*MEASURES, "base_failed", "kept"), zip(*rows))}})

        return apply

    schema = docs.select("*", *(F.lit(0).cast("bigint").alias(m) for m in MEASURES), F.lit(True).alias("base_failed"), F.lit(True).alias("kept")).schema
    return map_rows(docs.withColumn(text_column, F.col("text").cast("string")), make, schema)
