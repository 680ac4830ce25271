"""Packing documents into fixed-length token sequences.

Documents are tokenized and placed online by the sum-of-squares rule (Csirik et
al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).  Per task, an
array counts the partly filled windows at every fill level, and each document
goes to the level that keeps the sum of the squared counts smallest.  That keeps
a few windows open at many levels, so a close fit is usually at hand.

Documents longer than a window first fill windows of their own; their remainder
is placed like any other.  Windows still open at the end of a partition are
joined end to end and cut into full windows, and the last tokens into powers of
two, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphmatch.llm.batches import text_groups

WINDOW = 4096
END_ID = 2
#: Words whose token ids a Python process remembers, and the longest word among them.
CACHED_WORDS, CACHED_LENGTH = 800_000, 64
#: Characters that are encoded at once.
GROUP_LENGTH = 1 << 20

#: One piece of a document: where it starts there, and where it lies in its sequence.
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, word by word.

    Made for tokenizers that drop white space and ignore case, and whose
    vocabulary marks word ends with ``</w>``: there the ids of a text are those
    of its words in order.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.cached_words = CACHED_WORDS

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words.

        Letters and the punctuation after them are always separate tokens.  All
        new words of letters only are encoded in one go and cut at the word ends.
        """
        known = self.known
        stems = [w.rstrip(punctuation) for w in words]
        fresh = list({s for s in stems if s.isalpha()}.difference(known))
        ids = self._ids(" ".join(fresh))
        data, cuts = ids.tobytes(), ((np.flatnonzero(self.is_end[ids]) + 1) * 4).tolist()
        if len(cuts) == len(fresh):
            known.update((s, data[i:j]) for s, i, j in zip(fresh, [0, *cuts], cuts))
        for word, stem in zip(words, stems):
            if word in known:
                continue
            if stem not in known or not stem.isalpha():
                known[word] = self._ids(word).tobytes()
                continue
            mark = word[len(stem) :]
            if mark not in known:
                known[mark] = self._ids(mark).tobytes()
            known[word] = known[stem] + known[mark]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.cached_words:
            self.known = {}
        # Lower-casing A-Z beforehand changes no id and leaves fewer words to learn.
        split = [t.encode().lower().decode().replace("\n", " ").split(" ") for t in texts]
        fresh = list(set().union(*split).difference(self.known))
        self._learn(fresh)
        coded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in fresh:
            if len(word) > CACHED_LENGTH:
                self.known.pop(word)
        return coded


@lru_cache(maxsize=1)
def load(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, kept from task to task."""
    return WordTokenizer(path)


class OpenWindows:
    """Partly filled windows by fill level, and the sum-of-squares choice among them."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)  # windows at each level; none are kept at 0 and when full
        self.at: dict[int, list[list]] = {}

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece into a window; return the window's pieces if that filled it."""
        rest = self.window - size
        # Moving a window from level h to h + size changes the sum by 2 (counts[h + size] - counts[h] + 1).
        change = self.counts[size:] - self.counts[: rest + 1] + 1
        change[self.counts[: rest + 1] == 0] = np.iinfo(np.int64).max
        if rest:
            change[rest] -= self.counts[rest] > 0  # a full window leaves the array
        change[0] = self.counts[size] if rest else -1  # a new window
        level = int(change.argmin())
        pieces = self.at[level].pop() if level else []
        pieces.append(piece)
        if level:
            self.counts[level] -= 1
        if level + size == self.window:
            return pieces
        self.counts[level + size] += 1
        self.at.setdefault(level + size, []).append(pieces)
        return None

    def leftovers(self) -> Iterator[tuple]:
        for level in sorted(self.at, reverse=True):
            for pieces in self.at[level]:
                yield from pieces


def _cut(pieces: Iterator[tuple], total: int, window: int) -> Iterator[list]:
    """Sequences over pieces joined end to end: full windows, then powers of two."""
    queue = deque(pieces)
    while total:
        room = min(window, 1 << (total.bit_length() - 1)) if total < window else window
        total -= room
        sequence = []
        while room:
            doc, start, ids, tokens = queue.popleft()
            take = min(room, len(ids) // 4)
            sequence.append((doc, start, ids[: 4 * take], tokens))
            if 4 * take < len(ids):
                queue.appendleft((doc, start + take, ids[4 * take :], tokens))
            room -= take
        yield sequence


def _table(sequences: list[list], first: int) -> pa.RecordBatch:
    rows = []
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for doc, start, ids, tokens in pieces:
            rows.append((doc, start, len(ids) // 4, ids, tokens, number, offset))
            offset += len(ids) // 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Pieces of all ``docs (doc_id, text)`` in sequences of at most ``window`` tokens.

    ``ids`` holds a piece's token ids as little-endian 32-bit numbers; every
    document ends with ``end_id``, so a null or empty text is that one token.
    Each token lies in exactly one piece.  Rows are packed where they are read,
    without a shuffle: rows that repeat or lack a ``doc_id`` are packed like
    others, and an empty table gives none.  ``tokenizer_path`` must name the same file on
    every machine.  ``cached_words`` bounds the words that each Python process remembers,
    about 200 bytes each; fewer take less memory and more time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, windows = load(tokenizer_path), OpenWindows(window)
        tokenizer.cached_words = cached_words
        done: list[list] = []
        size, number = 0, TaskContext.get().partitionId() << 33
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            coded = (ids for texts in text_groups(batch["text"], GROUP_LENGTH) for ids in tokenizer.encode(texts))
            for doc, ids in zip(batch["doc_id"].to_pylist(), coded):
                ids += end
                tokens = len(ids) // 4
                for start in range(0, tokens, window):
                    part = ids[4 * start : 4 * (start + window)]
                    full = windows.place((doc, start, part, tokens), len(part) // 4)
                    if full:
                        done.append(full)
                        size += 1
                if size >= 256:
                    yield _table(done, number)
                    number, size, done = number + size, 0, []
        left = list(windows.leftovers())
        done += _cut(left, sum(len(p[2]) // 4 for p in left), window)
        for i in range(0, len(done), 256):
            yield _table(done[i : i + 256], number + i)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
