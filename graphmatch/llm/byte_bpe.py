"""Byte-level BPE encoding with a bitmap rank queue, and decoding.

A text is split by a pattern; in each part, the adjacent pair with the lowest
merge rank is merged, leftmost first, until no pair has a rank.  The queue of
pairs has one bucket of positions per rank and a bitmap of the buckets in use,
three levels deep: finding the lowest rank takes one find-first-set per level.
Merges only mark their neighbours' old entries as stale; those are skipped when
they come up.  A part of a million bytes therefore costs about as much per byte
as a short one.

The tokens are a linked list in numpy arrays.  One list holds all parts that a
batch of texts needs and that are not yet known, so that taking a bucket merges
its pairs in all of them at once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.llm.batches import map_rows, text_groups

#: How the vocabularies' makers split texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a Python process remembers, and the longest among them.
CACHED_WORDS, CACHED_LENGTH = 450_000, 48
#: White space other than single spaces and line ends; a text without it splits safely before each of them.
_UNEVEN_SPACE = re.compile(r"\s\s|[^\S \n]")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _key(part: str) -> str:
    """What a part is remembered under: a word without the space before it, any other part with one more."""
    return part[1:] if part[0] == " " and part[1:] and not part[1].isspace() else " " + part


class RankQueue:
    """Buckets of entries by rank; a bitmap finds the lowest rank in use."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list] = {}
        self.low = [0] * ((n_ranks >> 6) + 1)
        self.middle = [0] * ((n_ranks >> 12) + 1)
        self.top = 0

    def bucket(self, rank: int) -> list:
        """The bucket of ``rank``, marked as in use; the caller adds an entry."""
        found = self.buckets.get(rank)
        if found is None:
            found = self.buckets[rank] = []
            self.low[rank >> 6] |= 1 << (rank & 63)
            self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)
        return found

    def lowest(self) -> int:
        i = (self.top & -self.top).bit_length() - 1
        word = self.middle[i]
        i = i << 6 | (word & -word).bit_length() - 1
        word = self.low[i]
        return i << 6 | (word & -word).bit_length() - 1

    def take(self, rank: int) -> list:
        """Remove and return the bucket of ``rank``."""
        i = rank >> 6
        self.low[i] ^= 1 << (rank & 63)
        if not self.low[i]:
            self.middle[i >> 6] ^= 1 << (i & 63)
            if not self.middle[i >> 6]:
                self.top ^= 1 << (i >> 6)
        return self.buckets.pop(rank)


NO_RANK = np.int64(1) << 40


class ByteBpe:
    """Encodes with one vocabulary."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(path)
        self.n_ranks = max(self.ranks.values(), default=0) + 1
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            self.ranks[token[:i]] << 32 | self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.pair_keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.pair_ranks = np.array([*(pairs[k] for k in sorted(pairs)), NO_RANK])
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def merge_one(self, part: bytes) -> list[int]:
        """Token ids of one part, one merge at a time."""
        rank_of, queue, n = self.ranks.get, RankQueue(self.n_ranks), len(part)
        after, before, pair = list(range(1, n + 1)), list(range(-1, n - 1)), [-1] * n

        def look(i: int, end: int) -> None:
            rank = rank_of(part[i:end])
            pair[i] = -1 if rank is None else rank
            if rank is not None:
                heappush(queue.bucket(rank), i)

        for i in range(n - 1):
            look(i, i + 2)
        while queue.top:
            rank = queue.lowest()
            bucket = queue.buckets[rank]
            i = heappop(bucket)
            if not bucket:
                queue.take(rank)
            if pair[i] != rank:
                continue  # stale
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = pair[i] = -1
            if end < n:
                before[end] = i
                look(i, after[end])
            if before[i] >= 0:
                look(before[i], end)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[part[i : after[i]]])
            i = after[i]
        return ids

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """Token ids of many parts as 32-bit numbers, merging each rank's pairs in all of them at once.

        That order differs from one merge at a time only where a merge opens a
        pair of a lower rank; the few parts in which that happens are redone.
        """
        if not parts:
            return []
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum(sizes) - sizes
        n = int(sizes.sum())
        token = np.append(self.bytes[np.frombuffer(b"".join(parts), np.uint8)], 0)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        first = np.zeros(n + 1, bool)  # a part begins here, so nothing joins it from the left
        first[starts], first[n] = True, True
        alive = np.ones(n, bool)
        pair = np.full(n + 1, NO_RANK)
        queue, redo = RankQueue(self.n_ranks), set()

        def look(at: np.ndarray) -> np.ndarray:
            right = after[at]
            keys = token[at] << 32 | token[right]
            slot = np.searchsorted(self.pair_keys, keys)
            ranks = np.where((self.pair_keys[slot] == keys) & ~first[right], self.pair_ranks[slot], NO_RANK)
            pair[at] = ranks
            order = np.argsort(ranks, kind="stable")
            order = order[: np.searchsorted(ranks[order], NO_RANK)]
            if len(order):
                ordered = ranks[order]
                cuts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
                at_sorted, edges = at[order], [0, *cuts.tolist(), len(order)]
                for rank, i, j in zip(ordered[edges[:-1]].tolist(), edges, edges[1:]):
                    queue.bucket(rank).append(at_sorted[i:j])
            return ranks

        look(np.arange(n))
        while queue.top:
            rank = queue.lowest()
            entries = queue.take(rank)
            at = entries[0] if len(entries) == 1 else np.unique(np.concatenate(entries))
            at = at[pair[at] == rank]  # the others are stale
            if not len(at):
                continue
            if len(at) > 1:
                at = np.unique(at)
                chained = np.append(False, after[at[:-1]] == at[1:])
                if chained.any():  # of pairs that overlap, every second one merges
                    index = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(chained, 0, index))
                    at = at[(index - run) % 2 == 0]
            gone = after[at]
            token[at], after[at] = rank, after[gone]
            before[after[gone]] = at
            alive[gone], pair[gone] = False, NO_RANK
            touched = np.concatenate([at, before[at[~first[at]]]])
            lower = look(touched) < rank
            if lower.any():
                redo.update(np.searchsorted(starts, touched[lower], "right").tolist())
        ends = np.cumsum(np.add.reduceat(alive, starts, dtype=np.int64)) * 4
        ids, ends = token[:n][alive].astype(np.int32).tobytes(), ends.tolist()
        coded = [ids[i:j] for i, j in zip([0, *ends], ends)]
        for i in redo:
            coded[i - 1] = np.array(self.merge_one(parts[i - 1]), np.int32).tobytes()
        return coded

    def _encode_parts(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts that are split by the pattern."""
        split = [list(map(_key, parts)) for parts in map(self.split, texts)]
        known = self.known
        fresh = list(set().union(*split).difference(known))
        data = [(key[1:] if key[0] == " " else " " + key).encode() for key in fresh]
        whole = [self.ranks.get(d) for d in data]
        merged = iter(self.merge([d for d, rank in zip(data, whole) if rank is None]))
        for key, rank in zip(fresh, whole):
            known[key] = next(merged) if rank is None else rank.to_bytes(4, "little")
        return [known[keys[0]] if len(keys) == 1 else b"".join(map(known.__getitem__, keys)) for keys in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _forget(self) -> None:
        """Drop long keys, and the latest ones beyond the limit: frequent words come up early."""
        known = self.known
        for key in [key for key in islice(reversed(known), len(known) - self.kept) if len(key) > CACHED_LENGTH]:
            del known[key]
        while len(known) > CACHED_WORDS:
            known.popitem()
        self.kept = len(known)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as 32-bit numbers.

        No part of a split text runs from another character into white space.
        A text with single spaces and line ends only is therefore looked up word
        by word, each with the space before it; other texts are split as a whole.
        """
        even = [not _UNEVEN_SPACE.search(text) for text in texts]
        spaced = [text.replace("\n", " \n").split(" ") if e else [] for text, e in zip(texts, even)]
        firsts = [words.pop(0) if e else text for text, words, e in zip(texts, spaced, even)]
        fresh = list(set().union(*spaced).difference(self.known))
        coded = self._encode_parts(firsts + [word if word[:1] == "\n" else " " + word for word in fresh])
        known = self.known
        known.update(zip(fresh, coded[len(firsts) :]))
        out = [np.frombuffer(b"".join([first, *map(known.__getitem__, words)]), np.int32) for first, words in zip(coded, spaced)]
        self._forget()
        return out


@lru_cache(maxsize=1)
def load(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The vocabulary of this Python process, kept from task to task."""
    return ByteBpe(path, pattern)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs (doc_id, text)``; ``ids`` is an array of token ids.

    With ``decode``, ``decoded`` holds the bytes that the ids stand for, made from the ids
    alone with the same copy of the vocabulary.  Null and empty texts have no ids, rows that repeat
    or lack an id are encoded like others, and an empty table gives no rows.
    ``ranks_path`` must name the same file on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path, pattern)
        for batch in batches:
            at = 0
            for texts in text_groups(batch["text"]):
                coded = bpe.encode(texts)
                ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
                made = {"doc_id": batch["doc_id"].slice(at, len(texts)), "ids": pa.ListArray.from_arrays(ends, np.concatenate(coded))}
                if decode:
                    made["decoded"] = pa.array(map(bpe.decode, coded), pa.binary())
                yield pa.record_batch(made)
                at += len(texts)

    schema = "doc_id bigint, ids array<int>" + (", decoded binary" if decode else "")
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded (doc_id, ids)`` with the bytes that the ids stand for, as ``decoded``.

    Null ids decode to nothing; an id outside the vocabulary is an error.
    """

    def make():
        bpe = load(ranks_path)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [bpe.decode(x.values.to_numpy()) if x.is_valid else b"" for x in batch["ids"]]
            return pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(texts, pa.binary())})

        return apply

    return map_rows(encoded.select("doc_id", "ids"), make, "doc_id bigint, ids array<int>, decoded binary")
