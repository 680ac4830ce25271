"""Rearranging texts so that a language model learns to fill in the middle.

A text is cut at two places, and the part between them moves to the end, behind markers
(Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022).

Texts are kept as independent zstandard frames with the cumulative number of characters
at each frame's end, so any range of characters is found without reading what lies before it.
Only the frames that a cut goes through are decompressed to rearrange a text; the
others move as they are.  Digests read one frame after the other.  The joined
frames are an ordinary zstandard file.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.llm.batches import map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters in a frame.
FRAME = 1 << 16
#: Percentages of texts that are rearranged, and of those, with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

FRAMES = "struct<data: binary, byte_ends: array<bigint>, char_ends: array<bigint>>"
_FRAMES = pa.struct([("data", pa.binary()), ("byte_ends", pa.list_(pa.int64())), ("char_ends", pa.list_(pa.int64()))])
_compress = zstandard.ZstdCompressor(level=1).compress
_decompress = zstandard.ZstdDecompressor().decompress


class FramedText:
    """A text as compressed frames, which can be read by ranges of characters and appended to."""

    def __init__(self, stored: dict | None = None):
        stored = stored or {"data": b"", "byte_ends": [], "char_ends": []}
        data, starts = stored["data"], [0, *stored["byte_ends"]]
        self.frames = [data[i:j] for i, j in zip(starts, starts[1:])]
        self.ends: list[int] = list(stored["char_ends"])
        self.waiting: list[str] = []
        self.read_last = (-1, "")

    @classmethod
    def of(cls, text: str) -> FramedText:
        framed = cls()
        framed.append(text)
        return framed.finish()

    def append(self, text: str) -> None:
        self.waiting.append(text)
        if sum(map(len, self.waiting)) >= FRAME:
            self.finish()

    def finish(self) -> FramedText:
        """Compress what was appended since the last frame."""
        text = "".join(self.waiting)
        self.waiting = []
        for start in range(0, len(text), FRAME):
            part = text[start : start + FRAME]
            self._add(_compress(part.encode()), len(part))
        return self

    def _add(self, frame: bytes, chars: int) -> None:
        self.frames.append(frame)
        self.ends.append(chars + (self.ends[-1] if self.ends else 0))

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def frame(self, number: int) -> str:
        if self.read_last[0] != number:
            self.read_last = number, _decompress(self.frames[number]).decode()
        return self.read_last[1]

    def ranges(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Frames that hold characters ``start`` to ``end``, with the first and last place inside each."""
        number = bisect_right(self.ends, start)
        while start < end:
            begin = self.ends[number - 1] if number else 0
            stop = min(end, self.ends[number])
            yield number, start - begin, stop - begin
            start, number = stop, number + 1

    def append_range(self, other: FramedText, start: int, end: int) -> None:
        """Append characters of another text; frames that lie in the range as a whole are not decompressed."""
        for number, i, j in other.ranges(start, end):
            size = other.ends[number] - (other.ends[number - 1] if number else 0)
            if j - i == size == FRAME:
                self.finish()
                self._add(other.frames[number], size)
            else:
                self.append(other.frame(number)[i:j])

    def find(self, marker: str, start: int) -> int:
        """Place of the first ``marker`` at or after ``start``, which may lie across frames."""
        before = ""
        for number, i, j in self.ranges(start, len(self)):
            part = before + self.frame(number)[i:j]
            if (at := part.find(marker)) >= 0:
                return start - len(before) + at
            before = part[1 - len(marker) :]
            start += j - i
        raise ValueError(f"no {marker} in the text")

    def digest(self, *spans: tuple[int, int]) -> str:
        """Hexadecimal SHA-256 of ranges one after the other, by default of the whole text."""
        digest = hashlib.sha256()
        for start, end in spans or [(0, len(self))]:
            for number, i, j in self.ranges(start, end):
                digest.update(self.frame(number)[i:j].encode())
        return digest.hexdigest()

    def stored(self) -> dict:
        ends, total = [], 0
        for frame in self.frames:
            total += len(frame)
            ends.append(total)
        return {"data": b"".join(self.frames), "byte_ends": ends, "char_ends": self.ends}


def choose(doc_id: int | None, text: str, seed: int) -> tuple[str, int, int]:
    """Form of a text, ``plain``, ``psm`` or ``spm``, and where its prefix and its middle end."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, form, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or form % 100 >= REARRANGED or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", 0, 0
    cuts = first % (len(text) + 1), second % (len(text) + 1)
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", min(cuts), max(cuts)


def rearrange(text: FramedText, form: str, prefix_end: int, middle_end: int) -> FramedText:
    """The training text of a form: markers, each before its part."""
    prefix, suffix = (PREFIX, 0, prefix_end), (SUFFIX, middle_end, len(text))
    parts = {"plain": [("", 0, len(text))], "psm": [prefix, suffix], "spm": [suffix, prefix]}[form]
    output = FramedText()
    for marker, start, end in parts + ([] if form == "plain" else [(MIDDLE, prefix_end, middle_end)]):
        output.append(marker)
        output.append_range(text, start, end)
    return output.finish()


def original_spans(output: FramedText, form: str) -> list[tuple[int, int]]:
    """Where the prefix, the middle and the suffix lie in a training text, found by its markers."""
    if form == "plain":
        return [(0, len(output))]
    second = output.find(SUFFIX if form == "psm" else PREFIX, len(PREFIX))
    last = output.find(MIDDLE, second + len(SUFFIX))
    one, two, middle = (len(PREFIX), second), (second + len(PREFIX), last), (last + len(MIDDLE), len(output))
    return [one, middle, two] if form == "psm" else [two, middle, one]


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256)`` for every row of ``docs (doc_id, text)``.

    ``n`` counts code points and ``output`` holds the training text as frames, which
    ``read_frames`` turns into a string.  A null text is treated as empty; empty texts and texts that
    contain a marker stay as they are, as form ``plain`` with null lengths.  The cuts depend on the
    id and the length alone, so rows that repeat an id with the same text give the same output; rows without
    an id share one draw.  An empty table gives no rows, and other columns are left out.
    """

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                form, i, j = choose(doc_id, text, seed)
                output = rearrange(FramedText.of(text), form, i, j)
                lengths = (None, None) if form == "plain" else (i, j - i)
                rows.append((doc_id, len(text), form, *lengths, output.stored(), output.digest()))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), _FRAMES, pa.string()]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        return apply

    schema = f"doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output {FRAMES}, output_sha256 string"
    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), make, schema)


def add_restored_digest(transformed: DataFrame) -> DataFrame:
    """``transformed`` without ``output``, and with the SHA-256 of the original text rebuilt from it and ``form``."""
    kept = [c for c in transformed.columns if c not in ("output", "restored_sha256")]

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            digests = []
            for stored, form in zip(batch["output"], batch["form"].to_pylist()):
                output = FramedText(stored.as_py())
                digests.append(output.digest(*original_spans(output, form)))
            return pa.record_batch([*(batch[c] for c in kept), pa.array(digests, pa.string())], names=[*kept, "restored_sha256"])

        return apply

    schema = ", ".join(f"`{c}` {kind}" for c, kind in transformed.select(*kept).dtypes)
    return map_rows(transformed, make, f"{schema}, restored_sha256 string")


def read_frames(rows: DataFrame, key: str = "doc_id", frames: str = "output") -> DataFrame:
    """``(key, text)``: the texts that a column of frames holds."""

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            framed = (FramedText(stored.as_py()) for stored in batch[frames])
            texts = ["".join(map(text.frame, range(len(text.frames)))) for text in framed]
            return pa.record_batch({key: batch[key], "text": pa.array(texts, pa.string())})

        return apply

    return map_rows(rows.select(key, frames), make, f"`{key}` {dict(rows.dtypes)[key]}, text string")
