"""Parsing of uploaded text lines into typed ids, as column expressions.

Two grammars are used, matching the two readers of the original tool:

* strict edge lines: exactly two optionally signed ASCII decimal integers that
  fit in a signed 64-bit integer, joined by one comma, with nothing else;
* lenient pair lines (matching files): split on commas, the first two fields
  must be such integers and any further fields are ignored.

Both first drop one trailing carriage return, and both treat a line that is
empty after that as absent rather than bad.  Validation is done with ``rlike``
before casting, because Spark's string-to-integer cast would silently trim
whitespace; ``try_cast`` then rejects numbers beyond 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One optionally signed ASCII decimal integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A strict edge line: two such integers joined by one comma.
EDGE_LINE_PATTERN = r"^[+-]?[0-9]+,[+-]?[0-9]+\z"
# Longer lines without any comma are reported as junk.
JUNK_LENGTH = 256

# Quarantine reasons, in the order they are tested.
REASON_BOM = "byte_order_mark"
REASON_HEADER = "header"
REASON_JUNK = "junk"
REASON_WHITESPACE = "whitespace"
REASON_NON_ASCII = "non_ascii"
REASON_FIELD_COUNT = "field_count"
REASON_EMPTY_FIELD = "empty_field"
REASON_NOT_INTEGER = "not_integer"
REASON_OVERFLOW = "overflow"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files read with LF splitting)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def to_long(text: Column) -> Column:
    """Integer text to BIGINT, null when it does not fit in 64 bits."""
    return text.try_cast("bigint")


def first_field(text: Column) -> Column:
    return F.substring_index(text, ",", 1)


def second_field(text: Column) -> Column:
    return F.substring_index(F.substring_index(text, ",", 2), ",", -1)


def strict_edge_fields(line: Column) -> Column:
    """Struct ``(empty, src, dst, reason)`` for one raw edge-file line.

    ``reason`` is null for a good line and for an empty one; ``src``/``dst``
    are set only for good lines.  Only lines of the right shape are cast, and
    fields are cut with plain string functions, so long junk lines cost one
    failed pattern match.
    """
    text = strip_cr(line)
    shaped = text.rlike(EDGE_LINE_PATTERN)
    first = F.when(shaped, to_long(first_field(text)))
    second = F.when(shaped, to_long(F.substring_index(text, ",", -1)))
    good = shaped & first.isNotNull() & second.isNotNull()
    n_commas = F.length(text) - F.length(F.regexp_replace(text, ",", ""))
    reason = (
        F.when(text == "", F.lit(None))
        .when(good, F.lit(None))
        .when(text.startswith("\ufeff"), F.lit(REASON_BOM))
        .when(text.rlike(r"^[A-Za-z_][A-Za-z_0-9]*,[A-Za-z_][A-Za-z_0-9]*\z"), F.lit(REASON_HEADER))
        .when(text.rlike(r"\s"), F.lit(REASON_WHITESPACE))
        .when(text.rlike(r"[^\x00-\x7F]"), F.lit(REASON_NON_ASCII))
        .when((n_commas == 0) & (F.length(text) > JUNK_LENGTH), F.lit(REASON_JUNK))
        .when(n_commas != 1, F.lit(REASON_FIELD_COUNT))
        .when((first_field(text) == "") | (F.substring_index(text, ",", -1) == ""), F.lit(REASON_EMPTY_FIELD))
        .when(~shaped, F.lit(REASON_NOT_INTEGER))
        .otherwise(F.lit(REASON_OVERFLOW))
    )
    return F.struct(
        (text == "").alias("empty"),
        F.when(good, first).alias("src"),
        F.when(good, second).alias("dst"),
        reason.alias("reason"),
    )


def lenient_pair_fields(line: Column) -> Column:
    """Struct ``(empty, a, b, readable)`` for one raw matching-file line."""
    text = strip_cr(line)
    f1 = first_field(text)
    f2 = second_field(text)
    shaped = text.contains(",") & f1.rlike(INTEGER_PATTERN) & f2.rlike(INTEGER_PATTERN)
    a = F.when(shaped, to_long(f1))
    b = F.when(shaped, to_long(f2))
    readable = shaped & a.isNotNull() & b.isNotNull()
    return F.struct(
        (text == "").alias("empty"),
        F.when(readable, a).alias("a"),
        F.when(readable, b).alias("b"),
        ((text != "") & readable).alias("readable"),
    )
