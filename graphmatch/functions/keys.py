"""Pair orientation and the seeded scores that order candidate edges.

Both matching algorithms order candidates by an md5 score of a seeded string,
which makes results reproducible whatever the partitioning or row order (unlike
``rand()``, whose values depend on the partition a row lands in):

* greedy tie-break: lowercase hex md5 of ``'<seed>:<u>:<v>'``;
* randomized round ``r``: lowercase hex md5 of ``'<seed>:<r>:<u>:<v>'``;

with ids written in decimal.  ``score_key`` turns the leading 124 bits of such a
hex digest into a DECIMAL(38,0), which Spark can aggregate with ``max``/``min``
in a hash aggregate (a string or struct would force a sort aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def _text(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    if isinstance(value, str):
        return F.col(value).cast("string")
    return F.lit(str(value))


def tie_hash(seed, u: Column | str = "u", v: Column | str = "v") -> Column:
    """Greedy tie-break: lowercase hex md5 of ``'seed:u:v'``."""
    return F.md5(F.concat_ws(":", _text(seed), _text(u), _text(v)))


def round_hash(seed, round_idx, u: Column | str = "u", v: Column | str = "v") -> Column:
    """Randomized-round score: lowercase hex md5 of ``'seed:round:u:v'``."""
    return F.md5(F.concat_ws(":", _text(seed), _text(round_idx), _text(u), _text(v)))


def score_key(hex_digest: Column) -> Column:
    """Order-preserving DECIMAL(38,0) of the first 31 hex digits (124 bits)."""
    high = F.conv(F.substring(hex_digest, 1, 16), 16, 10).cast("decimal(38,0)")
    low = F.conv(F.substring(hex_digest, 17, 15), 16, 10).cast("decimal(38,0)")
    return (high * F.lit(2**60).cast("decimal(38,0)") + low).cast("decimal(38,0)")
