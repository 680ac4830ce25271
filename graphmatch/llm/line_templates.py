"""Removing lines that recur across documents, by a tree of line templates.

As in log parsing with a fixed-depth tree (He et al., "Drain", ICWS 2017), a line
is filed by its number of tokens and its leading tokens, and shares a template with
the lines filed there that have most of its tokens in the same places.  Tokens that
hold a digit count as variable fields.  A line that consists mostly of such
fields, like a row of a table, only recurs where its exact text does.

Nothing compares all lines pair by pair.  A line of a few tokens has a key for each
token that may differ.  A longer one is cut into one piece more than it has tokens that may
differ, so similar lines have at least one piece in common.  Each line is compared with the
first line that has the same piece, and with the others only if none of those is similar.

A template that occurs in several documents stays in the one with the smallest
id and is dropped from the others, so text that was copied is not lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmatch.llm.batches import free_name
from graphmatch.session import persist

#: Leading tokens that file a line.
DEPTH = 2
#: Shorter lines recur by their exact text.
MIN_TOKENS = 3
#: Share of tokens in which lines of one template agree.
ALIKE = 0.8
#: From this length on, one token may differ; ``ALIKE`` allows none before.
MIN_LOOSE = 5
#: From this length on, several tokens may differ.
MIN_SAMPLED = 10
#: Dropped line numbers are looked up in blocks of this many lines.
_BLOCK = 1000

_FIELD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: Only lines with a digit or uneven white space need rewriting before they are cut into tokens.
_UNEVEN = r"[0-9\t\r\f\x0B]|  |^ | \z"
_LAST_ID = 2**63 - 1


def _tokens(line: Column) -> Column:
    even = F.trim(F.regexp_replace(F.regexp_replace(line, _FIELD, "<*>"), r"\s+", " "))
    return F.split(F.when(line.rlike(_UNEVEN), even).otherwise(line), " ")


def file_lines(docs: DataFrame) -> DataFrame:
    """``(doc, version, line_no, line_key, lead, fields, sketch)`` for every line of ``docs (doc_id, text)``.

    ``doc`` is the id, or the largest number without one; ``version`` tells
    apart rows that repeat an id with another text.  Lines with the same
    ``line_key`` recur unchanged but for their fields, or exactly where most of the line is fields; lines that
    always stay have none.  ``lead`` is the leaf of the tree that holds a line.  Lines in which a
    token may differ also have hashes of their tokens: whole ones in ``fields`` for a
    short line, and small ones in ``sketch`` for a longer one.
    """
    lines = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)).alias("doc"),
        F.xxhash64("text").alias("version"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    n = F.col("n")
    tokens = lines.withColumn("tokens", _tokens(F.col("line"))).withColumn("n", F.size("tokens"))
    # Shorter lines without a letter or digit, such as a bracket or a rule, only give a text its form.
    counts = (n >= MIN_TOKENS) | F.col("line").rlike(r"[\p{L}\p{N}]")
    marked = tokens.withColumn("constant", (n >= MIN_TOKENS) & (2 * F.size(F.array_remove("tokens", "<*>")) > n))
    exact = F.xxhash64(F.lit(0), F.trim(F.regexp_replace("line", r"\s+", " ")))
    small = F.transform("tokens", lambda token: F.xxhash64(token).bitwiseAND(F.lit(32767)).cast("smallint"))
    return marked.select(
        "doc",
        "version",
        "line_no",
        F.when(counts, F.when(F.col("constant"), F.xxhash64("tokens")).otherwise(exact)).alias("line_key"),
        F.xxhash64(n, F.slice("tokens", 1, DEPTH)).alias("lead"),
        F.when(F.col("constant") & n.between(MIN_LOOSE, MIN_SAMPLED - 1), F.transform("tokens", lambda token, i: F.hash(i, token))).alias("fields"),
        F.when(F.col("constant") & (n >= MIN_SAMPLED), small).alias("sketch"),
    )


def _spread(h: Column) -> Column:
    """A small hash as a large one, so that sums of different tokens differ."""
    return F.xxhash64(h).bitwiseAND(F.lit(2**58 - 1))


def loose_keys(lines: DataFrame) -> DataFrame:
    """``lines`` with ``key``, in one row per key; similar lines share at least one of theirs.

    A key of a short line leaves out one token, so lines that share it are similar.
    Those of a longer line are its pieces and only lead to candidates.
    """
    every = F.aggregate("fields", F.lit(0).cast("bigint"), lambda total, h: total + _spread(h))
    one_less = F.transform("fields", lambda h, i: F.when(i >= DEPTH, F.xxhash64("lead", i, F.col("every") - _spread(h))))
    n = F.size("sketch")
    n_pieces = (n - F.ceil(ALIKE * n) + 1).cast("int")

    def start(i: Column) -> Column:
        return (DEPTH + F.floor(i * (n - DEPTH) / n_pieces)).cast("int")

    pieces = F.transform(
        F.sequence(F.lit(0), n_pieces - 1), lambda i: F.xxhash64("lead", i, F.slice("sketch", start(i) + 1, start(i + 1) - start(i)))
    )
    keyed = lines.withColumn("every", every).withColumn("key", F.explode(F.when(F.col("sketch").isNull(), one_less).otherwise(pieces)))
    return keyed.where("key is not null").drop("every")


def _alike(a: str, b: str) -> Column:
    """Whether two sketches of one length agree in enough tokens."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return equal >= ALIKE * F.size(a)


def lines_seen_before(shared: DataFrame) -> DataFrame:
    """``(line_key)`` of those lines of ``shared`` that are similar to one whose ``first_doc`` is smaller."""
    keys = loose_keys(shared).select("key", "line_key", F.col("sketch").isNull().alias("sure"), "first_doc")
    first = F.min(F.struct("first_doc", "line_key")).alias("first")
    groups = keys.groupBy("key").agg(first, F.max("first_doc").alias("latest"), F.count("*").alias("n_lines")).where("first.first_doc < latest")
    groups = groups.select("key", F.col("first.first_doc").alias("first_seen"), F.col("first.line_key").alias("first_key"), "n_lines")
    # Written out, the groups are shuffled anew for the join, which lets Spark split a frequent one.
    met = persist(keys.join(persist(groups), "key"))
    later = met.where("first_seen < first_doc")
    sketches = shared.where("sketch is not null").select("line_key", "sketch")
    pairs = later.where("not sure").select("line_key", "first_key").distinct()
    pairs = pairs.join(sketches, "line_key").join(sketches.toDF("first_key", "first_sketch"), "first_key")
    found = persist(later.where("sure").select("line_key").unionByName(pairs.where(_alike("sketch", "first_sketch")).select("line_key")).distinct())
    # Similarity does not carry over: a line may be unlike the first one of a group and like a later one.
    others = met.where("not sure and n_lines > 2 and line_key <> first_key").select("key", "line_key", "first_doc")
    left = persist(others.join(later.select("line_key").distinct(), "line_key", "left_semi").join(found, "line_key", "left_anti"))
    others = others.join(left.select("key").distinct(), "key", "left_semi").join(sketches, "line_key")
    others = persist(others.select("key", F.col("first_doc").alias("seen"), F.col("sketch").alias("other")))
    left = persist(left.join(sketches, "line_key"))
    more = left.join(others, (left["key"] == others["key"]) & (F.col("seen") < F.col("first_doc")) & _alike("sketch", "other"), "left_semi")
    return found.unionByName(more.select("line_key").distinct())


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``(doc, version, line_no)`` of the lines whose template occurs in a document with a smaller id.

    Most lines share their leaf of the tree, ``lead``, with no other line.  Loose keys and
    sketches are only made for the others, once per distinct line.
    """
    filed = persist(file_lines(docs)).where("line_key is not null")
    lines = filed.select("doc", "version", "line_no", "line_key")
    loose = F.col("fields").isNotNull() | F.col("sketch").isNotNull()
    ends = [F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), F.max(loose).alias("loose")]
    distinct = persist(filed.groupBy("lead", "line_key").agg(*ends))
    several = distinct.where("loose").groupBy("lead").agg(F.min("first_doc").alias("a"), F.max("last_doc").alias("b"), F.count("*").alias("n"))
    leaves = persist(several.where("a < b and n > 1").select("lead"))
    inexact = filed.where(loose).select("lead", "line_key", "fields", "sketch")
    shared = inexact.join(leaves, "lead", "left_semi").dropDuplicates(["line_key"])
    shared = persist(shared.join(distinct.where("loose").select("line_key", "first_doc"), "line_key"))
    same = distinct.where("first_doc < last_doc").select("line_key", "first_doc", F.lit(False).alias("before"))
    before = lines_seen_before(shared).select("line_key", F.lit(None).cast("bigint").alias("first_doc"), F.lit(True).alias("before"))
    known = same.unionByName(before).groupBy("line_key").agg(F.min("first_doc").alias("first_doc"), F.max("before").alias("before"))
    return lines.join(persist(known), "line_key").where("before or first_doc < doc").select("doc", "version", "line_no")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; all rows and columns stay.

    A text all of whose lines recur becomes empty; null and empty texts stay as
    they are.  Rows that repeat a ``doc_id`` are one document, and so are all rows
    without one: lines that recur only among them stay.  An empty table stays empty.
    """
    by_block = (
        recurring_lines(docs)
        .groupBy("doc", "version", F.expr(f"line_no div {_BLOCK}").alias("block"))
        .agg(F.collect_list("line_no").alias("lines"))
    )
    dropped = by_block.groupBy("doc", "version").agg(F.map_from_entries(F.collect_list(F.struct("block", "lines"))).alias("dropped"))
    doc, version, gone = (free_name(docs, name) for name in ("doc", "version", "dropped"))
    dropped = persist(dropped.toDF(doc, version, gone))
    marked = docs.withColumns({doc: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)), version: F.xxhash64("text")})

    def stays(_: Column, line_no: Column) -> Column:
        block = F.try_element_at(F.col(gone), F.floor(line_no / _BLOCK).cast("bigint"))
        return ~F.coalesce(F.array_contains(block, line_no), F.lit(False))

    left = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    cleaned = marked.join(dropped, [doc, version], "left").withColumn(
        "text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(left)
    )
    return cleaned.select(*docs.columns)
