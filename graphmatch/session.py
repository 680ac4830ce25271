"""Session-level helpers: the shared folder used to cut lineage and keep state.

Iterative jobs (matching rounds, connected components) cut their lineage every
round.  They do so with ``DataFrame.checkpoint()``, which writes to the folder
the cluster names in ``spark.checkpoint.dir``; that folder must be on shared
storage so a lost executor never loses a finished round.  Jobs that keep their
own state (resumable matchings, streaming sinks) write below the same folder
unless the caller passes an explicit location.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"

#: Deletes the shuffle files of a query when it ends, not when the driver happens to collect garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folder of each table written by :func:`persist_table`.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get(_CONF_KEY, None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir()
    return None


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making sure ``checkpoint()`` uses it.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    private folder, so single-machine runs and tests work out of the box; on a
    cluster a missing setting is an error, because a machine-local folder would
    not survive the loss of that machine.
    """
    found = _configured_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative graph jobs need a shared "
            "checkpoint folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="graphmatch-checkpoints-")
    spark.conf.set(_CONF_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint folder for one job's state."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def persist(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def persist_table(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the session's checkpoint folder and read back.

    For loops that rename columns in every round: a checkpoint remembers which columns were
    equal or not null, which would make Spark plan each round longer than the one before.
    The shuffle files of the write are deleted at its end; those of a long loop would fill the disk.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "table")
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def drop_tables(*tables: DataFrame) -> None:
    """Delete tables that :func:`persist_table` wrote, once nothing reads them any more.

    A loop that replaces a large table in every round would otherwise fill the disk with old ones.
    """
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def join_hot(rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table aggregated by ``on`` when a few keys hold much of ``rows``.

    Spark splits an oversized partition of a join only when both sides are
    shuffled for that join.  A table fresh from an aggregation by the same keys
    is not, so it is written out first; read back, it is shuffled like the rows
    (or broadcast, when it turns out small).
    """
    return rows.join(persist(table), on, how)
