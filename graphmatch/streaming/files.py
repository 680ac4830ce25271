"""Incremental, exactly-once loading of newly arriving edge-file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphmatch.sources import text as T
from graphmatch.streaming.sources import read_batches, run_available, write_batch

EDGE_SCHEMA = "graph_id bigint, file_name string, line_no bigint, src bigint, dst bigint"


def load_edge_lines(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str):
    """Append good lines of each micro-batch to ``<out>/edges``, bad ones to ``<out>/quarantine``.

    Progress lives in ``checkpoint``; a replayed batch overwrites its own
    folder, so a restart neither skips nor repeats lines.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(T.good_edge_lines(batch), f"{out}/edges", batch_id)
        write_batch(T.quarantined_edge_lines(batch), f"{out}/quarantine", batch_id)

    return run_available(lines.writeStream.foreachBatch(sink), checkpoint)


def loaded_edges(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/edges", EDGE_SCHEMA)
