"""Streaming sources and exactly-once micro-batch sinks.

Sinks write each micro-batch into its own folder ``<table>/batch=<id>`` with
``overwrite``: if a batch is replayed after a failure, Spark hands it the same
id and data, so the replay replaces its earlier partial output instead of
adding to it.  Together with the query checkpoint this gives exactly-once
results across stops and restarts.  A table is read back as the union of its
batch folders; jobs that look at earlier output read only ``batch < id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table, be it one file or a folder of files."""
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only when it is given as a pattern; this one matches just the table.
    table = table.rstrip("/")
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replay's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{table.rstrip('/')}/batch={batch_id}")


def finished_batches(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the completely written batches of ``table``, in order; none if there is no table."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found)


def read_batches(
    spark: SparkSession, table: str, schema: str, before: int | None = None, since: int = 0
) -> DataFrame:
    """All rows written by :func:`write_batch` in batches ``since <= batch < before``."""
    wanted = [b for b in finished_batches(spark, table) if b >= since and (before is None or b < before)]
    if not wanted:
        return spark.createDataFrame([], schema)
    table, names = table.rstrip("/"), [field.split()[0] for field in schema.split(",")]
    rows = spark.read.schema(schema).option("basePath", table).parquet(*(f"{table}/batch={b}" for b in wanted))
    return rows.select(*names)


def latest_batch(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows of the newest finished batch, which may be none."""
    return read_batches(spark, table, schema, since=max(finished_batches(spark, table), default=0))


def run_available(query_builder, checkpoint: str):
    """Start a streaming write with an available-now trigger and wait for it to drain."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
