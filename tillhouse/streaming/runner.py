"""Run streaming queries that write to tables with exactly-once semantics.

Records can arrive weeks or months late and must still be counted, so no watermarks are used.
Running aggregates are stored in the target table. Each micro-batch is aggregated and merged only
with existing rows that have matching keys, so shuffle size does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.spreading import count_files
from tillhouse.relations import Run, Source
from tillhouse.sinks.folder import get_file_version
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.table import CommitMetadata, Table

# Merges a micro-batch into the table in a single commit that includes the commit metadata.
BatchMerger = Callable[[DataFrame, Table, CommitMetadata], None]

# An availableNow run splits its backlog into about this many batches, so an interruption loses
# only part of the work. More batches are used if needed to stay within MAX_FILES_PER_BATCH.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_source_stream(run: Run, source: Source) -> DataFrame:
    """Read a source table (a file or directory) as a file stream with its declared schema."""
    landing_dir = str(run.settings.landing_dir or run.data_dir).rstrip("/")
    # Use a glob pattern so the path can match either a single file or a directory.
    path = f"{landing_dir}/{source.name}.parque[t]"
    # Disable partition discovery: subdirectories such as 'arrived=2025-06-30' would add a column
    # that makes duplicate deliveries distinct.
    schema = source.schema(run.settings)
    options = {"recursiveFileLookup": True}
    source_df = run.spark.read.schema(schema).parquet(path, **options)
    _check_source_not_rewritten(
        Journal(run.spark, f"{run.out_dir}/_followed/{source.name}"), source_df
    )
    files_per_batch = MAX_FILES_PER_BATCH
    if run.settings.stream_interval is None:
        backlog_batch_size = max(1, math.ceil(count_files(source_df) / BACKLOG_BATCHES))
        files_per_batch = min(backlog_batch_size, files_per_batch)
    reader = run.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, **options)


def start(
    stream: DataFrame,
    table: Table,
    merge_batch: BatchMerger,
    interval: str | None = None,
) -> StreamingQuery:
    """Start merging a stream into a table, at an interval such as '1 minute' or until caught up.

    Spark may replay the last batch after a restart. The batch ID is committed with the data, so
    an already committed batch is detected and written to the noop sink, which lets Spark restore
    its own state. The checkpoint is stored in the table directory, hidden from readers, because
    the checkpoint and table are only valid together.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = table.notes.get("batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"the checkpoint of {table.path} is behind its table")
        if batch_id == last_committed_id:
            batch.write.format("noop").mode("append").save()
        else:
            merge_batch(batch, table, {"batch": batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint").start()


def run_stream(
    run: Run, stream: DataFrame, table: Table, merge_batch: BatchMerger
) -> DataFrame:
    """Merge the records that arrived since the last run into the table, and return its contents.

    If ``Settings.stream_interval`` is set, the query keeps running until it is stopped.
    """
    start(stream, table, merge_batch, run.settings.stream_interval).awaitTermination()
    return table.read()


def _check_source_not_rewritten(journal: Journal, source_df: DataFrame) -> None:
    """Raise if the tracked source file has been modified.

    Spark never rereads a processed file, so it would silently miss an in-place rewrite. To detect
    this, the version of one file is recorded when the source is first streamed.
    """
    spark = source_df.sparkSession
    if not journal.latest:
        for (path,) in source_df.select("_metadata.file_path").take(1):
            journal.add({"path": path, "version": get_file_version(spark, path)})
    elif get_file_version(spark, journal.latest["path"]) not in (
        journal.latest["version"],
        None,
    ):
        raise ValueError(
            f"{journal.latest['path']} has changed; a stream only follows new files"
        )
