"""Utilities for writing streams to tables with exactly-once semantics."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tableprep.operators.columns import nan_as_null
from tableprep.session import (
    SHUFFLE_PARTITIONS_KEY,
    run_concurrently,
    get_shuffle_partitions,
)
from tableprep.sources.tables import CompactingTable, table_path
from tableprep.sources.workspace import Workspace

# A foreachBatch callback that writes a micro-batch under its batch ID.
BatchWriter = Callable[[DataFrame, int], None]

BACKFILL_BATCHES = 3
BATCH_FILES_PER_CORE = 16
ROWS_PER_REPLAY_FILE = 1_000_000

# There is no watermark, so state is never evicted and must be stored on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STATE_SETTINGS`` while a query starts, without overriding the session's config."""
    defaults = STATE_SETTINGS | {
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def computed_once(store: BatchWriter) -> BatchWriter:
    """Wrap ``store`` so each batch is fully materialized and cached while it is written.

    Stateful operators need this: they must run once per batch, even if it was already committed.
    """

    def write_cached_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            batch.persist().count()
            store(batch, batch_id)
        finally:
            batch.unpersist()

    return write_cached_batch


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its batch writer and result reader.

    Progress is checkpointed in the workspace. On restart, Spark replays the unfinished batch with
    the same batch ID, and the output tables commit each batch ID only once.
    """

    workspace: Workspace
    rows: DataFrame
    store: BatchWriter
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.workspace.path("progress"))
            .foreachBatch(self.store)
        )
        with _QUERY_START_LOCK, _apply_state_settings(self.workspace.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def make_append_writer(
    workspace: Workspace,
    stream: DataFrame,
    routes: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> BatchWriter:
    """Return a batch writer that appends each route's output to the table of the same name."""
    spark = workspace.spark
    tables = {
        CompactingTable(spark, workspace.path(name)): route
        for name, route in routes.items()
    }
    for table, route in tables.items():
        table.create(route(stream).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        appends = [
            partial(table.append, route(batch), batch_id)
            for table, route in tables.items()
        ]
        run_concurrently(spark, *appends)

    return computed_once(write_batch)


def make_batched_reader(
    spark: SparkSession, files: int, batches: int = BACKFILL_BATCHES
) -> DataStreamReader:
    """Return a reader that splits ``files`` input files into at least ``batches`` micro-batches.

    Each batch has at least one file, and the file count is capped so the batch can be cached.
    """
    max_files = BATCH_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default, Spark ignores new files that are more than a week older than the latest file.
    return spark.readStream.options(
        maxFilesPerTrigger=min(files // batches, max_files) or 1, maxFileAge="36500d"
    )


def _check_source_files_unchanged(workspace: Workspace, source_df: DataFrame) -> None:
    """Raise if a previously seen source file has changed size.

    Progress is tracked per file, so rows added to an existing file would never be read.
    """
    current = source_df.select("_metadata.file_path", "_metadata.file_size").distinct()
    manifest = workspace.table("source_files")
    if manifest.exists():
        previous = manifest.read().withColumnRenamed("file_size", "earlier_size")
        if (
            changed := current.join(previous, "file_path")
            .filter("file_size != earlier_size")
            .first()
        ):
            raise ValueError(
                f"{changed.file_path} has changed; deliver new rows in new files"
            )
    manifest.replace(current)


def replay_table(
    workspace: Workspace, data_dir: str, name: str, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay a source table as a stream of micro-batches, converting NaN to null.

    A file cannot be split across micro-batches, so each call first stages any new source files,
    exactly once, as files of bounded size under ``arrivals``.
    """
    spark = workspace.spark
    staging_path = workspace.path("arrivals")
    source_df = spark.read.parquet(table_path(data_dir, name))
    num_rows, _ = run_concurrently(
        spark,
        source_df.count,
        lambda: _check_source_files_unchanged(workspace, source_df),
    )
    # A glob pattern with basePath lets the table be either a single file or a directory.
    staging_query = (
        make_batched_reader(spark, len(source_df.inputFiles()), batches=1)
        .schema(source_df.schema)
        .option("basePath", data_dir)
        .parquet(table_path(data_dir, f"{{{name}}}"))
        .writeStream.trigger(availableNow=True)
        .option(
            "maxRecordsPerFile",
            min(math.ceil(num_rows / batches), ROWS_PER_REPLAY_FILE),
        )
        .start(staging_path, "parquet", checkpointLocation=workspace.path("intake"))
    )
    staging_query.awaitTermination()
    num_files = len(
        spark.read.schema(source_df.schema).parquet(staging_path).inputFiles()
    )
    return nan_as_null(
        make_batched_reader(spark, num_files, batches)
        .schema(source_df.schema)
        .parquet(staging_path)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream with no watermark. ``key`` must be a non-null numeric record ID.

    Streaming deduplication has no map-side combine, so a hot key would overload one task.
    To limit this skew, each task first deduplicates its own Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
