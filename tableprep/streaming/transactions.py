"""Streaming transaction jobs that handle late, out-of-order and duplicate records."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.columns import conform_to_schema
from tableprep.operators.filters import filter_non_null
from tableprep.operators.joins import (
    bucket_join,
    fits_broadcast,
    lookup_join,
    measure_bytes,
    store_in_buckets,
)
from tableprep.operators.outliers import IqrFences
from tableprep.plans.housing import (
    HOME_COLUMNS,
    PARCEL_ID,
    TRANSACTIONS,
    latest_transactions,
    read_properties,
    read_transactions,
    select_single_family_homes,
)
from tableprep.session import checkpoint
from tableprep.sources.tables import CompactingTable, UpsertTable
from tableprep.sources.workspace import Workspace
from tableprep.streaming.runner import (
    StreamJob,
    make_append_writer,
    computed_once,
    deduplicate_stream,
    replay_table,
)

__all__ = [
    "stream_latest_transaction",
    "stream_single_family_extract",
    "stream_outlier_quarantine",
]

HISTORY_END = "2017-07-01"


def upsert_latest_transactions(
    transactions: DataFrame, workspace: Workspace
) -> StreamJob:
    """Build a job that upserts each parcel's latest transaction into ``latest_transactions``.

    The upsert keeps the latest transaction regardless of arrival order, so the stream is stateless.
    """
    table = UpsertTable(
        workspace.spark, workspace.path("latest_transactions"), latest_transactions
    )
    records = transactions.selectExpr(
        PARCEL_ID, "id AS transaction_id", "logerror", "transactiondate", "loaded_at"
    )
    table.create(records.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(latest_transactions(batch), batch_id)

    return StreamJob(workspace, records, write_batch, table.compact)


def join_homes(
    batch: DataFrame,
    homes: DataFrame,
    homes_bytes: int,
    write_bucketed: Callable[[DataFrame, str, int], DataFrame] = store_in_buckets,
) -> DataFrame:
    """Join a batch of transactions to ``homes``, shuffling at most the batch side.

    If ``homes`` is too large to broadcast, a small batch first filters it to the matching parcels.
    A large batch uses a bucket join instead, with ``write_bucketed`` bucketing homes by parcel ID.
    """
    if fits_broadcast(homes.sparkSession, homes_bytes):
        return lookup_join(batch, homes, [PARCEL_ID], "inner", homes_bytes)
    # Each transaction matches at most one home, which bounds the matched size without a join.
    matched_bytes = measure_bytes(conform_to_schema(batch, homes.schema.toDDL()))
    if not fits_broadcast(homes.sparkSession, matched_bytes):
        return bucket_join(
            batch, write_bucketed(homes, PARCEL_ID, homes_bytes), PARCEL_ID
        )
    # Referencing the batch twice in one plan would miss its cache and rerun the deduplication.
    parcel_ids = checkpoint(batch.select(PARCEL_ID)).distinct()
    matched_homes = lookup_join(homes, parcel_ids, [PARCEL_ID], "inner", matched_bytes)
    return lookup_join(batch, matched_homes, [PARCEL_ID], "inner", matched_bytes)


def append_single_family_extract(
    transactions: DataFrame, properties: DataFrame, workspace: Workspace
) -> StreamJob:
    """Build a job that appends new single-family home transactions to ``single_family``.

    The homes are filtered, saved and, if needed, bucketed once, then reused across batches.
    """
    homes = workspace.save("homes", select_single_family_homes(properties))
    homes_bytes = measure_bytes(homes)
    write_bucketed = cache(store_in_buckets)
    table = CompactingTable(workspace.spark, workspace.path("single_family"))
    records = filter_non_null(transactions, [PARCEL_ID]).selectExpr(
        "id AS transaction_id", PARCEL_ID, "transactiondate"
    )
    columns = ["transaction_id", *HOME_COLUMNS, "transactiondate"]
    table.create(records.join(homes, PARCEL_ID).select(columns).schema)

    @computed_once
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(
            join_homes(batch, homes, homes_bytes, write_bucketed).select(columns),
            batch_id,
        )

    return StreamJob(
        workspace,
        deduplicate_stream(records, "transaction_id"),
        write_batch,
        table.read,
    )


def route_outliers(
    transactions: DataFrame, fences: IqrFences, workspace: Workspace
) -> StreamJob:
    """Build a job that routes transactions by the IQR fences on ``logerror``.

    Rows inside the fences are appended to ``clean`` and all others to ``quarantine``.
    """
    classified = transactions.withColumn("verdict", fences.verdict("logerror"))
    routes = {
        "clean": lambda df: df.filter("verdict = 'kept'"),
        "quarantine": lambda df: df.filter("verdict != 'kept'"),
    }

    def read_result() -> DataFrame:
        return (
            workspace.table("clean").read().union(workspace.table("quarantine").read())
        )

    return StreamJob(
        workspace,
        classified,
        make_append_writer(workspace, classified, routes),
        read_result,
    )


def stream_latest_transaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest transaction per parcel, handling late and duplicate records."""
    workspace = Workspace(spark, out_dir)
    return upsert_latest_transactions(
        replay_table(workspace, data_dir, TRANSACTIONS), workspace
    ).catch_up()


def stream_single_family_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally append deduplicated transactions to the single-family extract."""
    workspace = Workspace(spark, out_dir)
    transactions = replay_table(workspace, data_dir, TRANSACTIONS)
    properties = read_properties(spark, data_dir, *HOME_COLUMNS)
    return append_single_family_extract(transactions, properties, workspace).catch_up()


def stream_outlier_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_end: str = HISTORY_END,
) -> DataFrame:
    """Route incoming transactions using ``logerror`` IQR fences fitted once on historical data."""
    workspace = Workspace(spark, out_dir)

    def fit() -> IqrFences:
        is_historical = F.col("loaded_at") < F.lit(history_end).cast("timestamp_ntz")
        return IqrFences.fit(
            read_transactions(spark, data_dir).filter(is_historical), ["logerror"]
        )

    fences = workspace.fit_once("fences", fit)
    job = route_outliers(
        replay_table(workspace, data_dir, TRANSACTIONS), fences, workspace
    )
    return job.catch_up().selectExpr(
        "id AS transaction_id", PARCEL_ID, "logerror", "verdict"
    )
