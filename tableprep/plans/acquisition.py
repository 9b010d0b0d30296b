"""Jobs that extract, join, export and incrementally update the housing tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.operators.columns import conform_to_schema
from tableprep.operators.filters import filter_non_null
from tableprep.operators.joins import audit_foreign_keys, latest_per_key, lookup_join
from tableprep.operators.ordering import add_row_numbers
from tableprep.plans.housing import (
    HOME_COLUMNS,
    PARCEL_ID,
    PROPERTIES,
    SINGLE_FAMILY_LAND_USE_IDS,
    TRANSACTION_ORDER,
    TRANSACTIONS,
    UNIQUE_PROPERTIES,
    build_snapshot,
    read_lookups,
    read_properties,
    read_transactions,
    select_single_family_homes,
)
from tableprep.session import run_concurrently
from tableprep.sources.database import Database
from tableprep.sources.origins import Origin
from tableprep.sources.tables import UpsertTable, read_table
from tableprep.sources.workspace import Workspace

__all__ = [
    "single_family_extract",
    "property_snapshot",
    "csv_export_round_trip",
    "latest_transaction_merge",
    "source_join_audit",
    "transactions_newest_first",
]

TRANSACTION_SCHEMA = "id bigint, parcelid bigint, logerror double, transactiondate string, loaded_at timestamp_ntz"

# Pushdown query for the single-family extract. Parallel reads are partitioned by transaction_id.
SINGLE_FAMILY_QUERY = f"""
    SELECT t.id AS transaction_id, p.{", p.".join(HOME_COLUMNS)}, t.transactiondate
    FROM {TRANSACTIONS} t JOIN {PROPERTIES} p ON p.parcelid = t.parcelid
    WHERE p.propertylandusetypeid IN ({", ".join(map(str, SINGLE_FAMILY_LAND_USE_IDS))})"""


def _lowercase_column_names(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[name.lower() for name in rows.columns])


def read_transactions_from_database(
    spark: SparkSession, database: Database, table: str = TRANSACTIONS
) -> DataFrame:
    """Read all transactions from a source database in parallel, range-partitioned by ``id``."""
    return conform_to_schema(
        _lowercase_column_names(database.read_table(spark, table, "id")),
        TRANSACTION_SCHEMA,
    )


def read_single_family_from_database(
    spark: SparkSession, database: Database, query: str = SINGLE_FAMILY_QUERY
) -> DataFrame:
    """Read the single-family extract, pushing down the filter and join to reduce data transfer."""
    id_bounds = database.span(spark, TRANSACTIONS, "id")
    df = database.read_query(spark, query, "transaction_id", id_bounds)
    return _lowercase_column_names(df).drop("transaction_id")


def single_family_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Origin | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Extract ten columns for every transaction of a single-family property.

    The first run caches the extract as CSV; reruns with the same ``out_dir`` read the cache unless
    ``refresh`` is set. If given, ``source`` supplies a prebuilt extract instead of the raw tables.
    """

    def build_extract(_: Workspace) -> DataFrame:
        homes = select_single_family_homes(
            read_properties(spark, data_dir, *HOME_COLUMNS)
        )
        transactions = read_transactions(spark, data_dir, PARCEL_ID, "transactiondate")
        sales = lookup_join(transactions, homes, [PARCEL_ID], "inner")
        return sales.select(*HOME_COLUMNS, "transactiondate")

    origin = Origin.of(source or Origin(data_dir, build_extract))
    return origin.extract(Workspace(spark, out_dir), "single_family", refresh, "csv")


def property_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Origin | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Build a denormalized snapshot of every sold property with its latest transaction.

    Properties missing both coordinates are excluded. The snapshot is cached and reused by every
    job with the same ``out_dir`` unless ``refresh`` is set. If given, ``source`` supplies a
    prebuilt snapshot instead of the raw tables.
    """

    def build_extract(_: Workspace) -> DataFrame:
        sources = run_concurrently(
            spark,
            lambda: read_properties(spark, data_dir),
            lambda: read_transactions(spark, data_dir),
            lambda: read_table(spark, data_dir, UNIQUE_PROPERTIES),
            lambda: read_lookups(spark, data_dir),
        )
        return build_snapshot(*sources)

    origin = Origin.of(source or Origin(data_dir, build_extract))
    return origin.extract(Workspace(spark, out_dir), "property_snapshot", refresh)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the property table as CSV files with headers, then read the export back.

    Numbers and strings round-trip exactly, except that empty strings become null because CSV
    cannot distinguish the two. A rerun overwrites the export.
    """
    export = Workspace(spark, out_dir).table("properties", "csv")
    export.replace(read_properties(spark, data_dir))
    return export.read()


def merge_revisions(rows: DataFrame) -> DataFrame:
    """Merge each parcel's incoming transactions into its stored row, in month order.

    An incoming row counts as a revision only if it ranks strictly above all earlier rows. A parcel
    has one stored row and at most one update per pending month, so window partitions stay small.
    """
    sort_key = F.struct(*TRANSACTION_ORDER)
    parcel_window = Window.partitionBy(PARCEL_ID).orderBy("changed_month")
    previous_max = F.max(sort_key).over(
        parcel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    revisions = rows.withColumn("best", previous_max).filter(
        F.isnull("best") | (sort_key > F.col("best"))
    )
    merged = revisions.groupBy(PARCEL_ID).agg(
        F.expr(
            "max_by(struct(transaction_id, logerror, transactiondate), changed_month) latest"
        ),
        F.min("first_month").alias("first_month"),
        F.max("changed_month").alias("changed_month"),
        F.sum("revisions").cast("int").alias("revisions"),
    )
    return merged.select(
        PARCEL_ID, "latest.*", "first_month", "changed_month", "revisions"
    )


def monthly_loads(transactions: DataFrame) -> DataFrame:
    """Return transactions that have a parcel ID and load timestamp, with their load ``month``."""
    return filter_non_null(transactions, [PARCEL_ID, "loaded_at"]).selectExpr(
        PARCEL_ID,
        "id AS transaction_id",
        "logerror",
        "transactiondate",
        "trunc(date(loaded_at), 'month') AS month",
    )


def get_latest_monthly_transactions(loads: DataFrame) -> DataFrame:
    """Return the latest transaction per parcel and load ``month``, with the target's columns."""
    return latest_per_key(loads, [PARCEL_ID, "month"], TRANSACTION_ORDER).selectExpr(
        "*", "month AS first_month", "month AS changed_month", "1 AS revisions"
    )


def latest_transaction_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert monthly loads, oldest first, into a table of each parcel's latest transaction.

    Stale late-arriving records and replayed months are no-ops. An interrupted run leaves the table
    as of the last merged month, and a restart resumes from there. If checksums show that merged
    months have since gained records, the table is first restated from the complete months.
    """
    workspace = Workspace(spark, out_dir)
    target = UpsertTable(spark, workspace.path("latest_transactions"), merge_revisions)
    loads = monthly_loads(read_transactions(spark, data_dir))
    updates = get_latest_monthly_transactions(loads)
    month_col = F.col("month")
    target.create(updates.drop("month").schema)

    checksum_expr = F.expr("string(sum(CAST(xxhash64(transaction_id) AS decimal(20))))")
    checksums = dict(sorted(loads.groupBy(month_col).agg(checksum_expr).collect()))
    merged_months = [
        month for month in checksums if month.toordinal() <= (target.last_batch() or 0)
    ]
    saved_checksums = workspace.load_report("checksums") or {}
    if any(
        saved_checksums.get(str(month)) != checksums[month] for month in merged_months
    ):
        if missing_months := set(saved_checksums) - set(map(str, checksums)):
            raise ValueError(
                f"Merged months have changed, but the source has lost {sorted(missing_months)}"
            )
        target.restate(merge_revisions(updates.filter(month_col.isin(merged_months))))
    workspace.report(
        "checksums", {str(month): checksum for month, checksum in checksums.items()}
    )

    # Stage pending updates by month in one pass, so each upsert reads only its own partition.
    pending = workspace.save(
        "monthly_loads", updates.filter(~month_col.isin(merged_months)), "month"
    )
    for month in list(checksums)[len(merged_months) :]:
        target.upsert(
            pending.filter(month_col == month).drop("month"), month.toordinal()
        )
    return target.compact()


def source_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the property snapshot's nine joins for null, unmatched and duplicate join keys."""
    lookups = read_lookups(spark, data_dir)
    parcel_tables = [TRANSACTIONS, UNIQUE_PROPERTIES]
    properties = read_properties(spark, data_dir, PARCEL_ID, *lookups)

    def select_join_keys(join_name: str, df: DataFrame, key: str) -> DataFrame:
        return df.select(F.lit(join_name).alias("link"), F.col(key).alias("key"))

    child_keys = [
        properties.unpivot([], list(lookups), "link", "key"),
        *[
            select_join_keys(name, read_table(spark, data_dir, name), PARCEL_ID)
            for name in parcel_tables
        ],
    ]
    parent_keys = [
        *[select_join_keys(key, lookup.rows, key) for key, lookup in lookups.items()],
        *[select_join_keys(name, properties, PARCEL_ID) for name in parcel_tables],
    ]
    return audit_foreign_keys(
        reduce(DataFrame.union, child_keys),
        reduce(DataFrame.union, parent_keys),
        [*lookups, *parcel_tables],
    )


def transactions_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions sorted from newest to oldest, with row numbers."""
    newest_first = [F.desc_nulls_last("transactiondate"), F.desc("id")]
    return add_row_numbers(read_transactions(spark, data_dir), newest_first)
