"""Shared constants, readers and joins for the housing tables."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.filters import keep_values, filter_non_null
from tableprep.operators.joins import (
    flag_membership,
    latest_per_key,
    lookup_join,
    measure_bytes,
)
from tableprep.session import materialize, run_concurrently
from tableprep.sources.tables import read_table, table_path

PROPERTIES = "properties_2017"
TRANSACTIONS = "predictions_2017"
UNIQUE_PROPERTIES = "unique_properties"
MODEL_SCORES = "model_scores"

PARCEL_ID = "parcelid"
POSTAL_CODE = "regionidzip"
LIVING_AREA = "calculatedfinishedsquarefeet"
ASSESSED_VALUE = "taxvaluedollarcnt"
AS_OF_YEAR = 2017

# Dates are compared as strings because some are invalid; the transaction ID breaks ties.
TRANSACTION_ORDER = ["transactiondate", "transaction_id"]

# Land use codes of single-family homes.
SINGLE_FAMILY_LAND_USE_IDS = [261, 279]

# Values of the kind column in the building_types lookup table.
BUILDING_ATTRIBUTES = [
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "story",
    "typeconstruction",
]

# Default labels for FIPS county codes. Note that 6111 is officially Ventura County.
COUNTY_NAMES = {
    6037: "Los Angeles County, CA",
    6059: "Orange County, CA",
    6111: "Colusa County, CA",
}

# Columns excluded from outlier removal because their extreme values are valid.
OUTLIER_EXEMPT_COLUMNS = [
    "roomcnt",
    "latitude",
    "longitude",
    "censustractandblock",
    "logerror",
]

# Numeric columns in the single-family home extract.
HOME_MEASURES = [
    "bedroomcnt",
    "bathroomcnt",
    LIVING_AREA,
    ASSESSED_VALUE,
    "yearbuilt",
    "taxamount",
]
HOME_COLUMNS = [PARCEL_ID, *HOME_MEASURES, "fips", "propertylandusetypeid"]


class LookupTable(NamedTuple):
    """A code-to-description lookup table and its size in bytes."""

    rows: DataFrame
    size_bytes: int


def read_properties(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the properties table, which has one row per assessed parcel."""
    return read_table(spark, data_dir, PROPERTIES, *columns)


def read_raw_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the properties without converting NaN to null, for statistics over many columns.

    Operators already treat NaN as null. Converting twice across dozens of columns makes the
    generated code too large for the JVM to compile, and several times slower.
    """
    return spark.read.parquet(table_path(data_dir, PROPERTIES))


def read_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the transactions, one row per source record; a parcel may have very many records."""
    return read_table(spark, data_dir, TRANSACTIONS, *columns)


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, LookupTable]:
    """Read the seven lookup tables, keyed by the property column they join on."""

    def read_lookup(table_name: str) -> LookupTable:
        lookup_df = read_table(spark, data_dir, table_name)
        return LookupTable(lookup_df, measure_bytes(lookup_df))

    table_names = ["propertylandusetype", "heatingorsystemtype", "building_types"]
    land_use, heating, building = run_concurrently(
        spark, *[partial(read_lookup, name) for name in table_names]
    )
    lookups = {"propertylandusetypeid": land_use, "heatingorsystemtypeid": heating}
    for attribute in BUILDING_ATTRIBUTES:
        attribute_df = building.rows.filter(F.col("kind") == attribute)
        renamed_df = attribute_df.selectExpr(
            f"typeid AS {attribute}typeid", f"typedesc AS {attribute}desc"
        )
        lookups[f"{attribute}typeid"] = building._replace(rows=renamed_df)
    return lookups


def select_single_family_homes(properties: DataFrame) -> DataFrame:
    """Filter to single-family properties and select ``HOME_COLUMNS``."""
    return keep_values(
        properties, "propertylandusetypeid", SINGLE_FAMILY_LAND_USE_IDS
    ).select(HOME_COLUMNS)


def latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest transaction for each parcel, with ``id`` renamed to ``transaction_id``."""
    valid_df = filter_non_null(transactions, [PARCEL_ID]).withColumnRenamed(
        "id", "transaction_id"
    )
    return latest_per_key(valid_df, [PARCEL_ID], TRANSACTION_ORDER)


def build_snapshot(
    properties: DataFrame,
    transactions: DataFrame,
    unique_properties: DataFrame,
    lookups: dict[str, LookupTable],
) -> DataFrame:
    """Build one denormalized row per property that has a transaction and a coordinate.

    Transactions are deduplicated by parcel before joining the wide properties table, and lookups
    are joined last, so the only large shuffle is on a unique key.
    """
    geocoded_df = filter_non_null(properties, ["latitude", "longitude"], how="any")
    sold_df = geocoded_df.join(
        latest_transactions(transactions.drop("loaded_at")), PARCEL_ID
    )
    snapshot_df = flag_membership(sold_df, unique_properties, PARCEL_ID, "unique_flag")
    snapshot_df = snapshot_df.withColumn(
        "unique_flag", F.when(F.col("unique_flag"), "unique")
    )
    output_columns = snapshot_df.columns + [
        lookup.rows.columns[-1] for lookup in lookups.values()
    ]
    for join_key, lookup in lookups.items():
        snapshot_df = lookup_join(
            snapshot_df,
            lookup.rows,
            [join_key],
            lookup_bytes=lookup.size_bytes,
            keys_from=properties,
        )
    return snapshot_df.selectExpr(*output_columns)


def read_sold_properties(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the rows used for fitting: one per property with at least one transaction."""
    sold_ids_df = read_transactions(spark, data_dir, PARCEL_ID).distinct()
    return read_properties(spark, data_dir, PARCEL_ID, *columns).join(
        sold_ids_df, PARCEL_ID, "left_semi"
    )


def read_properties_with_fit_flag(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read all properties, with ``in_fit`` marking those that have a transaction.

    The result is materialized so that repeated passes do not recompute the join.
    """
    properties = read_properties(spark, data_dir, PARCEL_ID, *columns)
    transactions = read_transactions(spark, data_dir, PARCEL_ID)
    return materialize(flag_membership(properties, transactions, PARCEL_ID, "in_fit"))
