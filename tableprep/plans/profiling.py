"""Exact and approximate column profiling jobs for the housing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.expressions import constant_array
from tableprep.operators import missing, profile, sketches
from tableprep.operators.charts import histogram
from tableprep.operators.columns import double_columns, numeric_columns, text_columns
from tableprep.operators.correlation import estimate_spearman, spearman
from tableprep.operators.quantiles import materialize_coarse_buckets, compute_quantiles
from tableprep.plans.housing import (
    ASSESSED_VALUE,
    HOME_MEASURES,
    LIVING_AREA,
    PARCEL_ID,
    read_properties,
    read_transactions,
    read_raw_properties,
)
from tableprep.session import create_small_df

__all__ = [
    "nulls_by_column",
    "nulls_by_row",
    "describe_numeric",
    "text_value_counts",
    "numeric_value_counts",
    "binned_counts",
    "column_roles",
    "exact_quantiles",
    "spearman_matrix",
    "preview_transposed",
    "approx_describe",
    "approx_distinct_counts",
    "approx_frequent_values",
    "approx_spearman",
]

COUNTED_NUMBERS = [
    "typeconstructiontypeid",
    "roomcnt",
    "censustractandblock",
    ASSESSED_VALUE,
]
CORRELATED = [*HOME_MEASURES, "fips"]
BROADLY_CORRELATED = [
    "bathroomcnt",
    "bedroomcnt",
    "calculatedbathnbr",
    LIVING_AREA,
    "fips",
    "fullbathcnt",
    "lotsizesquarefeet",
    "roomcnt",
    "unitcnt",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    ASSESSED_VALUE,
    "landtaxvaluedollarcnt",
    "taxamount",
]


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per property column, sorted by descending count."""
    info = missing.table_info(read_raw_properties(spark, data_dir)).orderBy(
        "missing_rank", "column_no"
    )
    return info.select(
        "column_name", "num_rows_missing", "percent_rows_missing", "missing_rank"
    )


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per property, sorted by descending count."""
    null_counts = missing.missing_by_row(
        read_raw_properties(spark, data_dir), [PARCEL_ID]
    )
    return missing.sort_by_missing_count(null_counts, [PARCEL_ID])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, stddev, min, max and quartiles of every numeric column."""
    return profile.describe(read_raw_properties(spark, data_dir))


def text_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of every string column, with no frequency or length cutoff."""
    properties = read_raw_properties(spark, data_dir)
    counts = profile.ranked_value_counts(properties, text_columns(properties))
    return counts.select("column_name", "text_value", "n", "frequency_rank")


def numeric_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of selected low- and high-cardinality numeric columns."""
    properties = read_properties(spark, data_dir, *COUNTED_NUMBERS)
    return profile.ranked_value_counts(properties, COUNTED_NUMBERS).selectExpr(
        "column_name",
        "coalesce(double_value, long_value) AS num_value",
        "n",
        "frequency_rank",
    )


def binned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width, right-closed bins for every double column."""
    properties = read_raw_properties(spark, data_dir)
    return histogram(properties, double_columns(properties), right_closed=True)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, non-null count, distinct count and role.

    The role (numeric or categorical) is reported at thresholds of 10 and 5 distinct values.
    """
    properties = read_raw_properties(spark, data_dir)
    is_numeric = F.col("column_name").isin(numeric_columns(properties))
    roles = [
        profile.column_role(is_numeric & (F.col("distinct_count") >= threshold)).alias(
            f"role_at_{threshold}"
        )
        for threshold in (10, 5)
    ]
    count_cols = ["row_count", "non_null_count", "distinct_count"]
    profile_df = profile.compute_column_profile(properties)
    return profile_df.select(
        "column_name", "column_no", "type_name", *count_cols, *roles
    )


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every exact percentile of the log error, whose values are nearly all distinct."""
    log_errors = read_transactions(spark, data_dir, "logerror")
    buckets = materialize_coarse_buckets(log_errors, ["logerror"])
    quantiles = (
        compute_quantiles(log_errors, ["logerror"], 100, scanned=buckets)["logerror"]
        or [None] * 101
    )
    return (
        buckets.selectExpr("coalesce(max(n), 0) AS n")
        .select(
            "n",
            F.posexplode(constant_array(quantiles, "double")).alias(
                "pct", "quantile_value"
            ),
        )
        .select("pct", "n", "quantile_value")
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation for every pair of ``CORRELATED`` columns."""
    return spearman(read_properties(spark, data_dir, *CORRELATED), CORRELATED)


def preview_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five properties in long format, with one row per cell."""
    return profile.transpose_head(read_raw_properties(spark, data_dir), [PARCEL_ID])


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every numeric column in one scan, estimating quartiles with bounded rank error."""
    return sketches.estimate_description(read_raw_properties(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count and classify its role exactly.

    At very low cardinality the sketch stores individual hashes, so it never overestimates.
    Only numeric columns with an estimate below ten therefore need to be rescanned.
    """
    properties = read_raw_properties(spark, data_dir)
    estimates_df = sketches.estimate_distinct(properties)
    estimates = dict(estimates_df.collect())
    lower_bounds = {name: estimates[name] for name in numeric_columns(properties)}
    continuous_cols = profile.filter_by_min_distinct(properties, 10, lower_bounds)
    role = profile.column_role(F.col("column_name").isin(continuous_cols))
    return create_small_df(spark, estimates.items(), estimates_df.schema).withColumn(
        "column_role", role
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with at least 1% frequency in each code column, without counting rare values."""
    properties = read_raw_properties(spark, data_dir)
    code_cols = numeric_columns(properties, exclude=double_columns(properties))
    return sketches.estimate_frequent_items(properties, code_cols)


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman correlations of 14 columns to within 0.02, without shuffling rows."""
    properties = read_properties(spark, data_dir, *BROADLY_CORRELATED)
    return estimate_spearman(properties, BROADLY_CORRELATED)
