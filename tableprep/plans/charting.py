"""Jobs that compute summary statistics for exploratory charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators import charts, explore
from tableprep.operators.bootstrap import bootstrap_intervals
from tableprep.operators.cells import with_column_names
from tableprep.operators.filters import filter_non_null
from tableprep.operators.outliers import (
    IqrFences,
    get_box_plot_outliers,
    compute_box_plot_stats,
)
from tableprep.plans.housing import (
    AS_OF_YEAR,
    ASSESSED_VALUE,
    HOME_MEASURES,
    LIVING_AREA,
    PARCEL_ID,
    POSTAL_CODE,
    read_properties,
)
from tableprep.sources.tables import read_table
from tableprep.sources.workspace import Workspace

__all__ = [
    "histogram",
    "box_stats",
    "target_by_category",
    "target_bootstrap_interval",
    "scatter_summary",
    "univariate_profile",
    "bivariate_profile",
]

CATEGORIES = ["fips", "unitcnt", "propertylandusetypeid", POSTAL_CODE]

_BAR_COLUMNS = [
    "column_name",
    "num_value AS category",
    "n",
    "mean_target",
    "ci_low",
    "ci_high",
]


def histogram(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Compute a histogram of each home measure, using equal-width, left-inclusive bins."""
    return charts.histogram(
        read_properties(spark, data_dir, *HOME_MEASURES), HOME_MEASURES, bins
    )


def box_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for each measure, and save the outliers beyond the whiskers."""
    measures_df = read_properties(spark, data_dir, PARCEL_ID, *HOME_MEASURES)
    properties = measures_df.withColumn("property_age", AS_OF_YEAR - F.col("yearbuilt"))
    fences = IqrFences.fit(properties, exclude=[PARCEL_ID])
    Workspace(spark, out_dir).save(
        "points", get_box_plot_outliers(properties, fences, [PARCEL_ID])
    )
    return compute_box_plot_stats(properties, fences)


def target_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean assessed value per category, with a 95% normal confidence interval."""
    properties = read_properties(spark, data_dir, *CATEGORIES, ASSESSED_VALUE)
    assessed = filter_non_null(properties, [ASSESSED_VALUE])
    category_stats = charts.category_bars(assessed, CATEGORIES, ASSESSED_VALUE)
    return with_column_names(category_stats, CATEGORIES).selectExpr(*_BAR_COLUMNS)


def target_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean assessed value per category, with a 95% bootstrap confidence interval.

    Uses 1,000 resamples. Unlike the normal approximation, this captures skew in small categories.
    """
    properties = read_properties(
        spark, data_dir, PARCEL_ID, *CATEGORIES, ASSESSED_VALUE
    )
    intervals = bootstrap_intervals(properties, [PARCEL_ID], CATEGORIES, ASSESSED_VALUE)
    return intervals.selectExpr(*_BAR_COLUMNS)


def scatter_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a 2D histogram of living area by assessed value, and report its bin edges."""
    properties = read_properties(spark, data_dir, LIVING_AREA, ASSESSED_VALUE)
    grid = charts.scatter_grid(properties, [LIVING_AREA], ASSESSED_VALUE)
    Workspace(spark, out_dir).report("bin_edges", grid.edges[LIVING_AREA])
    return grid.cells.select("x_bin", "y_bin", "n", "x_mean", "y_mean")


def univariate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile subscribers: value counts for categorical columns, histograms for numeric ones."""
    subscribers = read_table(spark, data_dir, "subscribers")
    profile = explore.univariate_profile(
        subscribers, exclude=["customer_id", "total_charges"]
    )
    return profile.select(
        "column_name", "column_role", "slot", "text_value", "num_value", "n"
    )


def bivariate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each passenger column against fare: mean fare per category, or a 2D histogram."""
    passengers = read_table(spark, data_dir, "passengers")
    profile = explore.bivariate_profile(passengers, "fare", exclude=["passenger_id"])
    bin_cols = ["x_slot", "y_slot"]
    value_cols = ["text_value", "num_value"]
    return profile.select(
        "column_name", "column_role", *bin_cols, *value_cols, "n", "mean_target"
    )
