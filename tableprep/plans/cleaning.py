"""Jobs that handle missing values and outliers in the property table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators import missing, outliers
from tableprep.operators.charts import histogram
from tableprep.operators.columns import double_columns, nan_as_null
from tableprep.operators.impute import Imputer
from tableprep.operators.joins import lookup_join
from tableprep.operators.outliers import DISTANCE_SUFFIX, IqrFences
from tableprep.operators.quantiles import ONE_SCAN_ERROR
from tableprep.plans.housing import (
    ASSESSED_VALUE,
    HOME_MEASURES,
    LIVING_AREA,
    OUTLIER_EXEMPT_COLUMNS,
    PARCEL_ID,
    POSTAL_CODE,
    read_properties,
    read_raw_properties,
    read_sold_properties,
)
from tableprep.session import materialize, run_concurrently
from tableprep.sources.tables import read_table
from tableprep.sources.workspace import Workspace

__all__ = [
    "drop_sparse",
    "sparse_threshold_sweep",
    "impute_median",
    "impute_mode",
    "iqr_fences",
    "remove_outliers",
    "remove_outliers_keep_gaps",
    "approx_remove_outliers",
    "upper_outlier_distance",
    "upper_outlier_report",
    "outliers_by_postal_area",
]

SWEPT_PERCENTS = [25, 50, 75, 100]
FILLED_WITH_MEDIAN = ["yearbuilt", LIVING_AREA, "lotsizesquarefeet", "taxamount"]
FILLED_WITH_MODE = ["unitcnt", "censustractandblock", "heatingorsystemdesc"]


def drop_sparse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    column_share: float = 0.5,
    row_share: float = 0.75,
) -> DataFrame:
    """Drop sparse property columns and rows, save the result, and summarize what remains."""
    dense = missing.drop_sparse(
        read_raw_properties(spark, data_dir), column_share, row_share
    )
    reduced = Workspace(spark, out_dir).save("reduced", nan_as_null(dense))
    return reduced.select(
        PARCEL_ID,
        missing.non_null_count_per_row(reduced, reduced.columns).alias("filled_count"),
        F.lit(",".join(reduced.columns)).alias("kept_columns"),
    )


def sparse_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns and rows retained by each pair of thresholds, to help tune them."""
    return missing.sweep_sparse_thresholds(
        read_raw_properties(spark, data_dir), SWEPT_PERCENTS
    )


def _impute_with_filled_count(properties: DataFrame, imputer: Imputer) -> DataFrame:
    with_counts = properties.withColumn("filled_count", imputer.gaps(properties))
    return imputer.transform(with_counts).select(
        PARCEL_ID, *imputer.fills, "filled_count"
    )


def impute_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save exact medians on sold properties, then impute missing values in all of them."""
    sold = materialize(
        read_sold_properties(spark, data_dir, FILLED_WITH_MEDIAN).drop(PARCEL_ID)
    )
    imputer = Imputer.fit_median(sold, FILLED_WITH_MEDIAN)
    Workspace(spark, out_dir).save_fit("medians", imputer)
    return _impute_with_filled_count(
        read_properties(spark, data_dir, PARCEL_ID, *imputer.fills), imputer
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in numeric and string columns with each column's mode."""
    join_key = "heatingorsystemtypeid"
    base_df = read_properties(
        spark, data_dir, PARCEL_ID, "unitcnt", "censustractandblock", join_key
    )
    properties = lookup_join(
        base_df, read_table(spark, data_dir, "heatingorsystemtype"), [join_key]
    )
    return _impute_with_filled_count(
        properties, Imputer.fit_mode(properties, FILLED_WITH_MODE)
    )


def iqr_fences(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Report each measure's IQR fences and how many rows filtering on them would remove."""
    properties = read_raw_properties(spark, data_dir)
    return outliers.build_fence_report(
        properties, IqrFences.fit(properties, double_columns(properties), k)
    )


def remove_outliers(
    spark: SparkSession,
    data_dir: str,
    k: float = 1.5,
    exclude: Sequence[str] = (PARCEL_ID,),
) -> DataFrame:
    """Keep properties strictly inside the IQR fences of every numeric column not in ``exclude``."""
    columns = [PARCEL_ID, *HOME_MEASURES, "fips", "propertycountylandusecode"]
    properties = read_raw_properties(spark, data_dir).select(columns)
    return nan_as_null(
        IqrFences.fit(properties, k=k, exclude=exclude).transform(properties)
    )


def remove_outliers_keep_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: float = 1.5
) -> DataFrame:
    """Remove outliers on the wide table's continuous columns, keeping nulls and boundary values.

    Nearly every property is missing some measure, so strict filtering would drop every row.
    """
    workspace = Workspace(spark, out_dir)
    properties = read_raw_properties(spark, data_dir)
    fences = IqrFences.fit(
        properties,
        double_columns(properties),
        k,
        OUTLIER_EXEMPT_COLUMNS,
        min_distinct=10,
    )
    workspace.report("fences", fences.findings())
    is_inlier = fences.inside(inclusive=True, keep_missing=True)
    inliers = workspace.save("kept", nan_as_null(properties.filter(is_inlier)))
    return inliers.select(
        PARCEL_ID,
        missing.non_null_count_per_row(inliers, fences.columns).alias("tested_cells"),
        F.lit(",".join(fences.columns)).alias("tested_columns"),
    )


def approx_remove_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove assessed value and tax outliers with approximate quartiles, which need fewer scans."""
    properties = read_raw_properties(spark, data_dir)
    amount_cols = {"value": ASSESSED_VALUE, "tax": "taxamount"}
    fences = IqrFences.fit(
        properties, list(amount_cols.values()), rank_error=ONE_SCAN_ERROR
    )
    quartile_cols = [
        F.lit(getattr(fences.bounds(name), quartile))
        .cast("double")
        .alias(f"{prefix}_{quartile}")
        for prefix, name in amount_cols.items()
        for quartile in ("q1", "q3")
    ]
    inliers = Workspace(spark, out_dir).save(
        "kept", nan_as_null(fences.transform(properties))
    )
    return inliers.select(PARCEL_ID, *fences.columns, *quartile_cols)


def upper_outlier_distance(
    spark: SparkSession, data_dir: str, k: float = 1.5
) -> DataFrame:
    """Compute each measure's distance above its upper fence for every property."""
    properties = read_raw_properties(spark, data_dir)
    fences = IqrFences.fit(properties, double_columns(properties), k)
    distance_cols = [name + DISTANCE_SUFFIX for name in fences.columns]
    return fences.with_upper_distances(properties).selectExpr(PARCEL_ID, *distance_cols)


def upper_outlier_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: float = 1.5
) -> DataFrame:
    """Summarize each measure's distances above its upper fence, and save their histograms."""
    workspace = Workspace(spark, out_dir)
    properties = read_raw_properties(spark, data_dir)
    fences = IqrFences.fit(properties, double_columns(properties), k)
    distances = fences.with_upper_distances(properties, suffix="")
    report, _ = run_concurrently(
        spark,
        lambda: outliers.describe_upper_outliers(properties, fences),
        lambda: workspace.save(
            "distance_histograms", histogram(distances, fences.columns)
        ),
    )
    return report


def outliers_by_postal_area(
    spark: SparkSession, data_dir: str, k: float = 1.5
) -> DataFrame:
    """Return the properties whose assessed value is an outlier within their postal code."""
    properties = read_properties(
        spark, data_dir, PARCEL_ID, POSTAL_CODE, ASSESSED_VALUE
    )
    return outliers.find_outliers_by_group(properties, ASSESSED_VALUE, [POSTAL_CODE], k)
