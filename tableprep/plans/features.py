"""Feature engineering jobs: encoding, splitting and scaling."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators.charts import scaled_histograms
from tableprep.operators.encode import encode_sparse, fit_vocabulary
from tableprep.operators.fitted import Chain, Fitted
from tableprep.operators.impute import Imputer
from tableprep.operators.outliers import OutlierFlagger
from tableprep.operators.quantiles import ONE_SCAN_ERROR
from tableprep.operators.scale import (
    MinMaxScaler,
    QuantileScaler,
    RobustScaler,
    StandardScaler,
)
from tableprep.operators.split import (
    SEED,
    single_row_classes,
    split_by_hash,
    split_exact,
)
from tableprep.plans.housing import (
    LIVING_AREA,
    PARCEL_ID,
    read_properties_with_fit_flag,
    read_properties,
    read_transactions,
    read_sold_properties,
)
from tableprep.session import run_concurrently
from tableprep.sources.tables import read_table
from tableprep.sources.workspace import Workspace

__all__ = [
    "one_hot_fit_apply",
    "split_random",
    "split_stratified",
    "approx_split",
    "scale_minmax",
    "scale_standard",
    "scale_robust",
    "scale_quantile",
    "approx_scale_quantile",
    "scaling_comparison",
    "train_only_prep",
]

ENCODED = ["propertycountylandusecode", "propertyzoningdesc"]
SCALED = [
    "bathroomcnt",
    LIVING_AREA,
    "lotsizesquarefeet",
    "taxamount",
    "unitcnt",
    "poolcnt",
]
COMPARED = [LIVING_AREA, "lotsizesquarefeet", "taxamount"]
LEAK_FREE_MEASURES = [LIVING_AREA, "lotsizesquarefeet", "yearbuilt"]

SCALERS = {
    "minmax": MinMaxScaler,
    "standard": StandardScaler,
    "robust": RobustScaler,
    "quantile": QuantileScaler,
}


def one_hot_fit_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary on sold properties, save it, and sparse one-hot encode all properties."""
    fitted_vocabulary = fit_vocabulary(
        read_sold_properties(spark, data_dir, ENCODED), ENCODED
    )
    vocabulary = Workspace(spark, out_dir).save("vocabulary", fitted_vocabulary)
    properties = read_properties(spark, data_dir, PARCEL_ID, *ENCODED)
    return encode_sparse(properties, [PARCEL_ID], ENCODED, vocabulary)


def split_random(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly split the properties into exactly 56% train, 24% validation and 20% test."""
    split_df = split_exact(read_properties(spark, data_dir), [PARCEL_ID], seed)
    return (
        Workspace(spark, out_dir)
        .save_splits("splits", split_df)
        .select(PARCEL_ID, "split")
    )


def split_stratified(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the passengers into exact-size splits, stratified by ``survived``."""
    workspace = Workspace(spark, out_dir)
    passengers = read_table(spark, data_dir, "passengers")
    split_df, _ = run_concurrently(
        spark,
        lambda: split_exact(passengers, ["passenger_id"], seed, stratify="survived"),
        lambda: workspace.save(
            "single_row_classes", single_row_classes(passengers, "survived")
        ),
    )
    return workspace.save_splits("splits", split_df).select(
        "passenger_id", "survived", "split"
    )


def approx_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the transactions by hash of their ID.

    Split sizes are approximate, but existing assignments stay stable as new rows arrive.
    """
    split_df = split_by_hash(read_transactions(spark, data_dir), ["id"], seed)
    saved_df = Workspace(spark, out_dir).save_splits("splits", split_df)
    return saved_df.selectExpr("id AS transaction_id", PARCEL_ID, "split")


def _scale_properties(
    workspace: Workspace,
    data_dir: str,
    fit_scaler: Callable[[DataFrame, Sequence[str]], Fitted],
) -> DataFrame:
    properties = read_properties(workspace.spark, data_dir, PARCEL_ID, *SCALED)
    return workspace.save_fit("scaler", fit_scaler(properties, SCALED)).transform(
        properties
    )


def scale_minmax(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler on sold properties, save it, and apply it to all properties."""
    scaler = MinMaxScaler.fit(read_sold_properties(spark, data_dir, SCALED), SCALED)
    Workspace(spark, out_dir).save_fit("scaler", scaler)
    return scaler.transform(read_properties(spark, data_dir, PARCEL_ID, *SCALED))


def scale_standard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize numeric columns to zero mean and unit variance, and save the scaler."""
    return _scale_properties(Workspace(spark, out_dir), data_dir, StandardScaler.fit)


def scale_robust(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale numeric columns by their median and interquartile range, and save the scaler."""
    return _scale_properties(Workspace(spark, out_dir), data_dir, RobustScaler.fit)


def scale_quantile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map skewed columns to a uniform distribution using exact quantiles, and save the scaler."""
    return _scale_properties(Workspace(spark, out_dir), data_dir, QuantileScaler.fit)


def approx_scale_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the log error to a uniform distribution using approximate quantiles."""
    log_errors_df = read_transactions(spark, data_dir).selectExpr(
        "id AS transaction_id", "logerror", "logerror AS scaled"
    )
    return QuantileScaler.fit(
        log_errors_df, ["scaled"], rank_error=ONE_SCAN_ERROR
    ).transform(log_errors_df)


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram per column before and after applying each of the four scalers."""
    properties = read_properties(spark, data_dir, *COMPARED)
    fit_tasks = [
        partial(scaler_cls.fit, properties, COMPARED) for scaler_cls in SCALERS.values()
    ]
    return scaled_histograms(
        properties, COMPARED, dict(zip(SCALERS, run_concurrently(spark, *fit_tasks)))
    )


def fit_train_only_pipeline(train: DataFrame, columns: Sequence[str]) -> Chain:
    """Fit an outlier flagger on ``train``, then a median imputer and min-max scaler on inliers."""
    flagger = OutlierFlagger.fit(train, columns)
    inliers_df = train.filter(flagger.inside(keep_missing=True))
    imputer, scaler = run_concurrently(
        train.sparkSession,
        lambda: Imputer.fit_median(inliers_df, columns),
        lambda: MinMaxScaler.fit(inliers_df, columns),
    )
    return Chain([flagger, imputer, scaler])


def train_only_prep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag outliers, impute and scale all properties with a saved pipeline.

    The pipeline is fitted on sold properties only.
    """
    workspace = Workspace(spark, out_dir)
    properties = read_properties_with_fit_flag(spark, data_dir, LEAK_FREE_MEASURES)
    workspace.save_fit(
        "prep", fit_train_only_pipeline(properties.filter("in_fit"), LEAK_FREE_MEASURES)
    )
    prepared_df = workspace.load_fit("prep").transform(properties)
    return prepared_df.select(PARCEL_ID, "in_fit", "outlier", *LEAK_FREE_MEASURES)
