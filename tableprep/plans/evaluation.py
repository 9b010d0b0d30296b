"""Jobs that evaluate assessed value predictions from external models."""

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators import charts, evaluate
from tableprep.operators.filters import filter_non_null
from tableprep.operators.joins import lookup_join
from tableprep.plans.housing import (
    ASSESSED_VALUE,
    LIVING_AREA,
    MODEL_SCORES,
    PARCEL_ID,
    POSTAL_CODE,
    read_properties,
)
from tableprep.sources.tables import read_table
from tableprep.sources.workspace import Workspace

__all__ = [
    "model_evaluation_report",
    "regression_errors",
    "baseline_errors",
    "residuals",
    "residual_grid",
    "prediction_curve",
    "errors_by_segment",
]

MODEL = "model_name"


def _read_non_null_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [MODEL, PARCEL_ID, "y", "yhat"]
    return filter_non_null(read_table(spark, data_dir, MODEL_SCORES, *columns), columns)


def model_evaluation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each model's error metrics with the mean baseline and save the comparison."""
    scores = filter_non_null(read_table(spark, data_dir, MODEL_SCORES), [MODEL])
    comparison_df = evaluate.compare_to_baseline(
        evaluate.error_totals(scores, by=[MODEL]), [MODEL]
    )
    return Workspace(spark, out_dir).save("comparison", comparison_df)


def regression_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute SSE, ESS, TSS, MSE and RMSE per model, and report excluded row counts."""
    workspace = Workspace(spark, out_dir)
    scores = read_table(spark, data_dir, MODEL_SCORES)
    totals_df = workspace.save(
        "error_totals", evaluate.error_totals(scores, by=[MODEL])
    )
    excluded_counts_df = totals_df.selectExpr(
        "coalesce(sum(skipped), 0) AS missing_y_or_yhat",
        f"coalesce(sum(if({MODEL} IS NULL, n, 0)), 0) AS missing_only_model_name",
    )
    workspace.report("rows_left_out", excluded_counts_df.collect()[0].asDict())
    return evaluate.error_metrics(filter_non_null(totals_df, [MODEL]), [MODEL])


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for a baseline that always predicts the mean assessed value."""
    values_df = read_properties(spark, data_dir, ASSESSED_VALUE)
    return evaluate.baseline_metrics(values_df, ASSESSED_VALUE)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's residual with the property's living area and postal code."""
    scores = read_table(
        spark, data_dir, MODEL_SCORES, "score_id", MODEL, PARCEL_ID, "y", "yhat"
    )
    residuals_df = evaluate.with_residuals(scores)
    property_columns = [LIVING_AREA, POSTAL_CODE]
    properties = read_properties(spark, data_dir, PARCEL_ID, *property_columns)
    return lookup_join(residuals_df, properties, [PARCEL_ID]).select(
        *residuals_df.columns, *property_columns
    )


def residual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of predictions against residuals for each model's residual plot.

    A funnel or curve in the counts indicates that the errors depend on the predicted value.
    """
    scores = filter_non_null(read_table(spark, data_dir, MODEL_SCORES), [MODEL])
    grid = charts.scatter_grid(
        evaluate.with_residuals(scores), ["yhat"], "residual", by=[MODEL]
    )
    return grid.cells.selectExpr(
        MODEL,
        "x_bin AS yhat_bin",
        "y_bin AS residual_bin",
        "x_lower_edge AS yhat_from",
        "x_upper_edge AS yhat_to",
        "y_lower_edge AS residual_from",
        "y_upper_edge AS residual_to",
        "n",
    )


def prediction_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual and predicted values per model and living area bin."""
    living_areas = read_properties(spark, data_dir, PARCEL_ID, LIVING_AREA)
    scores = lookup_join(
        _read_non_null_scores(spark, data_dir), living_areas, [PARCEL_ID], "inner"
    )
    return charts.prediction_curve(scores, LIVING_AREA, by=[MODEL])


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's RMSE with the segment's mean baseline, by county and land use."""
    land_use_key = "propertylandusetypeid"
    segment_columns = ["regionidcounty", "propertylandusedesc"]
    properties = read_properties(
        spark, data_dir, PARCEL_ID, "regionidcounty", land_use_key
    )
    joined_df = lookup_join(
        _read_non_null_scores(spark, data_dir), properties, [PARCEL_ID], "inner"
    )
    land_use_types = read_table(spark, data_dir, "propertylandusetype")
    enriched_df = lookup_join(
        joined_df, land_use_types, [land_use_key], "inner", keys_from=properties
    )
    totals_df = evaluate.error_totals(
        filter_non_null(enriched_df, segment_columns), by=[MODEL, *segment_columns]
    )
    return evaluate.with_rmse_verdict(totals_df).select(
        MODEL,
        *segment_columns,
        "n",
        "mean_residual",
        "model_rmse",
        "baseline_rmse",
        "better",
    )
