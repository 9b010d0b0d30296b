"""Train, select and evaluate an assessed value model on the prepared property splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.columns import conform_to_schema
from tableprep.operators.evaluate import compare_to_baseline, error_totals
from tableprep.operators.feature_selection import (
    elimination_ranks,
    elimination_report,
    f_scores,
    f_test_report,
    select_top_k,
)
from tableprep.operators.fitted import Chain
from tableprep.operators.linear import LinearModel, Moments
from tableprep.operators.missing import non_null_count_per_row
from tableprep.operators.scale import MinMaxScaler
from tableprep.operators.split import TEST, VALIDATE, get_train_rows
from tableprep.plans.housing import ASSESSED_VALUE, PARCEL_ID
from tableprep.plans.modelling import FEATURES, MODEL_COLUMNS
from tableprep.plans.property_prep import PrepConfig, prepare, split_and_scale
from tableprep.sources.workspace import Workspace

__all__ = ["property_model_selection"]

K_BEST, ELIMINATION = "k_best", "elimination"


def _build_scaled_splits(
    workspace: Workspace, data_dir: str, settings: dict
) -> tuple[DataFrame, MinMaxScaler]:
    """Return the splits, with scaled model columns and unscaled target ``y``, and the scaler."""
    if settings or not (
        workspace.table("splits").exists() and workspace.has_fit("scaler")
    ):
        config = PrepConfig(**settings)
        split_and_scale(
            prepare(workspace, data_dir, config).imputed(), workspace, config.seed
        )
    column_ranges = workspace.load_fit("scaler").extremes
    scaler = MinMaxScaler(
        {name: column_ranges[name] for name in MODEL_COLUMNS if name in column_ranges}
    )
    columns_ddl = ", ".join(f"{name} double" for name in MODEL_COLUMNS)
    splits_df = conform_to_schema(
        workspace.table("splits").read(),
        f"{PARCEL_ID} bigint, split string, {columns_ddl}",
    )
    return scaler.transform(splits_df.withColumn("y", F.col(ASSESSED_VALUE))), scaler


def _unscale_target(model: LinearModel, scaler: MinMaxScaler) -> LinearModel:
    """Return an equivalent model that predicts the unscaled target from scaled features."""
    if model.intercept is None:
        return model
    offset, scale = scaler.centres_and_spreads().get(ASSESSED_VALUE, (0, 1))
    coefficients = {
        name: coef * (scale or 1) for name, coef in model.coefficients.items()
    }
    return LinearModel(coefficients, offset + model.intercept * (scale or 1))


def _select_best_model(predictions_df: DataFrame, workspace: Workspace) -> str:
    """Return the name of the model with the lowest validation SSE.

    Saves error metrics for both models, but test metrics only for the selected one.
    """
    unpivoted_df = predictions_df.unpivot(
        ["split", "y"], [K_BEST, ELIMINATION], "model", "yhat"
    )
    totals_df = workspace.save(
        "error_totals", error_totals(unpivoted_df, by=["model", "split"])
    )
    validation_df = totals_df.filter((F.col("split") == VALIDATE) & (F.col("n") > 0))
    sse_by_model = dict(validation_df.select("model", "sse").collect())
    best_model_name = (
        ELIMINATION
        if sse_by_model and sse_by_model[ELIMINATION] < sse_by_model[K_BEST]
        else K_BEST
    )

    errors_df = compare_to_baseline(totals_df, ["model", "split"])
    is_test = F.col("split") == TEST
    test_errors_df = errors_df.filter(is_test & (F.col("model") == best_model_name))
    workspace.save_all(
        {"errors": errors_df.filter(~is_test), "test_errors": test_errors_df}
    )
    return best_model_name


def property_model_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: int = 3,
    **settings,
) -> DataFrame:
    """Fit one model per feature selector, select the best on validation and evaluate it on test.

    Splits saved in ``out_dir`` are reused unless preprocessing ``settings`` are given. Predictions
    and errors are in dollars. The saved ``model`` includes a scaler for its features, so it can be
    applied directly to unscaled properties.
    """
    workspace = Workspace(spark, out_dir)
    splits_df, scaler = _build_scaled_splits(workspace, data_dir, settings)
    moments = Moments.of(get_train_rows(splits_df), FEATURES, ASSESSED_VALUE)
    ranks = elimination_ranks(moments, features)
    workspace.save_all(
        {
            f"selection/{K_BEST}": f_test_report(spark, moments, features),
            f"selection/{ELIMINATION}": elimination_report(spark, ranks),
        }
    )
    feature_sets = {
        K_BEST: select_top_k(f_scores(moments), features),
        ELIMINATION: [name for name in FEATURES if ranks[name] == 1],
    }
    models = {
        name: _unscale_target(moments.solve(columns), scaler)
        for name, columns in feature_sets.items()
    }

    is_complete = non_null_count_per_row(splits_df, MODEL_COLUMNS) == len(MODEL_COLUMNS)
    predictions_df = splits_df.withColumns(
        {
            name: F.when(is_complete, model.prediction())
            for name, model in models.items()
        }
    )
    best_model_name = _select_best_model(predictions_df, workspace)
    feature_ranges = {
        name: bounds
        for name, bounds in scaler.extremes.items()
        if name in feature_sets[best_model_name]
    }
    workspace.save_fit(
        "model", Chain([MinMaxScaler(feature_ranges), models[best_model_name]])
    )
    excluded_counts = dict(
        splits_df.filter(~is_complete).groupBy("split").count().collect()
    )
    workspace.report(
        "rows", {"used": moments.n, "left_out_for_missing_values": excluded_counts}
    )

    def lit_if_fitted(value: str) -> Column:
        return F.lit(value if moments.n else None).cast("string")

    return predictions_df.select(
        PARCEL_ID,
        "split",
        "y",
        *[
            lit_if_fitted(",".join(columns)).alias(f"{name}_features")
            for name, columns in feature_sets.items()
        ],
        *[F.col(name).alias(f"{name}_yhat") for name in models],
        lit_if_fitted(best_model_name).alias("chosen"),
    )
