"""Feature selection and linear regression jobs for predicting a property's assessed value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.expressions import constant_array, pick
from tableprep.operators.evaluate import compare_to_baseline, error_totals
from tableprep.operators.feature_selection import (
    eliminate,
    elimination_ranks,
    elimination_report,
    f_scores,
    f_test_report,
    select_forward,
    select_top_k,
)
from tableprep.operators.filters import filter_non_null
from tableprep.operators.fitted import Chain
from tableprep.operators.impute import Imputer
from tableprep.operators.linear import Moments, fit_line_per_group
from tableprep.operators.scale import MinMaxScaler
from tableprep.operators.split import (
    SEED,
    assign_consecutive_folds,
    split_exact,
    get_train_rows,
)
from tableprep.plans.housing import (
    ASSESSED_VALUE,
    LIVING_AREA,
    PARCEL_ID,
    POSTAL_CODE,
    read_properties_with_fit_flag,
    read_properties,
)
from tableprep.session import create_small_df
from tableprep.sources.workspace import Workspace

__all__ = [
    "select_k_best",
    "fit_linear",
    "eliminate_features",
    "elimination_path",
    "forward_select_features",
    "value_model_holdout",
    "score_all_properties",
    "models_by_postal_area",
]

FEATURES = [
    "bathroomcnt",
    "bedroomcnt",
    LIVING_AREA,
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "roomcnt",
    "yearbuilt",
]
MODEL_COLUMNS = [*FEATURES, ASSESSED_VALUE]


def _compute_and_report_moments(properties: DataFrame, workspace: Workspace) -> Moments:
    moments = Moments.of(properties, FEATURES, ASSESSED_VALUE)
    workspace.report(
        "rows", {"used": moments.n, "left_out_for_missing_values": moments.skipped}
    )
    return moments


def select_k_best(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Score each feature against the assessed value with an F-test and select the top ``k``."""
    workspace = Workspace(spark, out_dir)
    moments = _compute_and_report_moments(
        read_properties(spark, data_dir, *MODEL_COLUMNS), workspace
    )
    workspace.report("selection", {"features": select_top_k(f_scores(moments), k)})
    return f_test_report(spark, moments, k)


def fit_linear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a least-squares model of assessed value on eight features."""
    workspace = Workspace(spark, out_dir)
    properties = read_properties(spark, data_dir, *MODEL_COLUMNS)
    moments = _compute_and_report_moments(properties, workspace)
    model = workspace.save_fit("model", moments.solve())
    terms = {**model.coefficients, "intercept": model.intercept}
    coefficient = pick(terms.values() if moments.n else [], "double", "term_no")
    # Compute RMSE from the rows: deriving it from the moments loses precision for a close fit.
    return (
        properties.agg(model.rmse(ASSESSED_VALUE).alias("rmse"))
        .select(
            "rmse",
            F.posexplode(constant_array(terms, "string")).alias("term_no", "term"),
        )
        .select(
            "term",
            coefficient.alias("coefficient"),
            F.expr(f"{moments.n}L AS n"),
            "rmse",
        )
    )


def eliminate_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keep: int = 3
) -> DataFrame:
    """Rank features by recursive feature elimination, stopping when ``keep`` remain."""
    workspace = Workspace(spark, out_dir)
    moments = _compute_and_report_moments(
        read_properties(spark, data_dir, *MODEL_COLUMNS), workspace
    )
    ranks = elimination_ranks(moments, keep)
    workspace.report(
        "selection", {"features": [name for name in ranks if ranks[name] == 1]}
    )
    return elimination_report(spark, ranks)


def forward_select_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 3,
    folds: int = 5,
) -> DataFrame:
    """Run forward feature selection, maximizing cross-validated R-squared at each step.

    Folds are contiguous ranges of parcel IDs. Their moments are computed in a single scan and
    reused for every fit. No features are selected with fewer than two complete rows per fold.
    """
    workspace = Workspace(spark, out_dir)
    properties = read_properties(spark, data_dir, PARCEL_ID, *MODEL_COLUMNS)
    fold = assign_consecutive_folds(
        filter_non_null(properties, MODEL_COLUMNS), PARCEL_ID, folds
    )
    fold_moments = Moments.of_parts(properties, FEATURES, ASSESSED_VALUE, fold, folds)
    n = sum(m.n for m in fold_moments)
    skipped = sum(m.skipped for m in fold_moments)
    steps = select_forward(fold_moments, count) if n >= 2 * folds else []
    workspace.report("rows", {"used": n, "left_out_for_missing_values": skipped})
    workspace.report("selection", {"features": [step.added for step in steps]})
    rows = [
        (round_no, name, n, score, name == step.added)
        for round_no, step in enumerate(steps, 1)
        for name, score in step.scores.items()
    ]
    schema = "round_no int, feature string, n bigint, cv_r2 double, added boolean"
    return create_small_df(spark, rows, schema)


def elimination_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively eliminate scaled features down to one, with train and holdout RMSE per step.

    Sold properties form the training set and the rest form the holdout set. All models are
    evaluated in a single scan.
    """
    properties = read_properties_with_fit_flag(spark, data_dir, MODEL_COLUMNS)
    complete_df = filter_non_null(properties, MODEL_COLUMNS)
    in_fit = F.col("in_fit")
    scaled_df = MinMaxScaler.fit(complete_df.filter(in_fit), FEATURES).transform(
        complete_df
    )
    moments = Moments.of(scaled_df.filter(in_fit), FEATURES, ASSESSED_VALUE)
    steps = [
        F.struct(
            F.lit(len(model.coefficients)).alias("feature_count"),
            F.lit(",".join(model.coefficients)).alias("features"),
            F.lit(weakest_feature).alias("weakest"),
            model.rmse(ASSESSED_VALUE, in_fit).alias("train_rmse"),
            model.rmse(ASSESSED_VALUE, ~in_fit).alias("holdout_rmse"),
        )
        for model, weakest_feature in eliminate(moments)
    ]
    steps_df = scaled_df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
    return steps_df.filter(F.lit(moments.n > 0))


def value_model_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Select ``k`` features and fit a model on the training split, then score every split.

    Returns model and baseline predictions, where the baseline is the training target mean.
    Saves the model and an ``errors`` table comparing it with the baseline for each split.
    """
    workspace = Workspace(spark, out_dir)
    properties = read_properties(spark, data_dir, PARCEL_ID, *MODEL_COLUMNS)
    split_df = split_exact(
        filter_non_null(properties, MODEL_COLUMNS), [PARCEL_ID], seed
    )
    moments = Moments.of(get_train_rows(split_df), FEATURES, ASSESSED_VALUE)
    model = workspace.save_fit(
        "model", moments.solve(select_top_k(moments.correlations(), k))
    )
    predictions = model.transform(split_df).select(
        PARCEL_ID,
        "split",
        F.col(ASSESSED_VALUE).alias("y"),
        "yhat",
        F.lit(moments.target_mean).cast("double").alias("baseline"),
        F.lit(",".join(model.coefficients) if moments.n else None)
        .cast("string")
        .alias("features"),
    )
    totals = error_totals(predictions, by=["split"], baseline=moments.target_mean)
    workspace.save("errors", compare_to_baseline(totals, ["split"]))
    return predictions


def fit_value_model(train: DataFrame) -> Chain:
    """Fit a median imputer, then a linear model on the non-constant imputed features."""
    imputer = Imputer.fit_median(train, FEATURES)
    imputable_features = [
        name for name, median in imputer.fills.items() if median is not None
    ]
    moments = Moments.of(imputer.transform(train), imputable_features, ASSESSED_VALUE)
    return Chain([imputer, moments.solve(moments.varying_features())])


def score_all_properties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a value model on the sold properties and save a prediction for every property.

    A rerun with the same ``out_dir`` reuses the saved model without refitting.
    """
    workspace = Workspace(spark, out_dir)
    properties = read_properties_with_fit_flag(
        spark, data_dir, MODEL_COLUMNS
    ).withColumn("in_fit", F.col("in_fit") & F.isnotnull(ASSESSED_VALUE))
    model = workspace.fit_once(
        "model", lambda: fit_value_model(properties.filter("in_fit"))
    )
    predictions = model.transform(properties).withColumnRenamed(ASSESSED_VALUE, "y")
    return workspace.save(
        "predictions", predictions.select(PARCEL_ID, "in_fit", "y", "yhat")
    )


def models_by_postal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress assessed value on living area per postal code, reporting model and baseline RMSE."""
    properties = read_properties(
        spark, data_dir, POSTAL_CODE, LIVING_AREA, ASSESSED_VALUE
    )
    return fit_line_per_group(properties, LIVING_AREA, ASSESSED_VALUE, [POSTAL_CODE])
