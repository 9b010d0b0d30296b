"""Regression error metrics and comparison against a baseline that predicts the mean."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import column, constant_sql, number
from tableprep.operators.columns import make_private_aliases, with_sql
from tableprep.operators.filters import filter_non_null


def error_totals(
    df: DataFrame,
    actual: str = "y",
    predicted: str = "yhat",
    by: Sequence[str] = (),
    baseline: float | None = None,
) -> DataFrame:
    """Compute ``n, skipped, mean_residual, sse, ess, baseline_sse`` for each group.

    Rows missing either value count as ``skipped``. ``baseline`` defaults to the group mean; pass
    a constant, such as the training mean, to override it. This is a single aggregation, so it
    also works on streaming DataFrames.
    """
    group_aliases = make_private_aliases(
        by, ["n", "skipped", "mean_residual", "sse", "ess", "baseline_sse"]
    )
    y, yhat = number(actual), number(predicted)
    pairs_df = df.select(
        *(column(name).alias(alias) for alias, name in group_aliases.items()),
        F.when(yhat.isNotNull(), y).alias("_y"),
        F.when(y.isNotNull(), yhat).alias("_yhat"),
    )
    agg_df = pairs_df.groupBy(*group_aliases).agg(
        F.expr("count(_y) AS n"),
        F.expr("count(*) - count(_y) AS skipped"),
        F.expr("avg(_y - _yhat) AS mean_residual"),
        F.expr(f"coalesce(avg(_y - {constant_sql(baseline)}), 0) AS baseline_residual"),
        F.expr("sum((_y - _yhat) * (_y - _yhat)) AS squares"),
        F.expr("if(min(_y) < max(_y), regr_syy(_y, _yhat), 0) AS target_spread"),
        F.expr("if(min(_yhat) < max(_yhat), regr_sxx(_y, _yhat), 0) AS model_spread"),
    )
    # The SSE of a constant prediction is the SSE of the mean plus a bias term. In this form,
    # rounding error can never make a model that predicts the mean appear to beat the mean baseline.
    bias_sql = "n * mean_residual * mean_residual"
    return agg_df.select(
        *group_aliases,
        "n",
        "skipped",
        "mean_residual",
        F.expr(f"if(model_spread = 0, target_spread + {bias_sql}, squares) AS sse"),
        F.expr(f"model_spread + {bias_sql} AS ess"),
        F.expr(
            "target_spread + n * baseline_residual * baseline_residual AS baseline_sse"
        ),
    ).withColumnsRenamed(group_aliases)


def _metrics_from_sse(sse: str) -> dict[str, str]:
    return {
        "SSE": sse,
        "MSE": f"try_divide({sse}, n)",
        "RMSE": f"sqrt(try_divide({sse}, n))",
    }


def _beats_baseline_sql(model: str, baseline: str) -> str:
    """Build a SQL predicate that the model error is strictly lower than the baseline error.

    An infinite target makes the baseline NaN, which Spark orders above every other value.
    """
    return f"({model} < {baseline} AND NOT isnan({baseline}))"


def _unpivot_metrics(**column_exprs: Mapping[str, str]) -> Column:
    """Stack ``metric`` and one column per keyword argument, which maps metric names to SQL."""
    metrics = next(iter(column_exprs.values()))
    rows = [
        f"'{metric}', " + ", ".join(exprs[metric] for exprs in column_exprs.values())
        for metric in metrics
    ]
    return F.expr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (metric, {', '.join(column_exprs)})"
    )


def error_metrics(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return SSE, ESS, TSS, MSE and RMSE as five rows per non-empty group of ``error_totals``.

    TSS is SSE plus ESS. This equals the target's sum of squared deviations only for a
    least-squares fit evaluated on its own training data.
    """
    metric_exprs = {"SSE": "sse", "ESS": "ess", "TSS": "sse + ess"} | _metrics_from_sse(
        "sse"
    )
    long_df = totals_df.filter("n > 0").select(
        "*", _unpivot_metrics(model_metrics=metric_exprs)
    )
    return long_df.select(*map(column, by), "metric", "n", "model_metrics")


def baseline_metrics(df: DataFrame, target: str) -> DataFrame:
    """Return the SSE, MSE and RMSE of always predicting the target mean, the ``baseline``."""
    totals_df = df.select(number(target).alias("y")).selectExpr(
        "count(y) AS n",
        "avg(y) AS baseline",
        "regr_syy(y, y) * int(min(y) < max(y)) AS sse",
    )
    long_df = totals_df.select(
        "n", "baseline", _unpivot_metrics(baseline_metrics=_metrics_from_sse("sse"))
    )
    return long_df.select("metric", "n", "baseline", "baseline_metrics")


def compare_to_baseline(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare model and baseline SSE, MSE and RMSE from ``error_totals``. Ties are not ``better``."""
    model = _metrics_from_sse("sse")
    baseline = _metrics_from_sse("baseline_sse")
    better_overall_sql = " AND ".join(
        _beats_baseline_sql(model[metric], baseline[metric]) for metric in model
    )
    long_df = totals_df.filter("n > 0").select(
        "*",
        F.expr(better_overall_sql).alias("better_overall"),
        _unpivot_metrics(baseline_metrics=baseline, model_metrics=model),
    )
    return long_df.select(
        *map(column, by),
        "metric",
        "n",
        "skipped",
        "baseline_metrics",
        "model_metrics",
        F.expr(_beats_baseline_sql("model_metrics", "baseline_metrics")).alias(
            "better"
        ),
        "better_overall",
    )


def with_rmse_verdict(totals_df: DataFrame) -> DataFrame:
    """Add ``model_rmse``, ``baseline_rmse`` and ``better`` to the output of ``error_totals``."""
    model, baseline = (
        _metrics_from_sse(sse)["RMSE"] for sse in ("sse", "baseline_sse")
    )
    rmse_exprs = {"model_rmse": model, "baseline_rmse": baseline}
    return with_sql(
        totals_df, {**rmse_exprs, "better": _beats_baseline_sql(model, baseline)}
    )


def with_residuals(
    df: DataFrame, actual: str = "y", predicted: str = "yhat"
) -> DataFrame:
    """Drop rows missing either value and add ``residual``, which is actual minus predicted."""
    complete_df = filter_non_null(df, [actual, predicted])
    return complete_df.withColumn("residual", number(actual) - number(predicted))
