"""DuckDB reference queries for the evaluation jobs."""

from tableprep.plans.shared_sql import (
    HOUSING_CTES,
    bins_sql,
    in_bin_sql,
    nan_as_null_sql,
)

_SCORES_CTES = f"""{HOUSING_CTES},
    scores AS (FROM {nan_as_null_sql("model_scores")} WHERE y IS NOT NULL AND yhat IS NOT NULL),
    totals AS (
        SELECT model_name, count(*) AS n, sum((y - yhat) ** 2) AS sse,
               sum((yhat - mean) ** 2) AS ess, sum((y - mean) ** 2) AS baseline
        FROM (SELECT *, avg(y) OVER (PARTITION BY model_name) AS mean FROM scores)
        WHERE model_name IS NOT NULL GROUP BY model_name)"""

MODEL_EVALUATION_REPORT_SQL = f"""{_SCORES_CTES}
    SELECT model_name, unnest(['SSE', 'MSE', 'RMSE']) AS metric, n, delivered - n AS skipped,
           unnest([baseline, baseline / n, sqrt(baseline / n)]) AS baseline_metrics,
           unnest([sse, sse / n, sqrt(sse / n)]) AS model_metrics,
           sse < baseline AS better, sse < baseline AS better_overall
    FROM totals JOIN (SELECT model_name, count(*) AS delivered FROM model_scores GROUP BY ALL)
    USING (model_name)"""

REGRESSION_ERRORS_SQL = f"""{_SCORES_CTES}
    SELECT model_name, unnest(['SSE', 'ESS', 'TSS', 'MSE', 'RMSE']) AS metric, n,
           unnest([sse, ess, sse + ess, sse / n, sqrt(sse / n)]) AS model_metrics
    FROM totals"""

BASELINE_ERRORS_SQL = f"""{HOUSING_CTES}
    SELECT unnest(['SSE', 'MSE', 'RMSE']) AS metric, count(y) AS n, avg(y) AS baseline,
           unnest([count(y) * var_pop(y), var_pop(y), stddev_pop(y)]) AS baseline_metrics
    FROM (SELECT taxvaluedollarcnt AS y FROM properties)"""

RESIDUALS_SQL = f"""{_SCORES_CTES}
    SELECT score_id, model_name, parcelid, y, yhat, y - yhat AS residual,
           calculatedfinishedsquarefeet, regionidzip
    FROM scores LEFT JOIN properties USING (parcelid)"""

RESIDUAL_GRID_SQL = f"""{_SCORES_CTES},
    points AS (
        SELECT 'yhat' AS column_name, model_name, yhat, y - yhat AS residual
        FROM scores WHERE model_name IS NOT NULL)
    SELECT model_name, a.bin AS yhat_bin, b.bin AS residual_bin, a.lower_edge AS yhat_from,
           a.upper_edge AS yhat_to, b.lower_edge AS residual_from, b.upper_edge AS residual_to,
           count(*) AS n
    FROM points JOIN {bins_sql("points", "yhat")} a ON {in_bin_sql("yhat", "a")}
    JOIN {bins_sql("points", "residual")} b ON {in_bin_sql("residual", "b")} GROUP BY ALL"""

PREDICTION_CURVE_SQL = f"""{_SCORES_CTES},
    points AS (
        SELECT 'area' AS column_name, model_name, calculatedfinishedsquarefeet AS x, y, yhat
        FROM scores JOIN properties USING (parcelid) WHERE model_name IS NOT NULL)
    SELECT model_name, bin, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
           avg(yhat) AS mean_yhat
    FROM points JOIN {bins_sql("points")} b ON {in_bin_sql("x", "b")} GROUP BY ALL"""

ERRORS_BY_SEGMENT_SQL = f"""{_SCORES_CTES}
    SELECT model_name, regionidcounty, propertylandusedesc, count(*) AS n,
           avg(y - yhat) AS mean_residual, sqrt(avg((y - yhat) ** 2)) AS model_rmse,
           stddev_pop(y) AS baseline_rmse, model_rmse < baseline_rmse AS better
    FROM scores JOIN properties USING (parcelid)
    JOIN propertylandusetype USING (propertylandusetypeid)
    WHERE model_name IS NOT NULL AND regionidcounty IS NOT NULL AND propertylandusedesc IS NOT NULL
    GROUP BY model_name, regionidcounty, propertylandusedesc"""
