"""DuckDB reference queries for the final output of the monitoring streams."""

from tableprep.plans.shared_sql import HOUSING_CTES, nan_as_null_sql

STREAM_COLUMN_PROFILE_SQL = f"""{HOUSING_CTES}
    SELECT column_name, count(*) AS row_count, count(*) - count(text) AS num_rows_missing,
           100 * num_rows_missing / row_count AS percent_rows_missing, avg(v) AS mean_value,
           stddev_samp(v) AS std_value, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT *, if(type = 'DOUBLE', x, NULL) AS v FROM cells) GROUP BY column_name"""

STREAM_MODEL_ERRORS_SQL = f"""
    SELECT model_name, scored_at::DATE AS score_date, count(*) AS n, sum((y - yhat) ** 2) AS sse,
           sqrt(sse / n) AS rmse, stddev_pop(y) AS baseline_rmse, rmse < baseline_rmse AS better
    FROM (SELECT DISTINCT * FROM {nan_as_null_sql("model_scores")})
    WHERE model_name IS NOT NULL AND scored_at IS NOT NULL AND y IS NOT NULL AND yhat IS NOT NULL
    GROUP BY model_name, score_date"""
