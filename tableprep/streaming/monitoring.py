"""Running statistics computed with stateful aggregations, so no batch is read twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.expressions import array_sql, number_sql, nan_as_null_sql
from tableprep.operators.cells import with_column_names
from tableprep.operators.columns import double_columns
from tableprep.operators.evaluate import error_totals, with_rmse_verdict
from tableprep.operators.filters import filter_non_null
from tableprep.operators.joins import latest_per_key
from tableprep.operators.profile import sample_std
from tableprep.plans.housing import MODEL_SCORES, PROPERTIES
from tableprep.sources.tables import UpsertTable
from tableprep.sources.workspace import Workspace
from tableprep.streaming.runner import (
    StreamJob,
    computed_once,
    deduplicate_stream,
    replay_table,
)

__all__ = ["stream_column_profile", "stream_model_errors"]

MODEL_DAY = ["model_name", "score_date"]


def profile_columns(stream: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that maintains the ``profile`` table.

    It holds missing-value counts for all columns and summary statistics for double columns.
    """
    measures = double_columns(stream)
    missing = array_sql(f"{nan_as_null_sql(field)} IS NULL" for field in stream.schema)
    values = array_sql(
        number_sql(c) if c in measures else "double(NULL)" for c in stream.columns
    )
    unpivoted = stream.selectExpr(
        f"{missing} AS missing", f"{values} AS measured"
    ).selectExpr("missing", "posexplode_outer(measured) AS (column_no, value)")
    stats = unpivoted.groupBy("column_no").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(missing[column_no]) AS num_rows_missing"),
        F.expr(
            "100D * count_if(missing[column_no]) / count(*) AS percent_rows_missing"
        ),
        F.avg("value").alias("mean_value"),
        sample_std("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    profile = with_column_names(stats, stream.columns)
    table = workspace.table("profile")
    table.create(profile.schema)

    def write_batch(batch: DataFrame, _: int) -> None:
        table.replace(batch)

    return StreamJob(
        workspace, profile, write_batch, table.read, output_mode="complete"
    )


def monitor_errors(scores: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that upserts each batch's updated daily error metrics into ``daily_errors``."""
    valid_scores = filter_non_null(
        scores, ["model_name", "scored_at", "y", "yhat"]
    ).selectExpr("score_id", "model_name", "date(scored_at) AS score_date", "y", "yhat")
    totals = error_totals(deduplicate_stream(valid_scores, "score_id"), by=MODEL_DAY)
    daily_errors = with_rmse_verdict(totals).selectExpr(
        *MODEL_DAY, "n", "sse", "model_rmse AS rmse", "baseline_rmse", "better"
    )

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        """Return the latest row per model and day, ordering by ``n`` since it only increases."""
        return latest_per_key(df, MODEL_DAY, ["n"])

    table = UpsertTable(
        workspace.spark, workspace.path("daily_errors"), get_latest_metrics
    )
    table.create(daily_errors.schema)
    write_batch = computed_once(table.upsert)
    return StreamJob(
        workspace, daily_errors, write_batch, table.compact, output_mode="update"
    )


def stream_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a running profile of every column in the properties stream."""
    workspace = Workspace(spark, out_dir)
    return profile_columns(
        replay_table(workspace, data_dir, PROPERTIES), workspace
    ).catch_up()


def stream_model_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each model's daily RMSE against a mean baseline, grouping scores by event date."""
    workspace = Workspace(spark, out_dir)
    return monitor_errors(
        replay_table(workspace, data_dir, MODEL_SCORES), workspace
    ).catch_up()
