"""Streaming ingestion and preprocessing of customer CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.fitted import Chain
from tableprep.operators.impute import Imputer
from tableprep.operators.missing import non_null_count_per_row
from tableprep.operators.outliers import OutlierFlagger
from tableprep.operators.scale import MinMaxScaler
from tableprep.plans.customers import (
    CUSTOMER,
    CUSTOMER_FILE_SCHEMA,
    CUSTOMER_FILES,
    CUSTOMER_MEASURES,
    CUSTOMERS,
)
from tableprep.session import run_concurrently
from tableprep.sources import csv_files
from tableprep.sources.csv_archives import restore_new_lines
from tableprep.sources.tables import read_table
from tableprep.sources.workspace import Workspace
from tableprep.streaming.runner import (
    StreamJob,
    make_append_writer,
    make_batched_reader,
)

__all__ = ["stream_csv_ingest", "stream_apply_fitted"]


def _read_line_stream(workspace: Workspace, data_dir: str) -> DataFrame:
    files = restore_new_lines(
        read_table(workspace.spark, data_dir, CUSTOMER_FILES),
        workspace.table("customer_files", "text"),
        workspace.table("received_lines"),
    )
    return files.lines(make_batched_reader(workspace.spark, files.count_parts()))


def _summarize_load(customers: DataFrame, quarantine: DataFrame) -> DataFrame:
    columns = CUSTOMER_FILE_SCHEMA.names
    null_count = (len(columns) - non_null_count_per_row(customers, columns)).alias(
        "nulls"
    )
    lines = customers.select("file_name", "annual_income", null_count).unionByName(
        quarantine.select("file_name"), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        F.expr("count(nulls) AS good_rows"),
        F.expr("count_if(nulls IS NULL) AS bad_rows"),
        F.expr("coalesce(sum(nulls), 0) AS null_cells"),
        F.expr("avg(annual_income) AS mean_income"),
    )


def ingest_files(lines: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that appends valid rows to ``customers`` and malformed lines to ``quarantine``.

    ``lines`` is a stream from ``csv_files.read_lines``. The job's result is a per-file summary.
    """
    parsed = csv_files.parse_records(
        csv_files.filter_data_lines(lines), CUSTOMER_FILE_SCHEMA
    )
    routes = {"customers": csv_files.good_rows, "quarantine": csv_files.bad_lines}

    def read_result() -> DataFrame:
        return _summarize_load(*[workspace.table(name).read() for name in routes])

    return StreamJob(
        workspace, parsed, make_append_writer(workspace, parsed, routes), read_result
    )


def fit_customer_prep(customers: DataFrame, workspace: Workspace) -> Chain:
    """Fit an outlier flagger, median imputer, min-max scaler and gender encoder.

    The encoder is always the last step of the returned chain.
    """
    flagger, scaler, encoder = run_concurrently(
        customers.sparkSession,
        lambda: OutlierFlagger.fit(customers, CUSTOMER_MEASURES),
        lambda: MinMaxScaler.fit(customers, CUSTOMER_MEASURES),
        lambda: workspace.fit_encoder(customers, ["gender"]),
    )
    imputer = Imputer(
        {name: flagger.bounds(name).median_value for name in CUSTOMER_MEASURES}
    )
    return Chain([flagger, imputer, scaler, encoder])


def prepare_customer_stream(
    lines: DataFrame, prep: Chain, workspace: Workspace
) -> StreamJob:
    """Build a job that transforms valid rows with ``prep`` and appends them to ``prepared``.

    ``prep`` flags outliers, imputes missing values, scales and one-hot encodes.
    """
    *steps, encoder = prep.steps

    def prepare(df: DataFrame) -> DataFrame:
        prepared = encoder.with_flag_arrays(
            Chain(steps).transform(csv_files.good_rows(df))
        )
        scaled_exprs = [f"{name} AS {name}_scaled" for name in CUSTOMER_MEASURES]
        return prepared.selectExpr(CUSTOMER, "outlier", *scaled_exprs, "gender_flags")

    parsed = csv_files.parse_records(
        csv_files.filter_data_lines(lines), CUSTOMER_FILE_SCHEMA
    )
    write_batch = make_append_writer(workspace, parsed, {"prepared": prepare})
    return StreamJob(workspace, parsed, write_batch, workspace.table("prepared").read)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming customer files into a typed table, quarantining malformed lines."""
    workspace = Workspace(spark, out_dir)
    return ingest_files(_read_line_stream(workspace, data_dir), workspace).catch_up()


def stream_apply_fitted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preprocess incoming customers using statistics fitted once on the static customers table."""
    workspace = Workspace(spark, out_dir)

    def fit() -> Chain:
        return fit_customer_prep(read_table(spark, data_dir, CUSTOMERS), workspace)

    prep, lines = run_concurrently(
        spark,
        lambda: workspace.fit_once("prep", fit),
        lambda: _read_line_stream(workspace, data_dir),
    )
    return prepare_customer_stream(lines, prep, workspace).catch_up()
