"""Customer jobs: CSV ingestion, profiling and preprocessing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tableprep.operators.columns import conform_to_schema, drop_columns, widen_numbers
from tableprep.operators.outliers import IqrFences
from tableprep.operators.scale import MinMaxScaler
from tableprep.operators.split import SEED, split_exact, get_train_rows
from tableprep.operators.summary import summarize
from tableprep.plans.any_table import prepare_table
from tableprep.session import checkpoint, run_concurrently
from tableprep.sources import csv_files
from tableprep.sources.csv_archives import get_archive_records, restore_files
from tableprep.sources.origins import Origin
from tableprep.sources.tables import read_table, table_path
from tableprep.sources.workspace import Workspace

__all__ = [
    "csv_load",
    "csv_infer_schema",
    "summary_report",
    "mall_customer_prep",
    "source_to_splits",
]

CUSTOMERS = "mall_customers"
CUSTOMER_FILES = "mall_customer_csv"
CUSTOMER = "customer_id"
CUSTOMER_MEASURES = ["age", "annual_income", "spending_score"]

CUSTOMER_FILE_SCHEMA = StructType(
    [
        StructField(CUSTOMER, LongType()),
        StructField("gender", StringType()),
        StructField("age", LongType()),
        StructField("annual_income", DoubleType()),
        StructField("spending_score", LongType()),
    ]
)


def csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the customer CSV files with an explicit schema and quarantine malformed lines.

    Writes typed rows to ``customers``, malformed lines to ``quarantine`` and files with
    mismatched headers to ``unexpected_headers``.
    """
    workspace = Workspace(spark, out_dir)
    archive_df = read_table(spark, data_dir, CUSTOMER_FILES)
    files = restore_files(archive_df, workspace.table("customer_files", "text"))
    parsed_df, unexpected_headers_df = csv_files.parse_with_headers(
        files.lines(spark.read), CUSTOMER_FILE_SCHEMA
    )
    workspace.save_all(
        {
            "customers": csv_files.good_rows(parsed_df),
            "quarantine": csv_files.bad_lines(parsed_df),
            "unexpected_headers": unexpected_headers_df,
        }
    )
    return parsed_df


def csv_infer_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the customer CSV schema from all rows and save the rows cast to that schema."""
    records_df = get_archive_records(read_table(spark, data_dir, CUSTOMER_FILES))
    fields_df = csv_files.parse_text_fields(records_df, CUSTOMER_FILE_SCHEMA.names)
    inferred_types_df = checkpoint(csv_files.infer_types(fields_df))
    typed_df = conform_to_schema(fields_df, csv_files.to_ddl_schema(inferred_types_df))
    Workspace(spark, out_dir).save("customers", typed_df)
    return inferred_types_df


def summary_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = CUSTOMERS,
) -> DataFrame:
    """Profile a table: summary statistics, value counts, histogram bins and null counts.

    Works on any ``table``, using its first column as the row key. The saved summary also includes
    the first rows, each column's position and type, and the missing values per row.
    """
    df = read_table(spark, data_dir, table)
    summary = summarize(df, key=df.columns[:1])
    return Workspace(spark, out_dir).save_summary("summary", summary).figures()


def prepare_customers(
    customers: DataFrame, workspace: Workspace, k: float = 1.5, seed: int = SEED
) -> DataFrame:
    """Remove outliers, then encode, split and scale the customers.

    Saves the fitted encoder and scaler along with the train, validation and test splits.
    """
    inliers_df = IqrFences.fit(customers, k=k, exclude=[CUSTOMER]).transform(customers)
    split_df, encoder = run_concurrently(
        workspace.spark,
        lambda: split_exact(inliers_df, [CUSTOMER], seed),
        lambda: workspace.save_fit(
            "encoder", workspace.fit_encoder(inliers_df, ["gender"])
        ),
    )
    scaler = workspace.save_fit(
        "scaler", MinMaxScaler.fit(get_train_rows(split_df), CUSTOMER_MEASURES)
    )
    scaled_df = scaler.transform(split_df, suffix="_scaled")
    workspace.save_splits(
        "splits", drop_columns(encoder.transform(scaled_df), ["gender", CUSTOMER])
    )
    return encoder.with_flag_arrays(scaled_df).select(
        CUSTOMER,
        *CUSTOMER_MEASURES,
        "gender_flags",
        "split",
        *[f"{name}_scaled" for name in CUSTOMER_MEASURES],
    )


def mall_customer_prep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Origin | None = None,
    refresh: bool = False,
    k: float = 1.5,
    seed: int = SEED,
) -> DataFrame:
    """Build scaled splits from the customer source and save a summary of the raw table.

    ``source`` defaults to the stored table; the same rows produce the same splits regardless of
    source. The extract is saved and reused unless ``refresh`` is set.
    """
    workspace = Workspace(spark, out_dir)
    default_source = Origin(data_dir, lambda _: read_table(spark, data_dir, CUSTOMERS))
    customers = widen_numbers(
        Origin.of(source or default_source).extract(workspace, CUSTOMERS, refresh)
    )
    prepared_df, _ = run_concurrently(
        spark,
        lambda: prepare_customers(customers, workspace, k, seed),
        lambda: workspace.save_summary("summary", summarize(customers, [CUSTOMER])),
    )
    return prepared_df


def source_to_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Origin | None = None,
    refresh: bool = False,
    labels: Sequence[str] = (CUSTOMER,),
    column_share: float = 0.5,
    row_share: float = 0.75,
    k: float = 1.5,
    seed: int = SEED,
) -> DataFrame:
    """Extract any table and build cleaned, outlier-filtered, encoded and scaled splits.

    ``source`` defaults to the customer CSV files. As with any CSV source, malformed lines are
    written to ``quarantine``. The extract is saved and reused unless ``refresh`` is set. See
    ``prepare_table`` for the remaining parameters.
    """

    def load_valid_rows(workspace: Workspace) -> DataFrame:
        return csv_files.good_rows(csv_load(spark, data_dir, workspace.root)).drop(
            "file_name"
        )

    workspace = Workspace(spark, out_dir)
    origin = Origin.of(
        source or Origin(table_path(data_dir, CUSTOMER_FILES), load_valid_rows)
    )
    source_df = origin.extract(workspace, "source", refresh)
    return prepare_table(source_df, workspace, labels, column_share, row_share, k, seed)
