"""Wide property pipeline: clean the snapshot, remove outliers, impute, explore, split and scale.

Stage outputs are saved so that downstream stages read from files instead of recomputing upstream
joins. Every job accepts the fields of ``PrepConfig`` as additional keyword arguments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.columns import (
    columns_containing,
    conform_to_schema,
    drop_columns,
    numeric_columns,
)
from tableprep.operators.explore import explore
from tableprep.operators.filters import exclude_values
from tableprep.operators.impute import Imputer
from tableprep.operators.missing import drop_sparse, non_null_count_per_row
from tableprep.operators.outliers import IqrFences
from tableprep.operators.profile import (
    compute_column_profile,
    find_continuous_columns,
    compute_quantiles_and_continuous_columns,
    compute_column_stats,
)
from tableprep.operators.quantiles import QuantilesByColumn
from tableprep.operators.scale import MinMaxScaler
from tableprep.operators.split import SEED, split_exact, get_train_rows
from tableprep.operators.summary import TableView, summarize_views
from tableprep.plans.acquisition import property_snapshot
from tableprep.plans.housing import ASSESSED_VALUE, OUTLIER_EXEMPT_COLUMNS, PARCEL_ID
from tableprep.session import run_concurrently
from tableprep.sources.origins import Origin
from tableprep.sources.workspace import Workspace

__all__ = [
    "property_clean",
    "property_trim_impute",
    "property_model_ready",
    "property_explore",
    "property_stage_audit",
]

# Land uses with more than one unit on the parcel.
MULTI_UNIT_USES = [
    "Duplex (2 Units, Any Combination)",
    "Triplex (3 Units, Any Combination)",
    "Quadruplex (4 Units, Any Combination)",
    "Planned Unit Development",
    "Cluster Home",
    "Commercial/Office/Residential Mixed Used",
]

# Columns that are redundant or irrelevant to a property's value.
UNUSED_COLUMNS = [
    "finishedsquarefeet6",
    "finishedsquarefeet12",
    "finishedsquarefeet13",
    "finishedsquarefeet15",
    "finishedsquarefeet50",
    "yardbuildingsqft17",
    "yardbuildingsqft26",
    "propertycountylandusecode",
    "propertyzoningdesc",
    "rawcensustractandblock",
    "unique_flag",
]

# Numeric columns that are easier to interpret in their original units.
NEVER_SCALED = ["latitude", "longitude", "yearbuilt", "censustractandblock", "logerror"]

FILLED_WITH_MODE = ["unitcnt", "heatingorsystemdesc", "censustractandblock"]
NOT_CHARTED = ["transactiondate", "censustractandblock", "assessmentyear"]

# The output schema is fixed: any of these columns dropped by cleaning is returned as all null.
MEASURES = [
    "bathroomcnt",
    "bedroomcnt",
    "calculatedbathnbr",
    "calculatedfinishedsquarefeet",
    "fips",
    "fullbathcnt",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "roomcnt",
    "unitcnt",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "assessmentyear",
    "landtaxvaluedollarcnt",
    "taxamount",
    "censustractandblock",
    "logerror",
]
TEXTS = ["propertylandusedesc", "heatingorsystemdesc", "transactiondate"]
LAYOUT = ", ".join(
    [f"{name} double" for name in MEASURES] + [f"{name} string" for name in TEXTS]
)


@dataclass(frozen=True)
class PrepConfig:
    """Configuration for the property preparation pipeline.

    Attributes:
        source: location of a prebuilt snapshot to read instead of the source tables.
        refresh: whether to fetch the snapshot again even if a saved copy exists.
        unused: names of the columns to drop.
        column_share: minimum fraction of non-null values required to keep a column.
        row_share: minimum fraction of the remaining columns that must be non-null to keep a row.
        k: IQR multiplier for the outlier fences.
        seed: random seed for the train/validate/test split.
    """

    source: str | Origin | None = None
    refresh: bool = False
    unused: Sequence[str] = tuple(UNUSED_COLUMNS)
    column_share: float = 0.5
    row_share: float = 0.75
    k: float = 1.5
    seed: int = SEED


class PrepResult(NamedTuple):
    """The saved tables, plus the quartiles, fences and imputer fitted on the cleaned data."""

    snapshot: DataFrame
    cleaned: DataFrame
    cuts: QuantilesByColumn
    fences: IqrFences
    modes: Imputer

    def views(self) -> dict[str, TableView]:
        """Return the clean, trimmed and imputed stages as views of the cleaned table."""
        is_inlier = self.fences.inside()
        imputed = TableView(is_inlier, self.modes.filled_columns(self.cleaned))
        return {
            "clean": TableView(F.lit(True)),
            "trimmed": TableView(is_inlier),
            "imputed": imputed,
        }

    def imputed(self) -> DataFrame:
        """Return the final stage, with outliers removed and missing values imputed."""
        return self.views()["imputed"].of(self.cleaned)


def _load_snapshot(
    workspace: Workspace, data_dir: str, settings: PrepConfig
) -> DataFrame:
    spark = workspace.spark
    return property_snapshot(
        spark, data_dir, workspace.root, settings.source, settings.refresh
    )


def clean(
    snapshot: DataFrame, workspace: Workspace, settings: PrepConfig = PrepConfig()
) -> DataFrame:
    """Drop multi-unit rows, ID and unused columns, and sparse columns and rows; save the result."""
    single_unit_df = exclude_values(snapshot, "propertylandusedesc", MULTI_UNIT_USES)
    id_cols = columns_containing(snapshot, "id", exclude=[PARCEL_ID])
    unused_cols = list(settings.unused)
    pruned_df = drop_columns(single_unit_df, [*id_cols, *unused_cols])
    cleaned_df = drop_sparse(
        pruned_df, settings.column_share, settings.row_share, labels=[PARCEL_ID]
    )
    sparse_cols = [name for name in pruned_df.columns if name not in cleaned_df.columns]
    workspace.report(
        "dropped_columns",
        {"ids": id_cols, "listed": unused_cols, "sparse": sparse_cols},
    )
    return workspace.save("cleaned", cleaned_df)


def prepare(
    workspace: Workspace, data_dir: str, settings: PrepConfig = PrepConfig()
) -> PrepResult:
    """Clean the snapshot, fit IQR fences on continuous columns and a mode imputer on inliers."""
    snapshot = _load_snapshot(workspace, data_dir, settings)
    cleaned_df = clean(snapshot, workspace, settings)
    numeric_cols = numeric_columns(cleaned_df, [PARCEL_ID, *OUTLIER_EXEMPT_COLUMNS])
    quartiles, continuous_cols = compute_quantiles_and_continuous_columns(
        cleaned_df, numeric_cols, parts=4, min_distinct=10
    )
    fences = IqrFences.from_cuts(
        {name: quartiles[name] for name in continuous_cols}, settings.k
    )
    workspace.report("fences", fences.findings())
    impute_cols = [name for name in FILLED_WITH_MODE if name in cleaned_df.columns]
    imputer = workspace.save_fit(
        "modes", Imputer.fit_mode(fences.transform(cleaned_df), impute_cols)
    )
    return PrepResult(snapshot, cleaned_df, quartiles, fences, imputer)


def split_and_scale(
    prepared: DataFrame, workspace: Workspace, seed: int = SEED
) -> DataFrame:
    """Save unscaled and min-max scaled train/validate/test splits, and return the scaled splits.

    The scaler is fitted on the training split.
    """
    split_df = split_exact(prepared, [PARCEL_ID], seed)
    saved_df = workspace.save_splits("splits", split_df)
    train_df = get_train_rows(saved_df)
    numeric_cols = numeric_columns(prepared, [PARCEL_ID, *NEVER_SCALED])
    # One scan of the train partition gives its min/max and lower bounds on overall distinct counts.
    train_stats = compute_column_stats(train_df, numeric_cols)
    distinct_lower_bounds = {
        name: stats.distinct_at_least for name, stats in train_stats.items()
    }
    min_max = {name: [stats.low, stats.high] for name, stats in train_stats.items()}
    continuous_cols = find_continuous_columns(
        saved_df, 5, numeric_cols, distinct_lower_bounds
    )
    scaler = workspace.save_fit(
        "scaler", MinMaxScaler.fit(train_df, continuous_cols, min_max)
    )
    # Each write task sorts its rows by split, and using saved_df would give it more rows to sort.
    return workspace.save_splits("scaled_splits", scaler.transform(split_df))


def property_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Drop multi-unit properties, ID and unused columns, then sparse columns and sparse rows."""
    workspace = Workspace(spark, out_dir)
    config = PrepConfig(**settings)
    cleaned_df = clean(_load_snapshot(workspace, data_dir, config), workspace, config)
    retained_cols = sorted(set(cleaned_df.columns) - {PARCEL_ID})
    result_df = cleaned_df.withColumns(
        {
            "kept_columns": F.lit(",".join(retained_cols)),
            "filled_count": non_null_count_per_row(cleaned_df, retained_cols),
        }
    )
    return conform_to_schema(
        result_df,
        f"{PARCEL_ID} bigint, {LAYOUT}, kept_columns string, filled_count int",
    )


def property_trim_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Remove outliers from the cleaned properties and impute missing values with the mode."""
    workspace = Workspace(spark, out_dir)
    prepared = prepare(workspace, data_dir, PrepConfig(**settings))
    imputed_df = workspace.save("trimmed_imputed", prepared.imputed())
    result_df = imputed_df.withColumn(
        "trimmed_on", F.lit(",".join(sorted(prepared.fences.columns)))
    )
    return conform_to_schema(
        result_df, f"{PARCEL_ID} bigint, {LAYOUT}, trimmed_on string"
    )


def property_model_ready(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Build scaled train, validate and test tables from the source tables.

    Writes a summary report for each of the clean, trimmed and imputed stages. A rerun with the
    same ``out_dir`` resumes from the saved extract and produces the same splits.
    """
    workspace = Workspace(spark, out_dir)
    config = PrepConfig(**settings)
    prepared = prepare(workspace, data_dir, config)

    def write_summaries() -> None:
        stages, views = zip(*prepared.views().items())
        summaries = zip(
            stages, summarize_views(prepared.cleaned, [PARCEL_ID], views, prepared.cuts)
        )
        save_tasks = [
            partial(workspace.save_summary, f"summaries/{name}", s)
            for name, s in summaries
        ]
        run_concurrently(spark, *save_tasks)

    scaled_df, _ = run_concurrently(
        spark,
        lambda: split_and_scale(prepared.imputed(), workspace, config.seed),
        write_summaries,
    )
    return conform_to_schema(scaled_df, f"{PARCEL_ID} bigint, split string, {LAYOUT}")


def property_explore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Compute univariate charts, feature-target charts and correlations for the prepared data.

    The saved tables include category values, bin edges, reference means and intervals. Returns
    their counts and statistics in one compact table.
    """
    workspace = Workspace(spark, out_dir)
    imputed_df = prepare(workspace, data_dir, PrepConfig(**settings)).imputed()
    chart_df = drop_columns(
        conform_to_schema(workspace.save("trimmed_imputed", imputed_df), LAYOUT),
        NOT_CHARTED,
    )
    exploration = explore(
        chart_df, ASSESSED_VALUE, uncorrelated=["latitude", "longitude"]
    )
    return workspace.save_exploration("exploration", exploration).figures()


def property_stage_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Profile the same columns after each stage to show what that stage changed."""
    prepared = prepare(Workspace(spark, out_dir), data_dir, PrepConfig(**settings))
    stage_dfs = {
        stage: view.of(prepared.cleaned) for stage, view in prepared.views().items()
    }
    profiles = [
        compute_column_profile(conform_to_schema(df, LAYOUT)).withColumn(
            "stage", F.lit(stage)
        )
        for stage, df in ({"snapshot": prepared.snapshot} | stage_dfs).items()
    ]
    return reduce(DataFrame.union, profiles).selectExpr(
        "stage",
        "column_name",
        "row_count",
        "row_count - non_null_count AS null_count",
        "distinct_count",
        "mean_value",
        "min_value",
        "max_value",
    )
