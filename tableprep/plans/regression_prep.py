"""Narrow property pipeline: prepare single-family transactions for regression on assessed value."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.scalars import code_to_label, parse_date, truncate
from tableprep.operators.charts import histogram
from tableprep.operators.columns import drop_columns, rename_columns
from tableprep.operators.explore import explore
from tableprep.operators.filters import filter_nonzero, filter_non_null
from tableprep.operators.impute import Imputer
from tableprep.operators.outliers import IqrFences, compute_box_plot_stats
from tableprep.operators.quantiles import compute_quantiles
from tableprep.operators.split import split_exact, get_train_rows
from tableprep.plans.acquisition import single_family_extract
from tableprep.plans.housing import (
    AS_OF_YEAR,
    COUNTY_NAMES,
    HOME_COLUMNS,
    PARCEL_ID,
    read_properties,
    read_transactions,
    select_single_family_homes,
)
from tableprep.session import materialize, run_concurrently
from tableprep.sources.origins import Origin
from tableprep.sources.workspace import Workspace

__all__ = ["property_regression_prep", "regression_explore", "county_counts"]

REGRESSION_SEED = 123

# Maps the extract's source column names to readable names.
PLAIN_NAMES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "squarefeet",
    "taxvaluedollarcnt": "tax_value",
    "propertylandusetypeid": "propertytypeid",
}
TRIMMED = ["bedrooms", "bathrooms", "squarefeet", "tax_value", "taxamount"]
CHARTED = [*TRIMMED, "yearbuilt", "property_age"]


def _with_county(df: DataFrame, counties: Mapping[int, str]) -> DataFrame:
    fips = truncate(F.col("fips"))
    return df.withColumns(
        {"fips": fips, "fips_location": code_to_label(fips, counties)}
    )


def _load_csv_extract(
    workspace: Workspace, data_dir: str, **extract_kwargs
) -> DataFrame:
    """Load and materialize the saved CSV extract so that later passes do not parse it again."""
    extract_df = single_family_extract(
        workspace.spark, data_dir, workspace.root, **extract_kwargs
    )
    return materialize(extract_df)


def unparsed_dates(extract_df: DataFrame) -> DataFrame:
    """Return each unparseable transaction date string with its row count ``n``."""
    raw_date = F.col("transactiondate")
    invalid_df = extract_df.filter(raw_date.isNotNull() & parse_date(raw_date).isNull())
    return invalid_df.groupBy(raw_date).agg(F.count("*").alias("n"))


def prepare_for_regression(
    extract_df: DataFrame,
    counties: Mapping[int, str] = COUNTY_NAMES,
    seed: int = REGRESSION_SEED,
    k: float = 1.5,
) -> DataFrame:
    """Remove outliers from the narrow extract, split it, and add county names and property age.

    Missing ``yearbuilt`` values are imputed with the training split's median.
    """
    homes = filter_nonzero(
        rename_columns(extract_df, PLAIN_NAMES), ["bedrooms", "bathrooms"], "any"
    )
    split_df = split_exact(
        IqrFences.fit(homes, TRIMMED, k).transform(homes), key=None, seed=seed
    )
    imputed_df = Imputer.fit_median(get_train_rows(split_df), ["yearbuilt"]).transform(
        split_df
    )
    year_built = truncate(F.col("yearbuilt"))
    enriched_df = _with_county(imputed_df, counties).withColumns(
        {
            "transactiondate": parse_date(F.col("transactiondate")),
            "yearbuilt": year_built,
            "property_age": AS_OF_YEAR - year_built,
        }
    )
    return enriched_df.selectExpr("* EXCEPT (split)", "split")


def property_regression_prep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    counties: Mapping[int, str] = COUNTY_NAMES,
    source: str | Origin | None = None,
    refresh: bool = False,
    k: float = 1.5,
    seed: int = REGRESSION_SEED,
) -> DataFrame:
    """Prepare and save regression splits from the narrow extract, plus training set chart data."""
    workspace = Workspace(spark, out_dir)
    extract_df = _load_csv_extract(workspace, data_dir, source=source, refresh=refresh)
    prepared_df, _ = run_concurrently(
        spark,
        lambda: prepare_for_regression(extract_df, counties, seed, k),
        lambda: workspace.save("unparsed_dates", unparsed_dates(extract_df)),
    )
    train_df = get_train_rows(
        workspace.save_splits("splits", drop_columns(prepared_df, [PARCEL_ID]))
    )
    counts_by_county = train_df.groupBy("fips", "fips_location").agg(
        F.count("*").alias("n")
    )
    quartiles = compute_quantiles(train_df, CHARTED, 4)
    min_max = {
        name: values[::4] if values else [None, None]
        for name, values in quartiles.items()
    }
    workspace.save_all(
        {
            "train_histograms": histogram(
                train_df, CHARTED, bins=5, known_extremes=min_max
            ),
            "train_boxes": compute_box_plot_stats(
                train_df, IqrFences.from_cuts(quartiles)
            ),
            "train_counties": counts_by_county,
        }
    )
    return prepared_df


def regression_explore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute chart data and correlations on the training split only, to avoid data leakage."""
    workspace = Workspace(spark, out_dir)
    prepared_df = prepare_for_regression(_load_csv_extract(workspace, data_dir))
    train_df = materialize(
        drop_columns(
            get_train_rows(prepared_df), [PARCEL_ID, "split", "transactiondate"]
        )
    )
    exploration = explore(train_df, "tax_value", uncorrelated=["propertytypeid"])
    return workspace.save_exploration("exploration", exploration).figures()


def county_counts(
    spark: SparkSession, data_dir: str, counties: Mapping[int, str] = COUNTY_NAMES
) -> DataFrame:
    """Count single-family transactions per county, labelled with the county name."""
    homes = select_single_family_homes(read_properties(spark, data_dir, *HOME_COLUMNS))
    counts_by_parcel = (
        read_transactions(spark, data_dir, PARCEL_ID).groupBy(PARCEL_ID).count()
    )
    counts_by_county = (
        filter_non_null(homes, ["fips"])
        .join(counts_by_parcel, PARCEL_ID)
        .groupBy(truncate(F.col("fips")).alias("fips"))
        .agg(F.sum("count").alias("n"))
    )
    return _with_county(counts_by_county, counties).select("fips", "fips_location", "n")
