"""Jobs that prepare the passenger, flower and subscriber datasets for classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.scalars import YES_NO, parse_amount, recode
from tableprep.operators.columns import drop_columns, rename_columns
from tableprep.operators.encode import (
    OneHotEncoder,
    count_answers,
    recode_answers,
    unknown_answers,
)
from tableprep.operators.impute import Imputer
from tableprep.operators.scale import MinMaxScaler
from tableprep.operators.split import SEED, split_exact, get_train_rows
from tableprep.session import checkpoint, run_concurrently
from tableprep.sources.tables import read_table
from tableprep.sources.workspace import Workspace

__all__ = [
    "passenger_prep",
    "flower_prep",
    "recode_yes_no",
    "subscriber_prep",
    "subscriber_churn_splits",
]

# Passenger columns to drop (redundant or mostly null) and to one-hot encode, respectively.
PASSENGER_EXTRAS = ["embarked", "class_name", "deck"]
PASSENGER_CATEGORIES = ["sex", "embark_town"]

SUBSCRIBER_CODES = ["payment_type_id", "internet_service_type_id", "contract_type_id"]
SUBSCRIBER_CATEGORIES = [
    "gender",
    "contract_type",
    "internet_service_type",
    "payment_type",
]
SUBSCRIBER_MEASURES = ["tenure", "monthly_charges", "total_charges"]
SUBSCRIBER_ANSWERS = [
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "paperless_billing",
    "churn",
]


def passenger_prep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop redundant passenger columns, mean-impute age, and one-hot encode sex and town."""
    workspace = Workspace(spark, out_dir)
    passengers = drop_columns(
        read_table(spark, data_dir, "passengers"), PASSENGER_EXTRAS
    )
    age_imputer, encoder = run_concurrently(
        spark,
        lambda: Imputer.fit_mean(passengers, ["age"]),
        lambda: workspace.fit_encoder(passengers, PASSENGER_CATEGORIES),
    )
    imputed = age_imputer.transform(passengers)
    prepared = drop_columns(
        encoder.transform(imputed), ["passenger_id", *PASSENGER_CATEGORIES]
    )
    workspace.save("passengers", prepared)
    return drop_columns(encoder.with_flag_arrays(imputed), PASSENGER_CATEGORIES)


def flower_prep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop the flower IDs and one-hot encode the species, keeping its name and the measurements."""
    workspace = Workspace(spark, out_dir)
    measurements = drop_columns(read_table(spark, data_dir, "flowers"), ["species_id"])
    flowers = rename_columns(measurements, {"species_name": "species"})
    encoder = workspace.fit_encoder(flowers, ["species"])
    prepared = drop_columns(encoder.transform(flowers), ["measurement_id"])
    workspace.save("flowers", prepared)
    encoded = encoder.with_flag_arrays(flowers, with_names=True)
    return rename_columns(encoded, {"species_flag_name": "flag_name"})


def recode_yes_no(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recode the subscribers' yes/no columns as 1/0, and report which columns become numeric."""
    subscribers = read_table(spark, data_dir, "subscribers")
    counts = checkpoint(count_answers(subscribers))
    binary_cols = [
        row.column_name for row in counts.collect() if row.result_type == "int"
    ]
    Workspace(spark, out_dir).save("recoded", recode_answers(subscribers, binary_cols))
    return counts


def clean_subscribers(
    subscribers: DataFrame, workspace: Workspace
) -> tuple[DataFrame, OneHotEncoder]:
    """Convert yes/no columns and charges to numbers, and fit a one-hot encoder on the valid rows.

    Rows with unparseable total charges are written to ``quarantine``. Unrecognized yes/no values
    become null and are recorded in ``unknown_answers``.
    """
    raw_charges = F.col("total_charges")
    parsed_charges = parse_amount(raw_charges)
    is_malformed = raw_charges.isNotNull() & parsed_charges.isNull()
    recoded_cols = {name: recode(F.col(name), YES_NO) for name in SUBSCRIBER_ANSWERS}
    valid_df = drop_columns(subscribers.filter(~is_malformed), SUBSCRIBER_CODES)
    valid_df = valid_df.withColumns({**recoded_cols, "total_charges": parsed_charges})
    encoder, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.fit_encoder(valid_df, SUBSCRIBER_CATEGORIES),
        lambda: workspace.save("quarantine", subscribers.filter(is_malformed)),
        lambda: workspace.save(
            "unknown_answers", unknown_answers(subscribers, SUBSCRIBER_ANSWERS)
        ),
    )
    return valid_df, workspace.save_fit("encoder", encoder)


def subscriber_prep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop subscriber IDs, parse yes/no values and charges, and one-hot encode four columns."""
    workspace = Workspace(spark, out_dir)
    valid_df, encoder = clean_subscribers(
        read_table(spark, data_dir, "subscribers"), workspace
    )
    workspace.save(
        "subscribers", drop_columns(encoder.transform(valid_df), ["customer_id"])
    )
    return encoder.with_flag_arrays(valid_df)


def subscriber_churn_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Prepare subscribers, split them stratified by churn, and min-max scale tenure and charges."""
    workspace = Workspace(spark, out_dir)
    valid_df, encoder = clean_subscribers(
        read_table(spark, data_dir, "subscribers"), workspace
    )
    split_df = split_exact(valid_df, key=None, seed=seed, stratify="churn")
    scaler = workspace.save_fit(
        "scaler", MinMaxScaler.fit(get_train_rows(split_df), SUBSCRIBER_MEASURES)
    )
    scaled = scaler.transform(split_df, suffix="_scaled")
    workspace.save_splits(
        "splits", drop_columns(encoder.transform(scaled), ["customer_id"])
    )
    return scaled.select(
        "customer_id",
        "churn",
        *SUBSCRIBER_MEASURES,
        "split",
        *[f"{name}_scaled" for name in SUBSCRIBER_MEASURES],
    )
