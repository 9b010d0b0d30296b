"""End-to-end preprocessing for an arbitrary table, driven by its schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import column
from tableprep.operators.columns import (
    drop_columns,
    numeric_columns,
    require_no_name_collisions,
    require_columns,
    text_columns,
    widen_numbers,
)
from tableprep.operators.missing import drop_sparse
from tableprep.operators.outliers import IqrFences
from tableprep.operators.scale import MinMaxScaler
from tableprep.operators.split import SEED, split_exact, get_train_rows
from tableprep.session import run_concurrently
from tableprep.sources.workspace import Workspace


def prepare_table(
    df: DataFrame,
    workspace: Workspace,
    id_columns: Sequence[str] = (),
    column_share: float = 0.5,
    row_share: float = 0.75,
    k: float = 1.5,
    seed: int = SEED,
) -> DataFrame:
    """Drop sparse columns and rows, remove outliers, then split, scale and one-hot encode.

    Saves ``splits`` and ``scaled_splits`` with one column per category, the fitted ``fences``,
    ``encoder`` and ``scaler``, and the ``dropped_columns`` report.

    Args:
        df: the input data, which needs no primary key and may contain duplicates.
        workspace: where the outputs are written.
        id_columns: identifier columns, passed through unchanged.
        column_share: the minimum fraction of non-null values required to keep a column.
        row_share: the minimum non-null fraction of the remaining columns required to keep a row.
        k: the IQR multiplier for the outlier fences.
        seed: the random seed for the split.

    Returns:
        The retained rows with their original values, a ``<column>_flags`` array per string column,
        ``split``, and a ``<column>_scaled`` per numeric column. Dropped columns and the columns
        derived from them are null.
    """
    require_columns(df, id_columns)
    df = widen_numbers(df)
    derived_types = (
        {f"{name}_flags": "array<int>" for name in text_columns(df, id_columns)}
        | {"split": "string"}
        | {f"{name}_scaled": "double" for name in numeric_columns(df, id_columns)}
    )
    require_no_name_collisions(df.columns, map(str.lower, derived_types))

    dense = drop_sparse(df, column_share, row_share, id_columns)
    dropped_cols = [name for name in df.columns if name not in dense.columns]
    workspace.report("dropped_columns", {"sparse": dropped_cols})
    numeric_cols = numeric_columns(dense, id_columns)
    text_cols = text_columns(dense, id_columns)
    inliers = workspace.save_fit(
        "fences", IqrFences.fit(dense, numeric_cols, k)
    ).transform(dense)
    split_df, encoder = run_concurrently(
        workspace.spark,
        lambda: split_exact(inliers, key=None, seed=seed),
        lambda: workspace.save_fit(
            "encoder", workspace.fit_encoder(inliers, text_cols)
        ),
    )
    scaler = workspace.save_fit(
        "scaler", MinMaxScaler.fit(get_train_rows(split_df), numeric_cols)
    )

    encoded = drop_columns(encoder.transform(split_df), text_cols)
    run_concurrently(
        workspace.spark,
        lambda: workspace.save_splits("splits", encoded),
        lambda: workspace.save_splits("scaled_splits", scaler.transform(encoded)),
    )
    prepared = encoder.with_flag_arrays(scaler.transform(split_df, suffix="_scaled"))
    output_schema = {field.name: field.dataType for field in df.schema} | derived_types
    null_cols = {
        n: F.lit(None).cast(dtype)
        for n, dtype in output_schema.items()
        if n not in prepared.columns
    }
    return prepared.withColumns(null_cols).select(*map(column, output_schema))
