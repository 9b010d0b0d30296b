"""Missing value imputation with a column's mean, median or mode."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import nan_as_null_sql
from tableprep.operators.cells import VALUE_COLUMNS
from tableprep.operators.fitted import Fitted
from tableprep.operators.missing import non_null_count_per_row
from tableprep.operators.profile import aggregate_columns, value_counts
from tableprep.operators.quantiles import compute_quantiles


@dataclass(frozen=True)
class Imputer(Fitted):
    """Imputes one fill value per column. Columns with no values at fit time are not imputed."""

    fills: dict[str, float | int | str | None]

    @classmethod
    def fit_mean(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit using the mean."""
        return cls(
            {
                name: mean
                for name, (mean,) in aggregate_columns(df, columns, "avg").items()
            }
        )

    @classmethod
    def fit_median(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit using the exact median: the middle value, or the mean of the middle two."""
        return cls(
            {
                name: quantiles and quantiles[1]
                for name, quantiles in compute_quantiles(df, columns, 2).items()
            }
        )

    @classmethod
    def fit_mode(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit using the most frequent value, of any type; ties go to the smallest value.

        Values are counted in a distributed aggregation, so columns may have any cardinality.
        """
        mode_expr = F.min(F.struct(-F.col("n"), *VALUE_COLUMNS))
        fill_values = dict.fromkeys(columns)
        for column_no, mode_row in (
            value_counts(df, columns).groupBy("column_no").agg(mode_expr).collect()
        ):
            fill_values[columns[column_no]] = next(
                mode_row[c] for c in VALUE_COLUMNS if mode_row[c] is not None
            )
        return cls(fill_values)

    def gaps(self, df: DataFrame) -> Column:
        """Return the per-row count of missing values that ``transform`` would impute."""
        imputable_cols = [
            name for name, fill_value in self.fills.items() if fill_value is not None
        ]
        return len(imputable_cols) - non_null_count_per_row(df, imputable_cols)

    def filled_columns(self, df: DataFrame) -> dict[str, Column]:
        """Return an imputation expression for each fitted column."""

        def impute_column(name: str, fill_value: float | int | str | None) -> Column:
            field = df.schema[name]
            literal = (
                F.lit(fill_value)
                if isinstance(fill_value, float)
                else F.lit(fill_value).cast(field.dataType)
            )
            return F.coalesce(F.expr(nan_as_null_sql(field)), literal)

        return {
            name: impute_column(name, fill_value)
            for name, fill_value in self.fills.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Mean or median imputation widens integer columns to double."""
        return df.withColumns(self.filled_columns(df))
