"""Outliers by Tukey's rule: values more than ``k`` interquartile ranges beyond the quartiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import (
    column,
    constant_sql,
    tree_reduce_sql,
    number,
    number_sql,
    pick,
    quoted,
)
from tableprep.operators.cells import (
    with_column_names,
    unpivot_numeric,
    pad_missing_columns,
)
from tableprep.operators.columns import (
    numeric_columns,
    require_columns,
    make_private_aliases,
    with_sql,
)
from tableprep.operators.filters import filter_non_null
from tableprep.operators.fitted import Fitted
from tableprep.operators.joins import lookup_join
from tableprep.operators.profile import (
    find_continuous_columns,
    describe_from_sums,
    compute_deviation_sums,
)
from tableprep.operators.quantiles import (
    QuantilesByColumn,
    compute_cell_quantiles,
    compute_grouped_quartiles,
    quartiles,
)
from tableprep.session import checkpoint

DISTANCE_SUFFIX = "_outliers_upper"


class ColumnBounds(NamedTuple):
    """One column's quartiles and fences; all ``None`` if it was fitted without values."""

    q1: float | None = None
    median_value: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None


@dataclass(frozen=True)
class IqrFences(Fitted):
    """Each column's ``[q1, median, q3]``, all taken before any row is removed."""

    quartiles: QuantilesByColumn
    k: float = 1.5

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        k: float = 1.5,
        exclude: Sequence[str] = (),
        min_distinct: int = 0,
        rank_error: float = 0.0,
    ) -> Self:
        """Fit fences on ``columns``, or on all numeric ones, less ``exclude``.

        Columns with fewer than ``min_distinct`` values are left out: they hold codes or counts,
        whose fences would cut off legitimate values. Quartiles are exact unless a ``rank_error``
        is allowed.
        """
        columns = numeric_columns(df) if columns is None else columns
        require_columns(df, columns)
        columns = [name for name in columns if name not in exclude]
        if min_distinct:
            columns = find_continuous_columns(df, min_distinct, columns)
        return cls(quartiles(df, columns, rank_error), k)

    @classmethod
    def from_cuts(cls, cuts: QuantilesByColumn, k: float = 1.5) -> Self:
        """Fences from columns that ``quantiles`` has already cut into four parts."""
        return cls({name: own and own[1:4] for name, own in cuts.items()}, k)

    @property
    def columns(self) -> list[str]:
        """The fitted columns."""
        return list(self.quartiles)

    def bounds(self, name: str) -> ColumnBounds:
        """The quartiles and fences of one column."""
        if self.quartiles[name] is None:
            return ColumnBounds()
        q1, median, q3 = self.quartiles[name]
        return ColumnBounds(
            q1, median, q3, q1 - self.k * (q3 - q1), q3 + self.k * (q3 - q1)
        )

    def findings(self) -> dict[str, dict]:
        """The bounds of every column, for a report."""
        return {name: self.bounds(name)._asdict() for name in self.columns}

    def _sql(self, template: str, name: str) -> str:
        *_, lower, upper = map(constant_sql, self.bounds(name))
        return template.format(
            raw=quoted(name), x=number_sql(name), lower=lower, upper=upper
        )

    def inside(self, inclusive: bool = False, keep_missing: bool = False) -> Column:
        """Whether a row lies inside the fences of every column.

        By default a value on a fence fails, and so does a missing one. NaN is greater than any
        number, so the tests can mostly be on the raw column, where they reach the scan.
        """
        less = "<=" if inclusive else "<"
        top = "{x}" if keep_missing else "{raw}"
        test = f"{{lower}} {less} {{raw}} AND {top} {less} {{upper}}"
        tests = tree_reduce_sql(
            "AND", [self._sql(test, name) for name in self.columns], "true"
        )
        return F.expr(f"{tests} IS NOT FALSE" if keep_missing else tests)

    def verdict(self, name: str) -> Column:
        """``missing``, ``low``, ``high`` or ``kept``; a value on a fence is not kept."""
        cases = (
            "CASE WHEN {x} IS NULL THEN 'missing' WHEN {x} <= {lower} THEN 'low'"
            " WHEN {x} >= {upper} THEN 'high' ELSE 'kept' END"
        )
        return F.expr(self._sql(cases, name))

    def transform(self, df: DataFrame) -> DataFrame:
        """Keep the rows that have a value strictly inside the fences of every column."""
        return df.filter(self.inside())

    def with_upper_distances(
        self, df: DataFrame, suffix: str = DISTANCE_SUFFIX
    ) -> DataFrame:
        """Add, per column, how far the value lies above the upper fence; 0 if it does not."""
        distance = "nanvl(if({raw} <= {upper}, 0D, {raw} - {upper}), NULL)"
        return with_sql(
            df, {name + suffix: self._sql(distance, name) for name in self.columns}
        )

    def per_cell(self) -> dict[str, Column]:
        """Each field of ``Bounds``, looked up by the ``column_no`` of cells."""
        bounds = [self.bounds(name) for name in self.columns]
        return {
            field: pick([getattr(own, field) for own in bounds], "double")
            for field in ColumnBounds._fields
        }


@dataclass(frozen=True)
class OutlierFlagger(IqrFences):
    """Fences that mark rows instead of removing them."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``outlier``: whether any value that the row has is on or beyond a fence."""
        return df.withColumn("outlier", ~self.inside(keep_missing=True))


def _unpivot_with_fences(
    df: DataFrame, fences: IqrFences, keep: Sequence[Column] = ()
) -> DataFrame:
    return unpivot_numeric(df, fences.columns, keep).withColumns(fences.per_cell())


def build_fence_report(df: DataFrame, fences: IqrFences) -> DataFrame:
    """Per column: its fences, and the rows that are missing, below, above, on or inside them."""
    cells = unpivot_numeric(
        df, fences.columns, [F.lit(1).alias("row")], with_missing=True
    )
    counts = (
        pad_missing_columns(cells.withColumns(fences.per_cell()), fences.columns)
        .groupBy("column_no")
        .agg(
            F.expr("count(row) - count(value) AS n_null"),
            F.expr("count_if(value < lower_fence) AS n_below"),
            F.expr("count_if(value > upper_fence) AS n_above"),
            F.expr(
                "count_if(value = lower_fence OR value = upper_fence) AS n_on_fence"
            ),
            F.expr("count_if(value > lower_fence AND value < upper_fence) AS n_inside"),
        )
    )
    report = counts.withColumns(fences.per_cell()).select(
        "q1", "q3", "lower_fence", "upper_fence", *counts.columns
    )
    return with_column_names(report, fences.columns)


def compute_box_plot_stats(df: DataFrame, fences: IqrFences) -> DataFrame:
    """The numbers of a box plot. Whiskers reach the furthest values within the fences."""
    reach = (
        pad_missing_columns(_unpivot_with_fences(df, fences), fences.columns)
        .groupBy("column_no")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("min(if(value >= lower_fence, value, NULL)) AS lowest"),
            F.expr("max(if(value <= upper_fence, value, NULL)) AS highest"),
            F.expr("count_if(value < lower_fence) AS n_below"),
            F.expr("count_if(value > upper_fence) AS n_above"),
        )
    )
    box = reach.withColumns(fences.per_cell()).selectExpr(
        "column_no",
        "n",
        "q1",
        "median_value",
        "q3",
        "least(lowest, q1) AS lower_whisker",
        "greatest(highest, q3) AS upper_whisker",
        "n_below",
        "n_above",
    )
    return with_column_names(box, fences.columns)


def get_box_plot_outliers(
    df: DataFrame, fences: IqrFences, key: Sequence[str]
) -> DataFrame:
    """The values beyond the whiskers, each with its column and its row's ``key``."""
    passed = make_private_aliases(key, ["column_name", "value"])
    labels = [column(name).alias(own) for own, name in passed.items()]
    beyond = _unpivot_with_fences(df, fences, labels).filter(
        "value < lower_fence OR value > upper_fence"
    )
    points = with_column_names(
        beyond.select("column_no", *passed, "value"), fences.columns
    )
    return points.withColumnsRenamed(passed)


def describe_upper_outliers(df: DataFrame, fences: IqrFences) -> DataFrame:
    """Per column: its upper fence, and a description of the distances of the values above it."""
    above = _unpivot_with_fences(df, fences).filter("value > upper_fence")
    distances = checkpoint(
        above.selectExpr("column_no", "value - upper_fence AS value")
    )
    cuts = compute_cell_quantiles(lambda _: distances, fences.columns, 4)
    described = describe_from_sums(compute_deviation_sums(distances, cuts), cuts)
    fence = fences.per_cell()["upper_fence"].alias("upper_fence")
    return with_column_names(described.select(fence, "*"), fences.columns)


def find_outliers_by_group(
    df: DataFrame, name: str, by: Sequence[str], k: float = 1.5
) -> DataFrame:
    """The rows strictly beyond their own group's fences, with both fences and their ``side``."""
    rows = filter_non_null(df, [*by, name])
    reach = k * (F.col("q3") - F.col("q1"))
    fences = compute_grouped_quartiles(rows, name, by).select(
        *map(column, by),
        (F.col("q1") - reach).alias("lower_fence"),
        (F.col("q3") + reach).alias("upper_fence"),
    )
    value = number(name)
    side = F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )
    fenced = lookup_join(rows, checkpoint(fences), by, "inner")
    return fenced.select(
        *map(column, df.columns), "lower_fence", "upper_fence", side.alias("side")
    ).filter("side IS NOT NULL")
