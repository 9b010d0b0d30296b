"""Categorical and binary encoding. Strings are matched exactly, without normalization."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.expressions import (
    column,
    pick,
    quoted,
    make_unique_name,
    nan_as_null_sql,
)
from tableprep.functions.scalars import YES_NO, recode
from tableprep.operators.cells import (
    VALUE_COLUMNS,
    with_column_names,
    value_column_for,
    unpivot_typed,
    pad_missing_columns,
)
from tableprep.operators.columns import text_columns
from tableprep.operators.fitted import Fitted
from tableprep.operators.joins import lookup_join, row_bytes_sql
from tableprep.operators.ordering import index_distinct_values
from tableprep.operators.profile import value_counts
from tableprep.session import new_scratch_path, get_shuffle_partitions
from tableprep.sources.tables import VersionedTable

# Spark sizes tasks by their input, so repartition first if rows will widen by at least this factor.
_REPARTITION_GROWTH_THRESHOLD = 16


def _deduplicate_names(
    new_names: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Add numeric suffixes to colliding names, ignoring case as Spark and Parquet readers do."""
    seen = {name.lower() for name in existing_names}
    names = []
    for name in new_names:
        candidates = chain([name], (f"{name}_{i}" for i in count(2)))
        names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(names[-1].lower())
    return names


def _index_categories(
    df: DataFrame, columns: Sequence[str], drop_first: bool
) -> DataFrame:
    """Assign an ascending ``indicator_no`` to each column's distinct ``unpivot_typed`` values."""
    indexed_df = index_distinct_values(
        unpivot_typed(df, columns).distinct(), list(VALUE_COLUMNS), "indicator_no"
    )
    shifted_df = indexed_df.withColumn(
        "indicator_no", F.col("indicator_no") - int(drop_first)
    )
    return shifted_df.filter("indicator_no >= 0")


@dataclass(frozen=True)
class OneHotEncoder(Fitted):
    """One-hot encoder for columns of any cardinality. Nulls and unseen values encode as all zeros.

    Attributes:
        vocabulary: path of the lookup table that maps each category to its indicator index.
        sizes: number of indicators per column.
        lookup_bytes: measured size of each column's rows in the lookup table.
    """

    vocabulary: str
    sizes: dict[str, int]
    lookup_bytes: dict[str, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        drop_first: bool = True,
        folder: str | None = None,
    ) -> Self:
        """Index categories in ascending order. By default, drop the first, which is redundant.

        The vocabulary is written to ``folder``. Set it if the encoder must outlive the shared
        scratch directory.
        """
        folder = folder or new_scratch_path(df.sparkSession, "vocabulary")
        table = VersionedTable(df.sparkSession, folder)
        table.replace(_index_categories(df, columns, drop_first))
        vocabulary_df = table.read()
        agg_exprs = F.count("*"), F.sum(F.expr(row_bytes_sql(vocabulary_df)))
        sizes = dict.fromkeys(columns, 0)
        lookup_bytes = dict.fromkeys(columns, 0)
        for column_no, *stats in (
            vocabulary_df.groupBy("column_no").agg(*agg_exprs).collect()
        ):
            sizes[columns[column_no]], lookup_bytes[columns[column_no]] = stats
        return cls(folder, sizes, lookup_bytes)

    def categories(self, spark: SparkSession) -> dict[str, list]:
        """Collect the encoded categories to the driver, in order. Needed only to name columns."""
        columns = list(self.sizes)
        values = {name: [] for name in self.sizes}
        rows = VersionedTable(spark, self.vocabulary).read().collect()
        for row in sorted(rows, key=lambda row: row.indicator_no):
            values[columns[row.column_no]] += [
                row[c] for c in VALUE_COLUMNS if row[c] is not None
            ]
        return values

    def _located(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Join each column's ``indicator_no`` (null if unmatched); also return the added names."""
        vocabulary_df = VersionedTable(df.sparkSession, self.vocabulary).read()
        join_key = make_unique_name("_category", df.columns)
        indexed_df = df
        index_cols = {}
        for i, name in enumerate(self.sizes):
            value_col = value_column_for(df.schema[name].dataType)
            key_expr = F.expr(
                f"CAST({nan_as_null_sql(df.schema[name])} AS {VALUE_COLUMNS[value_col]}) AS {join_key}"
            )
            index_cols[name] = make_unique_name(f"_position{i}", df.columns)
            lookup_df = vocabulary_df.filter(f"column_no = {i}")
            lookup_df = lookup_df.selectExpr(
                f"{value_col} AS {join_key}", f"indicator_no AS {index_cols[name]}"
            )
            keyed_df = indexed_df.select("*", key_expr)
            size_bytes = self.lookup_bytes[name]
            indexed_df = lookup_join(
                keyed_df, lookup_df, [join_key], "left", size_bytes, df.select(key_expr)
            ).drop(join_key)
        return indexed_df, index_cols

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one ``<column>_<value>`` column per indicator."""
        (indexed_df, index_cols), indicators, names = self._located(df), [], []
        for name, values in self.categories(df.sparkSession).items():
            indicators += [
                f"int({index_cols[name]} <=> {j})" for j in range(len(values))
            ]
            names += [f"{name}_{value}" for value in values]
        if len(indicators) >= _REPARTITION_GROWTH_THRESHOLD * len(df.columns):
            indexed_df = indexed_df.repartition(get_shuffle_partitions(df.sparkSession))
        encoded_df = indexed_df.selectExpr(*map(quoted, df.columns), *indicators)
        # The names come from the data, so they must never be parsed as SQL.
        return encoded_df.toDF(*df.columns, *_deduplicate_names(names, df.columns))

    def with_flag_arrays(self, df: DataFrame, with_names: bool = False) -> DataFrame:
        """Add each column's indicators as a one-hot array, ``<column>_flags``.

        ``with_names`` also adds ``<column>_flag_name``, the name of the active indicator, if any.
        """
        (indexed_df, index_cols), new_columns = self._located(df), {}
        for name, size in self.sizes.items():
            one_hot_sql = (
                f"array_insert(array_repeat(0, {size - 1}), {index_cols[name]} + 1, 1)"
            )
            new_columns[f"{name}_flags"] = F.expr(
                f"coalesce({one_hot_sql}, array_repeat(0, {size}))"
            )
            if with_names:
                label = F.concat(F.lit(f"{name}_"), column(name).cast("string"))
                new_columns[f"{name}_flag_name"] = F.when(
                    F.isnotnull(index_cols[name]), label
                )
        return indexed_df.withColumns(new_columns).drop(*index_cols.values())


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str], drop_first: bool = True
) -> DataFrame:
    """Index string columns of any cardinality as ``column_name, text_value, indicator_no``.

    The vocabulary is never collected to the driver. Persist it before using it more than once.
    """
    indexed_df = _index_categories(df, columns, drop_first)
    return with_column_names(
        indexed_df.select("column_no", "text_value", "indicator_no"), columns
    )


def encode_sparse(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Return one row per input row and column, with the active indicator's index and name."""
    key_cols = [column(name) for name in key]
    sizes = dict(vocabulary.groupBy("column_name").count().collect())
    unpivoted_df = unpivot_typed(df, columns, key_cols, with_missing=True).select(
        *key_cols,
        "text_value",
        pick(columns, "string").alias("column_name"),
        pick([sizes.get(name, 0) for name in columns], "int").alias("indicator_count"),
    )
    return lookup_join(unpivoted_df, vocabulary, ["column_name", "text_value"]).select(
        *key_cols,
        "column_name",
        "indicator_no",
        F.expr(
            "if(indicator_no IS NULL, NULL, column_name || '_' || text_value) indicator_name"
        ),
        "indicator_count",
    )


def count_answers(df: DataFrame, mapping: Mapping[str, int] = YES_NO) -> DataFrame:
    """Count the values in each string column that map to 1, map to 0, are null or are unmapped.

    ``result_type`` is ``int`` for columns with at least one mapped value and no unmapped values.
    """
    columns = text_columns(df)
    recoded_df = unpivot_typed(df, columns, with_missing=True).select(
        "column_no",
        F.isnull("text_value").alias("missing"),
        recode(F.col("text_value"), mapping).alias("answer"),
    )
    counts_df = (
        pad_missing_columns(recoded_df, columns)
        .groupBy("column_no")
        .agg(
            F.expr("count_if(answer = 1) AS ones"),
            F.expr("count_if(answer = 0) AS zeros"),
            F.expr("count_if(missing) AS null_count"),
            F.expr("count_if(NOT missing AND answer IS NULL) AS unmapped"),
        )
        .selectExpr(
            "*", "if(unmapped = 0 AND ones + zeros > 0, 'int', 'string') AS result_type"
        )
    )
    return with_column_names(counts_df, columns)


def recode_answers(
    df: DataFrame, numeric: Sequence[str], mapping: Mapping[str, int] = YES_NO
) -> DataFrame:
    """Recode every string column using ``mapping``.

    The ``numeric`` columns become integers. The others remain strings and keep unmapped values.
    """

    def recode_column(name: str) -> Column:
        recoded = recode(column(name), mapping)
        return (
            recoded
            if name in numeric
            else F.coalesce(recoded.cast("string"), column(name))
        )

    return df.withColumns({name: recode_column(name) for name in text_columns(df)})


def unknown_answers(
    df: DataFrame, columns: Sequence[str], mapping: Mapping[str, int] = YES_NO
) -> DataFrame:
    """Return each string in ``columns`` that is not in ``mapping``, with its row count ``n``."""
    unmapped_df = value_counts(df, columns).filter(
        ~F.col("text_value").isin(list(mapping))
    )
    return with_column_names(
        unmapped_df.select("column_no", "text_value", "n"), columns
    )
