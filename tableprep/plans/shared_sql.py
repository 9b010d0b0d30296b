"""Shared DuckDB SQL fragments used to build the reference queries in the ``_sql`` modules.

The queries favour readability over performance and share no logic with the Spark jobs.
"""

from collections.abc import Iterable


def listed(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def nan_as_null_sql(table: str) -> str:
    """Build a subquery that replaces NaN with null in ``table``."""
    is_nan = "typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE))"
    return rf"""(SELECT CASE WHEN {is_nan} THEN NULL ELSE COLUMNS(*) END AS "\0" FROM {table})"""


def unpivot_sql(table: str, row_key: str, target: str = "NULL") -> str:
    """Build a subquery that unpivots ``table`` to long format, with one row per cell.

    The output columns are ``row_key, y, column_name, column_no, type, text, x``.
    """
    return f"""(
        SELECT row_key, y, column_name, cid::INT AS column_no, type, text,
               CASE WHEN type != 'VARCHAR' THEN TRY_CAST(text AS DOUBLE) + 0 END AS x
        FROM (SELECT {row_key} AS row_key, {target}::DOUBLE AS y, COLUMNS(*)::VARCHAR
              FROM {nan_as_null_sql(table)})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key, y))))
        JOIN pragma_table_info('{table}') ON name = column_name)"""


def fences_sql(table: str, by: str = "column_name") -> str:
    """Build a subquery that computes the quartiles and IQR fences of ``x`` per group."""
    return f"""(
        SELECT {by}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
               quantile_cont(x, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {table} GROUP BY {by})"""


def bins_sql(
    table: str, value_col: str = "x", bins: int = 10, by: str = "column_name"
) -> str:
    """Build a subquery of equal-width, left-closed bins per group, for use with ``in_bin_sql``."""
    return f"""(
        SELECT {by}, bin::INT AS bin, lo + bin * ((hi - lo) / {bins}) AS lower_edge,
               if(bin = {bins - 1}, hi, lo + (bin + 1) * ((hi - lo) / {bins})) AS upper_edge,
               bin = {bins - 1} AS is_last
        FROM (SELECT {by}, if(min({value_col}) = max({value_col}), 0.5, 0) AS margin,
                     min({value_col}) - margin AS lo, max({value_col}) + margin AS hi,
                     unnest(range({bins})) AS bin
              FROM {table} WHERE {value_col} IS NOT NULL GROUP BY {by}))"""


def in_bin_sql(value_col: str, bins: str) -> str:
    """Build a bin membership predicate, where ``bins`` is the alias of a ``bins_sql`` subquery."""
    return f"{value_col} >= {bins}.lower_edge AND ({value_col} < {bins}.upper_edge OR {bins}.is_last)"


def pivot_sql(columns: Iterable[str], value_col: str, suffix: str = "") -> str:
    """Build aggregate expressions that pivot long-format rows back into columns."""
    return ", ".join(
        f"max({value_col}) FILTER (column_name = '{c}') AS {c}{suffix}" for c in columns
    )


def one_hot_sql(column: str, fit_table: str, input_table: str) -> str:
    """Build an expression that one-hot encodes ``column`` of ``input_table`` as a 0/1 list.

    The categories are the column's sorted distinct values in ``fit_table``, with the first dropped.
    """
    categories = (
        f"(SELECT list_sort(list_distinct(list({column})))[2:] FROM {fit_table})"
    )
    return f"[(value IS NOT DISTINCT FROM {input_table}.{column})::INT FOR value IN {categories}]"


def rank_correlations_sql(table: str, columns: list[str]) -> str:
    """Build a subquery that computes pairwise Spearman correlations from a long-format table.

    The output columns are ``column_a, column_b, n, rho``, where ``column_a`` comes after
    ``column_b`` in ``columns``.
    """
    pairs = ", ".join(
        f"('{a}', '{b}')" for i, a in enumerate(columns) for b in columns[:i]
    )
    return f"""(
        WITH pairs(column_a, column_b) AS (VALUES {pairs}),
        points AS (
            SELECT column_a, column_b, a.x AS u, b.x AS v
            FROM pairs JOIN {table} a ON a.column_name = column_a
            JOIN {table} b ON b.column_name = column_b AND b.row_key = a.row_key
            WHERE a.x IS NOT NULL AND b.x IS NOT NULL),
        ranks AS (
            SELECT column_a, column_b,
                   rank() OVER (PARTITION BY column_a, column_b ORDER BY u)
                       + count(*) OVER (PARTITION BY column_a, column_b, u) / 2 AS u,
                   rank() OVER (PARTITION BY column_a, column_b ORDER BY v)
                       + count(*) OVER (PARTITION BY column_a, column_b, v) / 2 AS v
            FROM points)
        SELECT column_a, column_b, count(u) AS n, nullif(corr(u, v), 'nan') AS rho
        FROM pairs LEFT JOIN ranks USING (column_a, column_b) GROUP BY ALL)"""


# Shared WITH clause for queries on the housing tables; callers may append more CTEs.
HOUSING_CTES = f"""
    WITH properties AS {nan_as_null_sql("properties_2017")},
    transactions AS {nan_as_null_sql("predictions_2017")},
    cells AS {unpivot_sql("properties_2017", "parcelid", "taxvaluedollarcnt")},
    measures AS (FROM cells WHERE type = 'DOUBLE'),
    sold AS (FROM cells WHERE row_key IN (SELECT parcelid FROM transactions)),
    homes AS (
        SELECT parcelid, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt,
               yearbuilt, taxamount, fips, propertylandusetypeid
        FROM properties WHERE propertylandusetypeid IN (261, 279)),
    latest AS (
        SELECT parcelid, id AS transaction_id, logerror, transactiondate, loaded_at
        FROM transactions WHERE parcelid IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY parcelid ORDER BY transactiondate DESC NULLS LAST, id DESC) = 1)"""

DESCRIBE_AGGREGATES = """
    count(x) AS n, avg(x) AS mean_value,
    list_stddev_samp([value - min(x) FOR value IN list(x)]) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""
