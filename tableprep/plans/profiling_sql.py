"""DuckDB reference queries for the exact profiling jobs."""

from tableprep.plans.profiling import CORRELATED, COUNTED_NUMBERS
from tableprep.plans.shared_sql import (
    DESCRIBE_AGGREGATES,
    HOUSING_CTES,
    listed,
    rank_correlations_sql,
)

_FREQUENCY = "count(*) AS n, rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank"

NULLS_BY_COLUMN_SQL = f"""{HOUSING_CTES}
    SELECT column_name, count(*) - count(text) AS num_rows_missing,
           100 * num_rows_missing / count(*) AS percent_rows_missing,
           (rank() OVER (ORDER BY count(text)))::INT AS missing_rank
    FROM cells GROUP BY column_name"""

NULLS_BY_ROW_SQL = f"""{HOUSING_CTES}
    SELECT row_key AS parcelid, (count(*) - count(text))::INT AS num_cols_missing,
           100 * num_cols_missing / count(*) AS percent_cols_missing
    FROM cells GROUP BY row_key"""

DESCRIBE_NUMERIC_SQL = f"""{HOUSING_CTES}
    SELECT column_name, {DESCRIBE_AGGREGATES} FROM cells WHERE type != 'VARCHAR' GROUP BY column_name"""

TEXT_VALUE_COUNTS_SQL = f"""{HOUSING_CTES}
    SELECT column_name, text AS text_value, {_FREQUENCY}
    FROM cells WHERE type = 'VARCHAR' AND text IS NOT NULL GROUP BY column_name, text"""

NUMERIC_VALUE_COUNTS_SQL = f"""{HOUSING_CTES}
    SELECT column_name, x AS num_value, {_FREQUENCY} FROM cells
    WHERE column_name IN {listed(COUNTED_NUMBERS)} AND x IS NOT NULL GROUP BY column_name, x"""

BINNED_COUNTS_SQL = f"""{HOUSING_CTES},
    ranges AS (
        SELECT column_name, min(x) = max(x) AS is_constant,
               if(is_constant, if(min(x) = 0, 1, abs(min(x))) * 0.001::DOUBLE, 0) AS margin,
               min(x) - margin AS lo, max(x) + margin AS hi, unnest(range(10)) AS bin
        FROM measures WHERE x IS NOT NULL GROUP BY column_name),
    bins AS (
        SELECT column_name, is_constant, bin::INT AS bin,
               lo + bin * ((hi - lo) / 10)
                   - if(bin = 0 AND NOT is_constant, 0.001::DOUBLE * (hi - lo), 0) AS lower_edge,
               if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS upper_edge
        FROM ranges)
    SELECT column_name, bin, lower_edge, upper_edge,
           count(x) FILTER (if(is_constant, bin = 4, lower_edge < x AND x <= upper_edge)) AS n
    FROM bins JOIN measures USING (column_name) GROUP BY ALL"""

COLUMN_ROLES_SQL = f"""{HOUSING_CTES}
    SELECT column_name, column_no, if(type = 'VARCHAR', 'string', lower(type)) AS type_name,
           count(*) AS row_count, count(text) AS non_null_count,
           count(DISTINCT if(type = 'DOUBLE', x::VARCHAR, text)) AS distinct_count,
           if(type = 'VARCHAR' OR distinct_count < 10, 'categorical', 'numeric') AS role_at_10,
           if(type = 'VARCHAR' OR distinct_count < 5, 'categorical', 'numeric') AS role_at_5
    FROM cells GROUP BY column_name, column_no, type"""

EXACT_QUANTILES_SQL = f"""{HOUSING_CTES}
    SELECT unnest(range(101))::INT AS pct, count(logerror) AS n,
           unnest(quantile_cont(logerror, {[pct / 100 for pct in range(101)]})) AS quantile_value
    FROM transactions"""

SPEARMAN_MATRIX_SQL = (
    f"{HOUSING_CTES} FROM {rank_correlations_sql('measures', CORRELATED)}"
)

PREVIEW_TRANSPOSED_SQL = f"""{HOUSING_CTES}
    SELECT column_name, column_no, (dense_rank() OVER (ORDER BY row_key))::INT AS row_no,
           if(type = 'BIGINT', TRY_CAST(text AS BIGINT), NULL) AS long_value,
           if(type = 'DOUBLE', x, NULL) AS double_value,
           if(type = 'VARCHAR', text, NULL) AS text_value
    FROM cells QUALIFY row_no <= 5"""
