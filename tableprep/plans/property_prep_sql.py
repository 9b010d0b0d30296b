"""DuckDB reference queries for the wide property pipeline.

The retained columns depend on the data, so the stages operate in long format (one row per cell).
"""

from tableprep.plans.acquisition_sql import PROPERTY_SNAPSHOT_SQL
from tableprep.plans.housing import OUTLIER_EXEMPT_COLUMNS
from tableprep.plans.property_prep import (
    FILLED_WITH_MODE,
    MEASURES,
    MULTI_UNIT_USES,
    NOT_CHARTED,
    TEXTS,
    UNUSED_COLUMNS,
)
from tableprep.plans.shared_sql import (
    bins_sql,
    fences_sql,
    in_bin_sql,
    listed,
    rank_correlations_sql,
    pivot_sql,
)

_STAGE_CTES = f"""
    WITH snapshot AS MATERIALIZED (
        SELECT row_key, column_name,
               CASE WHEN type = 'DOUBLE' OR column_name = 'logerror'
                    THEN TRY_CAST(cell AS DOUBLE) + 0 END AS x,
               coalesce(x::VARCHAR, cell) AS text
        FROM (SELECT parcelid AS row_key, COLUMNS(*)::VARCHAR FROM ({PROPERTY_SNAPSHOT_SQL}))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
        LEFT JOIN pragma_table_info('properties_2017') ON name = column_name),
    relevant AS (
        FROM snapshot
        WHERE column_name NOT LIKE '%id%' AND column_name NOT IN {listed(UNUSED_COLUMNS)}
          AND row_key NOT IN (SELECT row_key FROM snapshot WHERE column_name = 'propertylandusedesc'
                              AND text IN {listed(MULTI_UNIT_USES)})),
    dense AS (
        FROM relevant QUALIFY count(text) OVER (PARTITION BY column_name)
            >= round_even(0.5::DOUBLE * count(*) OVER (PARTITION BY column_name), 0)),
    clean AS MATERIALIZED (
        FROM dense QUALIFY count(text) OVER (PARTITION BY row_key)
            >= round_even(0.75::DOUBLE * count(*) OVER (PARTITION BY row_key), 0)),
    tested AS (
        FROM clean WHERE column_name NOT IN {listed(OUTLIER_EXEMPT_COLUMNS)}
        QUALIFY count(DISTINCT x) OVER (PARTITION BY column_name) >= 10),
    trimmed AS MATERIALIZED (
        FROM clean WHERE row_key NOT IN (
            SELECT row_key FROM tested JOIN {fences_sql("tested")} USING (column_name)
            WHERE (x > lower_fence AND x < upper_fence) IS NOT TRUE)),
    modes AS (
        SELECT column_name, text, x FROM trimmed
        WHERE column_name IN {listed(FILLED_WITH_MODE)} AND text IS NOT NULL
        GROUP BY column_name, text, x
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x, text) = 1),
    imputed AS MATERIALIZED (
        SELECT row_key, column_name, coalesce(t.text, m.text) AS text, coalesce(t.x, m.x) AS x
        FROM trimmed t LEFT JOIN modes m USING (column_name))"""

_PIVOTED_COLUMNS = (
    f"row_key AS parcelid, {pivot_sql(MEASURES, 'x')}, {pivot_sql(TEXTS, 'text')}"
)

PROPERTY_CLEAN_SQL = f"""{_STAGE_CTES}
    SELECT {_PIVOTED_COLUMNS}, string_agg(column_name, ',' ORDER BY column_name) AS kept_columns,
           count(text)::INT AS filled_count
    FROM clean GROUP BY row_key"""

PROPERTY_TRIM_IMPUTE_SQL = f"""{_STAGE_CTES}
    SELECT {_PIVOTED_COLUMNS},
           (SELECT coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name), '')
            FROM tested) AS trimmed_on
    FROM imputed GROUP BY row_key"""

PROPERTY_STAGE_AUDIT_SQL = _STAGE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, column_name,
           (SELECT count(DISTINCT row_key) FROM {stage}) AS row_count,
           (SELECT count(DISTINCT row_key) FROM {stage}) - count(text) AS null_count,
           count(DISTINCT text) AS distinct_count,
           avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT unnest({listed(MEASURES + TEXTS)}) AS column_name)
    LEFT JOIN {stage} USING (column_name) GROUP BY column_name"""
    for stage in ("snapshot", "clean", "trimmed", "imputed")
)

_CHARTED_COLUMNS = [name for name in MEASURES + TEXTS if name not in NOT_CHARTED]
_CORRELATION_COLUMNS = sorted(set(MEASURES) - {*NOT_CHARTED, "latitude", "longitude"})

PROPERTY_EXPLORE_SQL = f"""{_STAGE_CTES},
    target AS (SELECT row_key, x AS y FROM imputed WHERE column_name = 'taxvaluedollarcnt'),
    charted AS MATERIALIZED (
        SELECT *, count(DISTINCT x) OVER (PARTITION BY column_name) >= 10 AS is_numeric
        FROM imputed LEFT JOIN target USING (row_key)
        WHERE column_name IN {listed(_CHARTED_COLUMNS)} AND text IS NOT NULL),
    numbers AS (FROM charted WHERE is_numeric)
    SELECT 'category' AS report, column_name,
           (row_number() OVER (PARTITION BY column_name ORDER BY x, text) - 1)::INT AS x_index,
           0 AS y_index, count(*) AS n, avg(y) AS stat
    FROM charted WHERE NOT is_numeric GROUP BY column_name, x, text
    UNION ALL
    SELECT 'histogram', column_name, bin, 0, count(*) FILTER ({in_bin_sql("x", "b")}), NULL
    FROM numbers JOIN {bins_sql("numbers")} b USING (column_name) GROUP BY column_name, bin
    UNION ALL
    SELECT 'scatter', c.column_name, b.bin, t.bin, count(*), NULL
    FROM numbers c
    JOIN {bins_sql("numbers")} b ON b.column_name = c.column_name AND {in_bin_sql("x", "b")}
    JOIN {bins_sql("charted")} t ON t.column_name = 'taxvaluedollarcnt' AND {in_bin_sql("y", "t")}
    WHERE c.column_name != 'taxvaluedollarcnt' GROUP BY c.column_name, b.bin, t.bin
    UNION ALL
    SELECT 'spearman', column_b || ',' || column_a, 0, 0, n, rho
    FROM {rank_correlations_sql("charted", _CORRELATION_COLUMNS)}"""
