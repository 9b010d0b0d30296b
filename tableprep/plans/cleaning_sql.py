"""DuckDB reference queries for the cleaning jobs."""

from tableprep.plans.cleaning import FILLED_WITH_MEDIAN, FILLED_WITH_MODE
from tableprep.plans.housing import HOME_MEASURES, OUTLIER_EXEMPT_COLUMNS
from tableprep.plans.shared_sql import (
    DESCRIBE_AGGREGATES,
    HOUSING_CTES,
    fences_sql,
    listed,
    pivot_sql,
)

DROP_SPARSE_SQL = f"""{HOUSING_CTES},
    dense AS (
        FROM cells QUALIFY count(text) OVER (PARTITION BY column_name)
            >= round_even(0.5::DOUBLE * count(*) OVER (PARTITION BY column_name), 0))
    SELECT row_key AS parcelid, count(text)::INT AS filled_count,
           string_agg(column_name, ',' ORDER BY column_no) AS kept_columns
    FROM dense GROUP BY row_key HAVING count(text) >= round_even(0.75::DOUBLE * count(*), 0)"""

SPARSE_THRESHOLD_SWEEP_SQL = f"""{HOUSING_CTES},
    filled AS (
        SELECT column_name, count(text) AS filled, count(*) AS total,
               unnest([25, 50, 75, 100]) AS column_pct
        FROM cells GROUP BY column_name),
    per_row AS (
        SELECT column_pct, count(*) AS width, count(text) AS present,
               unnest([25, 50, 75, 100]) AS row_pct
        FROM cells JOIN filled USING (column_name)
        WHERE filled >= round_even(total * column_pct / 100, 0) GROUP BY column_pct, row_key)
    SELECT column_pct, row_pct, width::INT AS columns_kept, count(*) FILTER (stays) AS rows_kept,
           sum(if(stays, width - present, 0))::BIGINT AS cells_missing
    FROM (SELECT *, present >= round_even(width * row_pct / 100, 0) AS stays FROM per_row)
    GROUP BY ALL"""

IMPUTE_MEDIAN_SQL = f"""{HOUSING_CTES}
    SELECT row_key AS parcelid, {pivot_sql(FILLED_WITH_MEDIAN, "coalesce(x, median_value)")},
           (count(median_value) FILTER (x IS NULL))::INT AS filled_count
    FROM measures LEFT JOIN {fences_sql("sold")} USING (column_name)
    WHERE column_name IN {listed(FILLED_WITH_MEDIAN)} GROUP BY row_key"""

_MODES = {
    name: f"(SELECT {name} FROM described WHERE {name} IS NOT NULL"
    f" GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"
    for name in FILLED_WITH_MODE
}

IMPUTE_MODE_SQL = f"""{HOUSING_CTES},
    described AS (FROM properties LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid))
    SELECT parcelid, {", ".join(f"coalesce({c}, {mode}) AS {c}" for c, mode in _MODES.items())},
           {" + ".join(f"({c} IS NULL AND {mode} IS NOT NULL)::INT" for c, mode in _MODES.items())}
               AS filled_count
    FROM described"""

_FENCED_CTES = f"{HOUSING_CTES}, fenced AS (FROM measures JOIN {fences_sql('measures')} USING (column_name))"

IQR_FENCES_SQL = f"""{_FENCED_CTES}
    SELECT column_name, q1, q3, lower_fence, upper_fence, count(*) - count(x) AS n_null,
           count(*) FILTER (x < lower_fence) AS n_below,
           count(*) FILTER (x > upper_fence) AS n_above,
           count(*) FILTER (x IN (lower_fence, upper_fence)) AS n_on_fence,
           count(x) - n_below - n_above - n_on_fence AS n_inside
    FROM fenced GROUP BY column_name, q1, q3, lower_fence, upper_fence"""

REMOVE_OUTLIERS_SQL = f"""{_FENCED_CTES}
    SELECT parcelid, {", ".join(HOME_MEASURES)}, fips, propertycountylandusecode FROM properties
    WHERE parcelid NOT IN (
        SELECT row_key FROM fenced WHERE column_name IN {listed([*HOME_MEASURES, "fips"])}
        AND (x > lower_fence AND x < upper_fence) IS NOT TRUE)"""

REMOVE_OUTLIERS_KEEP_GAPS_SQL = f"""{_FENCED_CTES},
    tested AS (
        FROM fenced WHERE column_name NOT IN {listed(OUTLIER_EXEMPT_COLUMNS)}
        QUALIFY count(DISTINCT x) OVER (PARTITION BY column_name) >= 10)
    SELECT parcelid, count(x)::INT AS tested_cells,
           coalesce(string_agg(column_name, ',' ORDER BY column_no), '') AS tested_columns
    FROM properties LEFT JOIN tested ON row_key = parcelid GROUP BY parcelid
    HAVING count(*) FILTER (x < lower_fence OR x > upper_fence) = 0"""

_VALUE_COLUMNS = "COLUMNS(* EXCLUDE parcelid)"
_Q1, _Q3 = (
    f"quantile_cont({_VALUE_COLUMNS}, {quantile}) OVER ()" for quantile in (0.25, 0.75)
)

UPPER_OUTLIER_DISTANCE_SQL = rf"""{HOUSING_CTES}
    SELECT parcelid, if({_VALUE_COLUMNS} IS NULL, NULL, greatest({_VALUE_COLUMNS} - ({_Q3} + 1.5 * ({_Q3} - {_Q1})), 0))
                     AS "\0_outliers_upper"
    FROM (SELECT parcelid, COLUMNS(lambda name: NOT regexp_matches(name, 'id|code$|desc$|flag$'))
          FROM properties)"""

UPPER_OUTLIER_REPORT_SQL = f"""{_FENCED_CTES}
    SELECT column_name, upper_fence, {DESCRIBE_AGGREGATES}
    FROM (SELECT column_name, upper_fence, if(x > upper_fence, x - upper_fence, NULL) AS x
          FROM fenced)
    GROUP BY column_name, upper_fence"""

OUTLIERS_BY_POSTAL_AREA_SQL = f"""{HOUSING_CTES},
    assessed AS (SELECT parcelid, regionidzip, taxvaluedollarcnt AS x FROM properties)
    SELECT parcelid, regionidzip, x AS taxvaluedollarcnt, lower_fence, upper_fence,
           if(x < lower_fence, 'low', 'high') AS side
    FROM assessed JOIN {fences_sql("assessed", "regionidzip")} USING (regionidzip)
    WHERE x < lower_fence OR x > upper_fence"""
