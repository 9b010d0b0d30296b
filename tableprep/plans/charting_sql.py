"""DuckDB reference queries for the charting jobs."""

from tableprep.plans.charting import CATEGORIES
from tableprep.plans.housing import HOME_MEASURES
from tableprep.plans.shared_sql import (
    HOUSING_CTES,
    bins_sql,
    unpivot_sql,
    fences_sql,
    in_bin_sql,
    listed,
)

_CHARTED_CTES = f"""{HOUSING_CTES},
    charted AS (SELECT column_name, x FROM measures WHERE column_name IN {listed(HOME_MEASURES)})"""

_CATEGORY_INDEX = (
    "(row_number() OVER (PARTITION BY column_name ORDER BY x, text) - 1)::INT"
)

HISTOGRAM_SQL = f"""{_CHARTED_CTES}
    SELECT column_name, bin, lower_edge, upper_edge, count(*) FILTER ({in_bin_sql("x", "b")}) AS n
    FROM charted JOIN {bins_sql("charted", bins=5)} b USING (column_name) GROUP BY ALL"""

BOX_STATS_SQL = f"""{_CHARTED_CTES},
    boxed AS (
        FROM charted
        UNION ALL SELECT 'property_age', 2017 - x FROM charted WHERE column_name = 'yearbuilt'),
    boxes AS (
        SELECT column_name, count(x) AS n, q1, median_value, q3,
               least(min(x) FILTER (x >= lower_fence), q1) AS lower_whisker,
               greatest(max(x) FILTER (x <= upper_fence), q3) AS upper_whisker
        FROM boxed JOIN {fences_sql("boxed")} USING (column_name)
        GROUP BY column_name, q1, median_value, q3)
    SELECT boxes.*, count(*) FILTER (x < lower_whisker) AS n_below,
           count(*) FILTER (x > upper_whisker) AS n_above
    FROM boxes JOIN boxed USING (column_name) GROUP BY ALL"""

TARGET_BY_CATEGORY_SQL = f"""{HOUSING_CTES}
    SELECT column_name, x AS category, count(*) AS n, avg(y) AS mean_target,
           mean_target - 1.96 * stddev_samp(y) / sqrt(n) AS ci_low,
           mean_target + 1.96 * stddev_samp(y) / sqrt(n) AS ci_high
    FROM cells WHERE column_name IN {listed(CATEGORIES)} AND x IS NOT NULL AND y IS NOT NULL
    GROUP BY column_name, x"""

_GRID_JOIN = f"""
    FROM points p
    JOIN {bins_sql("points", "x")} a ON a.column_name = p.column_name AND {in_bin_sql("x", "a")}
    JOIN {bins_sql("points", "y")} b ON b.column_name = p.column_name AND {in_bin_sql("y", "b")}
    GROUP BY p.column_name, a.bin, b.bin"""

SCATTER_SUMMARY_SQL = f"""{HOUSING_CTES},
    areas AS (FROM measures WHERE column_name = 'calculatedfinishedsquarefeet'),
    points AS (FROM areas WHERE x IS NOT NULL AND y IS NOT NULL)
    SELECT a.bin AS x_bin, b.bin AS y_bin, count(*) AS n,
           (SELECT avg(x) FROM areas) AS x_mean, (SELECT avg(y) FROM areas) AS y_mean
    {_GRID_JOIN}"""

UNIVARIATE_PROFILE_SQL = f"""
    WITH cells AS (
        SELECT *, count(DISTINCT x) OVER (PARTITION BY column_name) >= 5 AS is_numeric
        FROM {unpivot_sql("subscribers", "customer_id")}
        WHERE column_name NOT IN ('customer_id', 'total_charges') AND text IS NOT NULL),
    numbers AS (FROM cells WHERE is_numeric)
    SELECT column_name, 'categorical' AS column_role, {_CATEGORY_INDEX} AS slot,
           if(x IS NULL, text, NULL) AS text_value, x AS num_value, count(*) AS n
    FROM cells WHERE NOT is_numeric GROUP BY column_name, x, text
    UNION ALL
    SELECT column_name, 'numeric', bin, NULL, lower_edge, count(*) FILTER ({in_bin_sql("x", "b")})
    FROM numbers JOIN {bins_sql("numbers")} b USING (column_name)
    GROUP BY column_name, bin, lower_edge"""

BIVARIATE_PROFILE_SQL = f"""
    WITH cells AS (
        SELECT *, count(DISTINCT x) OVER (PARTITION BY column_name) >= 10 AS is_numeric
        FROM {unpivot_sql("passengers", "passenger_id", "fare")}
        WHERE column_name NOT IN ('passenger_id', 'fare') AND text IS NOT NULL
        QUALIFY y IS NOT NULL),
    points AS (FROM cells WHERE is_numeric)
    SELECT column_name, 'categorical' AS column_role, {_CATEGORY_INDEX} AS x_slot, 0 AS y_slot,
           if(x IS NULL, text, NULL) AS text_value, x AS num_value, count(*) AS n,
           avg(y) AS mean_target
    FROM cells WHERE NOT is_numeric GROUP BY column_name, x, text
    UNION ALL
    SELECT p.column_name, 'numeric', a.bin, b.bin, NULL, NULL, count(*), avg(y) {_GRID_JOIN}"""
