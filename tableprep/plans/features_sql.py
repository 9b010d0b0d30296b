"""DuckDB reference queries for the encoding and scaling jobs."""

from tableprep.plans.features import COMPARED, ENCODED, LEAK_FREE_MEASURES, SCALED
from tableprep.plans.shared_sql import (
    HOUSING_CTES,
    bins_sql,
    fences_sql,
    listed,
    pivot_sql,
)

ONE_HOT_FIT_APPLY_SQL = f"""{HOUSING_CTES},
    indicators AS (
        SELECT column_name, text, column_name || '_' || text AS indicator_name,
               (row_number() OVER (PARTITION BY column_name ORDER BY text) - 2)::INT AS indicator_no
        FROM sold WHERE column_name IN {listed(ENCODED)} AND text IS NOT NULL
        GROUP BY column_name, text QUALIFY indicator_no >= 0)
    SELECT row_key AS parcelid, column_name, indicator_no, indicator_name,
           (SELECT count(*) FROM indicators i WHERE i.column_name = cells.column_name)::INT
               AS indicator_count
    FROM cells LEFT JOIN indicators USING (column_name, text)
    WHERE column_name IN {listed(ENCODED)}"""

SCALE_MINMAX_SQL = f"""{HOUSING_CTES},
    fitted AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM sold GROUP BY column_name)
    SELECT row_key AS parcelid, {pivot_sql(SCALED, "(x - lo) / if(hi = lo, 1, hi - lo)")}
    FROM measures LEFT JOIN fitted USING (column_name) GROUP BY row_key"""

# Map each distinct value in the SCALED columns to each scaler's output, fitted on the full column.
_SCALING_CTES = f"""{HOUSING_CTES},
    present AS (FROM measures WHERE column_name IN {listed(SCALED)} AND x IS NOT NULL),
    fitted AS (
        SELECT column_name, count(*) AS n, least(count(*), 1000) AS k, min(x) AS lo, max(x) AS hi,
               avg(x) AS mean, stddev_pop(x) AS deviation
        FROM present GROUP BY column_name),
    sorted AS (
        SELECT column_name, x, lead(x, 1, x) OVER own AS next, row_number() OVER own - 1 AS place
        FROM present WINDOW own AS (PARTITION BY column_name ORDER BY x)),
    marks AS (
        SELECT column_name, n, greatest(k - 1, 1) AS parts, unnest(range(k)) AS j FROM fitted),
    landmarks AS (
        SELECT m.column_name, x + (next - x) * ((n - 1) * j % parts / parts) AS mark,
               min(j / parts) AS lowest, max(j / parts) AS highest
        FROM marks m JOIN sorted s ON s.column_name = m.column_name AND place = (n - 1) * j // parts
        GROUP BY ALL),
    segments AS (
        SELECT *, lead(mark) OVER own AS next_mark, lead(lowest) OVER own AS next_level
        FROM landmarks WINDOW own AS (PARTITION BY column_name ORDER BY mark)),
    scalings AS (
        SELECT v.column_name, x, x AS "none", (x - lo) / if(hi = lo, 1, hi - lo) AS minmax,
               if(hi = lo, 0, (x - mean) / deviation) AS standard,
               (x - median_value) / if(q3 = q1, 1, q3 - q1) AS robust,
               CASE WHEN x = lo THEN 0 WHEN x = hi THEN 1 WHEN x = mark THEN (lowest + highest) / 2
                    ELSE highest + (next_level - highest) * (x - mark) / (next_mark - mark)
               END AS "quantile"
        FROM (SELECT DISTINCT column_name, x FROM present) v
        JOIN fitted USING (column_name) JOIN {fences_sql("present")} USING (column_name)
        ASOF JOIN segments s ON s.column_name = v.column_name AND x >= mark)"""


def _scaler_sql(scaler_name: str) -> str:
    return f"""{_SCALING_CTES}
        SELECT row_key AS parcelid, {pivot_sql(SCALED, f"scalings.{scaler_name}")}
        FROM measures LEFT JOIN scalings USING (column_name, x) GROUP BY row_key"""


SCALE_STANDARD_SQL = _scaler_sql("standard")
SCALE_ROBUST_SQL = _scaler_sql("robust")
SCALE_QUANTILE_SQL = _scaler_sql("quantile")

SCALING_COMPARISON_SQL = f"""{_SCALING_CTES},
    scaled AS (
        FROM (FROM present JOIN scalings USING (column_name, x)
              WHERE column_name IN {listed(COMPARED)})
        UNPIVOT (v FOR scaler IN ("none", minmax, standard, robust, "quantile"))),
    bins AS (
        SELECT *, min(lower_edge) OVER own AS lo, max(upper_edge) OVER own AS hi
        FROM {bins_sql("scaled", "v", by="column_name, scaler")}
        WINDOW own AS (PARTITION BY column_name, scaler))
    SELECT column_name, scaler, bin, lower_edge, upper_edge,
           count(*) FILTER (bin = least(floor(round(10 * (v - lo) / (hi - lo), 9)), 9)) AS n
    FROM bins JOIN scaled USING (column_name, scaler) GROUP BY ALL"""

TRAIN_ONLY_PREP_SQL = f"""{HOUSING_CTES},
    flagged AS (
        SELECT row_key, column_name, x, row_key IN (SELECT row_key FROM sold) AS in_fit,
               bool_or((x <= lower_fence OR x >= upper_fence) IS TRUE) OVER (PARTITION BY row_key)
                   AS outlier
        FROM measures LEFT JOIN {fences_sql("sold")} USING (column_name)
        WHERE column_name IN {listed(LEAK_FREE_MEASURES)}),
    fitted AS (
        SELECT column_name, quantile_cont(x, 0.5) AS fill, min(x) AS lo, max(x) AS hi
        FROM flagged WHERE in_fit AND NOT outlier GROUP BY column_name)
    SELECT row_key AS parcelid, in_fit, outlier,
           {pivot_sql(LEAK_FREE_MEASURES, "(coalesce(x, fill) - lo) / if(hi = lo, 1, hi - lo)")}
    FROM flagged LEFT JOIN fitted USING (column_name) GROUP BY row_key, in_fit, outlier"""
