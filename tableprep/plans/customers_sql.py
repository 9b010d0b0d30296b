"""DuckDB reference queries for the customer jobs."""

from tableprep.plans.shared_sql import unpivot_sql, listed

_COLUMN_NAMES = ["customer_id", "gender", "age", "annual_income", "spending_score"]
_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 6) + "$"
_INTEGER_PATTERN = "-?[0-9]{1,18}"

_FIELDS = ", ".join(
    f"""nullif(replace(regexp_replace(regexp_extract(line_text, '{_LINE_PATTERN}', {group}),
                                      '^"|"$', '', 'g'), '""', '"'), '') AS {name}"""
    for group, name in enumerate(_COLUMN_NAMES, start=2)
)

_LINES_CTES = rf"""
    WITH lines AS (
        SELECT file_name, line_text, regexp_matches(line_text, '{_LINE_PATTERN}') AS well_formed, {_FIELDS}
        FROM mall_customer_csv
        WHERE line_no > 0 AND line_text != '' AND NOT regexp_matches(line_text, '[\r\n]'))"""

CSV_LOAD_SQL = rf"""{_LINES_CTES},
    checked AS (
        SELECT *, (well_formed
                   AND regexp_full_match(customer_id, '{_INTEGER_PATTERN}')
                   AND regexp_full_match(age, '{_INTEGER_PATTERN}')
                   AND regexp_full_match(annual_income, '{_INTEGER_PATTERN}(\.[0-9]+)?')
                   AND regexp_full_match(spending_score, '{_INTEGER_PATTERN}')) IS NOT FALSE AS good
        FROM lines)
    SELECT file_name, TRY_CAST(customer_id AS BIGINT) AS customer_id, gender,
           TRY_CAST(age AS BIGINT) AS age, TRY_CAST(annual_income AS DOUBLE) AS annual_income,
           TRY_CAST(spending_score AS BIGINT) AS spending_score
    FROM checked WHERE good
    UNION ALL BY NAME
    SELECT file_name, line_text AS bad_line FROM checked WHERE NOT good"""

CSV_INFER_SCHEMA_SQL = rf"""{_LINES_CTES},
    counts AS (
        SELECT column_name, count(*) - count(text) AS null_count,
               count(*) FILTER (regexp_full_match(text, '{_INTEGER_PATTERN}')) AS integer_count,
               count(*) FILTER (regexp_full_match(text, '{_INTEGER_PATTERN}\.[0-9]+')) AS decimal_count,
               count(text) - integer_count - decimal_count AS text_count
        FROM (FROM lines WHERE well_formed)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(_COLUMN_NAMES)})) GROUP BY column_name)
    SELECT list_position({listed(_COLUMN_NAMES)}, column_name) AS field_no, column_name,
           CASE WHEN text_count = 0 AND decimal_count > 0 THEN 'double'
                WHEN text_count = 0 AND integer_count > 0 THEN 'bigint'
                ELSE 'string' END AS inferred_type,
           coalesce(COLUMNS('.*_count'), 0) AS "\0"
    FROM (SELECT unnest({listed(_COLUMN_NAMES)}) AS column_name) LEFT JOIN counts USING (column_name)"""

SUMMARY_REPORT_SQL = f"""
    WITH cells AS {unpivot_sql("mall_customers", "customer_id")},
    numbers AS (FROM cells WHERE type != 'VARCHAR'),
    binned AS (
        SELECT column_name, min(x) OVER own AS lo, max(x) OVER own AS hi,
               if(lo = hi, 4, greatest(ceil(10 * (x - lo) / (hi - lo)) - 1, 0)) AS own_bin,
               unnest(range(10)) AS bin
        FROM numbers WHERE x IS NOT NULL WINDOW own AS (PARTITION BY column_name))
    SELECT 'info' AS report, column_name,
           unnest(['non_null', 'missing', 'percent_missing']) AS item,
           unnest([count(text), count(*) - count(text),
                   100 * (count(*) - count(text)) / count(*)])::DOUBLE AS amount
    FROM cells GROUP BY column_name
    UNION ALL
    SELECT 'describe', column_name,
           unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
           unnest([count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25),
                   quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)])
    FROM numbers GROUP BY column_name
    UNION ALL
    SELECT 'values', column_name, text, count(*)
    FROM cells WHERE type = 'VARCHAR' AND text IS NOT NULL GROUP BY column_name, text
    UNION ALL
    SELECT 'bins', column_name, bin::VARCHAR, count(*) FILTER (bin = own_bin)
    FROM binned GROUP BY column_name, bin
    UNION ALL
    SELECT 'row_nulls', '*', missing::VARCHAR, count(*)
    FROM (SELECT count(*) - count(text) AS missing FROM cells GROUP BY row_key) GROUP BY missing"""
