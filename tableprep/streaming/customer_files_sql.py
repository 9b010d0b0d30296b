"""DuckDB reference queries for the final output of the customer file streams."""

from tableprep.plans.customers import CUSTOMER_MEASURES
from tableprep.plans.customers_sql import CSV_LOAD_SQL
from tableprep.plans.shared_sql import unpivot_sql, fences_sql, one_hot_sql

STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, count(*) - count(bad_line) AS good_rows, count(bad_line) AS bad_rows,
           5 * good_rows - count(customer_id) - count(gender) - count(age) - count(annual_income)
               - count(spending_score) AS null_cells,
           avg(annual_income) AS mean_income
    FROM ({CSV_LOAD_SQL}) GROUP BY file_name"""


def _fitted_expr_sql(name: str, expression: str) -> str:
    return f"(SELECT {expression} FROM fitted WHERE column_name = '{name}')"


_IS_OUTLIER = " OR ".join(
    _fitted_expr_sql(name, f"{name} <= lower_fence OR {name} >= upper_fence")
    for name in CUSTOMER_MEASURES
)
_SCALED_COLUMNS = ", ".join(
    _fitted_expr_sql(
        name, f"(coalesce({name}, median_value) - lo) / if(hi = lo, 1, hi - lo)"
    )
    + f" AS {name}_scaled"
    for name in CUSTOMER_MEASURES
)

STREAM_APPLY_FITTED_SQL = f"""
    WITH cells AS {unpivot_sql("mall_customers", "customer_id")},
    fitted AS (
        FROM (SELECT column_name, min(x) AS lo, max(x) AS hi FROM cells GROUP BY column_name)
        JOIN {fences_sql("cells")} USING (column_name))
    SELECT customer_id, ({_IS_OUTLIER}) IS TRUE AS outlier, {_SCALED_COLUMNS},
           {one_hot_sql("gender", "mall_customers", "arrived")} AS gender_flags
    FROM ({CSV_LOAD_SQL}) arrived WHERE bad_line IS NULL"""
