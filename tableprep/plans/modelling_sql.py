"""DuckDB reference query for the only modelling job that needs no matrix algebra."""

from tableprep.plans.shared_sql import HOUSING_CTES

MODELS_BY_POSTAL_AREA_SQL = f"""{HOUSING_CTES},
    points AS (
        SELECT regionidzip, calculatedfinishedsquarefeet AS x, taxvaluedollarcnt AS y
        FROM properties WHERE x IS NOT NULL AND y IS NOT NULL),
    fitted AS (
        SELECT regionidzip, count(*) AS n, stddev_pop(y) AS baseline_rmse,
               if(n >= 3 AND min(x) < max(x), regr_slope(y, x), NULL) AS slope,
               avg(y) - slope * avg(x) AS intercept
        FROM points GROUP BY regionidzip)
    SELECT regionidzip, n, slope, intercept,
           sqrt(avg((y - intercept - slope * x) ** 2)) AS model_rmse, baseline_rmse
    FROM points JOIN fitted USING (regionidzip) GROUP BY ALL"""
