"""DuckDB reference query for the narrow property pipeline, excluding randomized outputs."""

from tableprep.plans.shared_sql import HOUSING_CTES

COUNTY_COUNTS_SQL = f"""{HOUSING_CTES},
    sales AS (SELECT trunc(fips)::BIGINT AS fips FROM homes JOIN transactions USING (parcelid))
    SELECT fips,
           CASE fips WHEN 6037 THEN 'Los Angeles County, CA' WHEN 6059 THEN 'Orange County, CA'
                     WHEN 6111 THEN 'Colusa County, CA' ELSE fips::VARCHAR END AS fips_location,
           count(*) AS n
    FROM sales WHERE fips IS NOT NULL GROUP BY fips"""
