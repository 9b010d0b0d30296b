"""DuckDB reference queries for the final output of the transaction streams."""

from tableprep.plans.shared_sql import HOUSING_CTES, fences_sql

STREAM_LATEST_TRANSACTION_SQL = f"{HOUSING_CTES} FROM latest"

STREAM_SINGLE_FAMILY_EXTRACT_SQL = f"""{HOUSING_CTES}
    SELECT DISTINCT id AS transaction_id, homes.*, transactiondate
    FROM homes JOIN transactions USING (parcelid)"""

STREAM_OUTLIER_QUARANTINE_SQL = f"""{HOUSING_CTES},
    history AS (
        SELECT 'logerror' AS column_name, logerror AS x
        FROM transactions WHERE loaded_at < TIMESTAMP '2017-07-01'),
    fences AS {fences_sql("history")}
    SELECT id AS transaction_id, parcelid, logerror,
           CASE WHEN logerror IS NULL THEN 'missing'
                WHEN logerror <= (SELECT lower_fence FROM fences) THEN 'low'
                WHEN logerror >= (SELECT upper_fence FROM fences) THEN 'high'
                ELSE 'kept' END AS verdict
    FROM transactions"""
