"""DuckDB reference queries for the acquisition jobs."""

from tableprep.plans.housing import BUILDING_ATTRIBUTES
from tableprep.plans.shared_sql import HOUSING_CTES

SINGLE_FAMILY_EXTRACT_SQL = f"""{HOUSING_CTES}
    SELECT homes.*, transactiondate FROM homes JOIN transactions USING (parcelid)"""

_BUILDING_DESCRIPTIONS = ", ".join(
    f"(SELECT typedesc FROM building_types WHERE kind = '{kind}' AND typeid = {kind}typeid)"
    f" AS {kind}desc"
    for kind in BUILDING_ATTRIBUTES
)

PROPERTY_SNAPSHOT_SQL = f"""{HOUSING_CTES}
    SELECT properties.*, transaction_id, logerror, transactiondate,
           if(parcelid IN (FROM unique_properties), 'unique', NULL) AS unique_flag,
           propertylandusedesc, heatingorsystemdesc, {_BUILDING_DESCRIPTIONS}
    FROM properties JOIN latest USING (parcelid)
    LEFT JOIN propertylandusetype USING (propertylandusetypeid)
    LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
    WHERE latitude IS NOT NULL OR longitude IS NOT NULL"""

CSV_EXPORT_ROUND_TRIP_SQL = f"""{HOUSING_CTES}
    SELECT * REPLACE (nullif(propertycountylandusecode, '') AS propertycountylandusecode,
                      nullif(propertyzoningdesc, '') AS propertyzoningdesc,
                      nullif(taxdelinquencyflag, '') AS taxdelinquencyflag)
    FROM properties"""

LATEST_TRANSACTION_MERGE_SQL = f"""{HOUSING_CTES},
    loads AS (
        SELECT *, date_trunc('month', loaded_at)::DATE AS load_month,
               dense_rank() OVER (ORDER BY transactiondate NULLS FIRST, id) AS standing
        FROM transactions WHERE parcelid IS NOT NULL AND loaded_at IS NOT NULL),
    winners AS (
        SELECT DISTINCT * FROM loads
        QUALIFY standing = max(standing) OVER (PARTITION BY parcelid ORDER BY load_month))
    SELECT parcelid, id AS transaction_id, logerror, transactiondate,
           min(load_month) OVER (PARTITION BY parcelid) AS first_month,
           load_month AS changed_month, (count(*) OVER (PARTITION BY parcelid))::INT AS revisions
    FROM winners QUALIFY standing = max(standing) OVER (PARTITION BY parcelid)"""


def _join_audit_sql(join_name: str, child_query: str, parent_query: str) -> str:
    return f"""(
        WITH child(k) AS ({child_query}), parent(k) AS ({parent_query})
        SELECT '{join_name}' AS link, count(*) AS child_rows, count(*) - count(k) AS null_key_rows,
               count(*) FILTER (k IN (FROM parent)) AS matched_rows,
               count(k) - matched_rows AS unmatched_rows,
               (SELECT count(*) FROM parent ANTI JOIN child USING (k)) AS unused_parents,
               (SELECT coalesce(max(n), 0) FROM (SELECT count(k) AS n FROM child GROUP BY k))
                   AS max_rows_per_key
        FROM child)"""


SOURCE_JOIN_AUDIT_SQL = " UNION ALL ".join(
    [
        _join_audit_sql(
            f"{name}id",
            f"SELECT {name}id FROM properties_2017",
            f"SELECT {name}id FROM {name}",
        )
        for name in ("propertylandusetype", "heatingorsystemtype")
    ]
    + [
        _join_audit_sql(
            f"{kind}typeid",
            f"SELECT {kind}typeid FROM properties_2017",
            f"SELECT typeid FROM building_types WHERE kind = '{kind}'",
        )
        for kind in BUILDING_ATTRIBUTES
    ]
    + [
        _join_audit_sql(
            name, f"SELECT parcelid FROM {name}", "SELECT parcelid FROM properties_2017"
        )
        for name in ("predictions_2017", "unique_properties")
    ]
)

TRANSACTIONS_NEWEST_FIRST_SQL = f"""{HOUSING_CTES}
    SELECT row_number() OVER (ORDER BY transactiondate DESC NULLS LAST, id DESC) AS row_no, *
    FROM transactions ORDER BY row_no"""
