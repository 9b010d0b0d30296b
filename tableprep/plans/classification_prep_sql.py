"""DuckDB reference queries for the classification preprocessing jobs."""

from tableprep.plans.classification_prep import (
    SUBSCRIBER_ANSWERS,
    SUBSCRIBER_CATEGORIES,
)
from tableprep.plans.shared_sql import unpivot_sql, one_hot_sql, nan_as_null_sql

_NEGATIVE_ANSWERS = "('No', 'No phone service', 'No internet service')"

PASSENGER_PREP_SQL = f"""
    SELECT passenger_id, survived, pclass, coalesce(age, avg(age) OVER ()) AS age, sibsp, parch,
           fare, alone, {one_hot_sql("sex", "passengers", "p")} AS sex_flags,
           {one_hot_sql("embark_town", "passengers", "p")} AS embark_town_flags
    FROM {nan_as_null_sql("passengers")} p"""

FLOWER_PREP_SQL = f"""
    SELECT *, if(1 IN species_flags, 'species_' || species, NULL) AS flag_name
    FROM (SELECT measurement_id, species_name AS species, sepal_length, sepal_width, petal_length,
                 petal_width, {one_hot_sql("species_name", "flowers", "f")} AS species_flags
          FROM {nan_as_null_sql("flowers")} f)"""

RECODE_YES_NO_SQL = f"""
    SELECT column_name, count(*) FILTER (text = 'Yes') AS ones,
           count(*) FILTER (text IN {_NEGATIVE_ANSWERS}) AS zeros, count(*) - count(text) AS null_count,
           count(text) - ones - zeros AS unmapped,
           if(unmapped = 0 AND count(text) > 0, 'int', 'string') AS result_type
    FROM {unpivot_sql("subscribers", "customer_id")} WHERE type = 'VARCHAR' GROUP BY column_name"""

_RECODED_ANSWERS = ", ".join(
    f"CASE WHEN {name} = 'Yes' THEN 1 WHEN {name} IN {_NEGATIVE_ANSWERS} THEN 0 END AS {name}"
    for name in SUBSCRIBER_ANSWERS
)
_ONE_HOT_COLUMNS = ", ".join(
    f"{one_hot_sql(c, 'accepted', 's')} AS {c}_flags" for c in SUBSCRIBER_CATEGORIES
)

SUBSCRIBER_PREP_SQL = rf"""
    WITH accepted AS (
        FROM {nan_as_null_sql("subscribers")}
        WHERE regexp_full_match(total_charges, ' | *-?[0-9]+(\.[0-9]+)? *') IS NOT FALSE)
    SELECT customer_id, gender, senior_citizen, tenure, {_RECODED_ANSWERS}, monthly_charges,
           if(total_charges = ' ', 0, TRY_CAST(total_charges AS DOUBLE)) AS total_charges,
           contract_type, internet_service_type, payment_type, {_ONE_HOT_COLUMNS}
    FROM accepted s"""
