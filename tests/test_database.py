"""Tests for JDBC reads, using the embedded Derby database that ships with Spark."""

from dataclasses import replace
from datetime import datetime

import pytest

from tableprep.plans.acquisition import read_transactions_from_database
from tableprep.sources.database import CONFIG_PREFIX, Database
from tableprep.sources.origins import Origin
from tests.support import assert_rows_equal, rows

SOURCE_ROWS = [
    (1, 10, 0.5, "", datetime(2017, 3, 1, 23, 59, 59, 123456)),
    (1, 10, 0.5, "", datetime(2017, 3, 1, 23, 59, 59, 123456)),
    (50, None, None, None, None),
    (-7, 2**40, -1.0, " x ", datetime(2017, 7, 1)),
]


def literal(value) -> str:
    if value is None:
        return "NULL"
    return f"'{value}'" if isinstance(value, (str, datetime)) else str(value)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("database") / "log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    embedded_db = Database("jdbc:derby:memory:tests", "housing")
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        f"{embedded_db.url};create=true"
    )
    statement = connection.createStatement()
    statement.execute(
        "CREATE TABLE sales (id BIGINT, parcelid BIGINT, logerror DOUBLE,"
        " transactiondate VARCHAR(10), loaded_at TIMESTAMP)"
    )
    for row in SOURCE_ROWS:
        statement.execute(f"INSERT INTO sales VALUES ({', '.join(map(literal, row))})")
    connection.close()
    return embedded_db


@pytest.mark.parametrize(
    "split_on, readers", [("id", 1), ("id", 7), ("parcelid", 3), (None, 1)]
)
def test_partitioned_read_returns_each_row_exactly_once(
    spark, database, split_on, readers
):
    df = replace(database, readers=readers).read_table(spark, "sales", split_on)
    assert df.rdd.getNumPartitions() == readers
    assert_rows_equal(df, SOURCE_ROWS)


def test_timestamps_are_unaffected_by_jvm_time_zone(spark, database):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Asia/Kolkata"))
    try:
        assert_rows_equal(
            read_transactions_from_database(spark, database, "sales"), SOURCE_ROWS
        )
    finally:
        time_zone_cls.setDefault(original_zone)


def test_read_query_runs_in_database(spark, database):
    query = "SELECT id, COUNT(*) AS n FROM sales WHERE id > {} GROUP BY id;"
    assert_rows_equal(
        database.read_query(spark, query.format(0), "id"), [(1, 2), (50, 1)]
    )
    assert rows(database.read_query(spark, query.format(99), "id")) == []
    with pytest.raises(ValueError, match="typo"):
        database.read_query(spark, query.format(0), "typo")


def test_from_settings_reads_config_and_repr_hides_password(spark):
    # The address and credentials are dummy values.
    config = {
        "address": "jdbc:mysql://db.invalid",
        "name": "homes",
        "user": "u",
        "password": "pw1",
    }
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(CONFIG_PREFIX + key, value)
    configured_db = Database.from_settings(session)
    assert configured_db == Database(**config)
    assert configured_db.url == "jdbc:mysql://db.invalid/homes"
    assert "pw1" not in repr(configured_db)


def test_database_table_can_be_job_source(database, workspace, monkeypatch):
    monkeypatch.setattr(Database, "from_settings", lambda spark: database)
    df = Origin.of("database:sales:id").extract(workspace, "sales")
    assert df.columns[:2] == ["id", "parcelid"]
    assert_rows_equal(df, SOURCE_ROWS)
    with pytest.raises(ValueError, match="database"):
        Origin.of("mysql:sales")
