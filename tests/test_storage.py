"""Tests that tables, cached extracts and the shared directory tolerate failures and reruns."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tableprep import session
from tableprep.operators.joins import latest_per_key
from tableprep.operators.scale import MinMaxScaler
from tableprep.sources.csv_files import bad_lines, good_rows
from tableprep.sources.csv_import import read_csv
from tableprep.sources.tables import CompactingTable, UpsertTable, VersionedTable
from tests.support import assert_rows_equal, rows, values

# Synthetic string fragments that CSV readers are known to misparse.
STRING_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\\",
    "N",
    "\n",
    "\r",
    "#",
    "\x00",
    "\ufeff",
    "é",
    "NULL",
    "\\N",
]


def build_failing_df(spark):
    return spark.range(10).select(
        F.when(F.col("id") < 9, 1).otherwise(F.raise_error("stop"))
    )


@pytest.fixture
def awkward(spark):
    rng = random.Random(5)
    texts = [None] + [
        "".join(rng.choices(STRING_FRAGMENTS, k=i % 5)) for i in range(3000)
    ]
    records = [
        (text, rng.uniform(-1, 1) ** 51, texts[-i]) for i, text in enumerate(texts)
    ]
    return session.create_small_df(
        spark, [*records, (None,) * 3], "first string, x double, last string"
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v9" / "odd, name"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stop"):
        table.replace(build_failing_df(spark))
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.replace(spark.range(5, 6))
    assert rows(table.read()) == [(5,)]


def test_append_is_idempotent_for_replayed_batches(spark, workspace):
    table = workspace.table("t")
    table.create(spark.range(0).schema)
    assert rows(table.read()) == []
    for batch_id in (0, 0, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_commit_stores_version_ranges_and_skips_failed_appends(spark, workspace):
    table = workspace.table("t")
    reader = workspace.table("t")
    assert not reader.exists()
    table.create(spark.range(0).schema)
    for batch_id in range(5):
        if batch_id == 2:
            Path(workspace.path("t/v000004")).mkdir()
            Path(workspace.path("t/v000004/half-written.parquet")).write_text(
                "cut short"
            )
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(values(reader.read(), "id")) == list(range(5))
    commit = json.loads(Path(workspace.path("t/v000007.json")).read_text())
    assert commit["folders"] == ["v000002-v000003", "v000005-v000007"]


def test_compaction_merges_directories_and_keeps_each_batch_exactly_once(
    spark, workspace
):
    dirs_per_batch = []
    for batch_id in range(10):
        table = CompactingTable(spark, workspace.path("t"), fan_in=3)
        table.create(spark.range(0).schema)
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        table.append(spark.range(99), batch_id)
        dirs_per_batch.append(table.folders())
        assert sorted(values(workspace.table("t").read(), "id")) == list(
            range(batch_id + 1)
        )
    assert [len(dirs) for dirs in dirs_per_batch] == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert dirs_per_batch[2][0] == dirs_per_batch[7][0]


def test_failed_compaction_loses_no_data(spark, workspace):
    table = CompactingTable(spark, workspace.path("t"), fan_in=2)
    table.create(spark.range(0).schema)
    table.append(spark.range(2), 0)
    with pytest.raises(Exception, match="stop"):
        table.append(build_failing_df(spark).toDF("id"), 1)
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.append(spark.range(1, 3), 1)
    assert_rows_equal(spark.read.parquet(*table.folders()), [(0,), (1,), (1,), (2,)])
    assert len(table.folders()) == 1


def test_upsert_keeps_one_row_per_key_before_and_after_compaction(spark, workspace):
    table = UpsertTable(
        spark, workspace.path("t"), lambda df: latest_per_key(df, ["id"], ["v"]), 2
    )
    expected = {}
    for batch_id in range(6):
        updates_df = spark.range(batch_id, batch_id + 3).withColumn(
            "v", F.lit(batch_id)
        )
        table.create(updates_df.schema)
        table.upsert(updates_df, batch_id)
        table.upsert(updates_df.withColumn("v", F.lit(99)), batch_id)
        expected |= dict(rows(updates_df))
        assert_rows_equal(table.read(), list(expected.items()))
        assert len(table.folders()) <= 2
    table.compact()
    assert_rows_equal(spark.read.parquet(*table.folders()), list(expected.items()))
    assert table.last_batch() == 5


def test_csv_files_have_headers_and_round_trip_values(workspace, awkward):
    table = workspace.table("export", "csv")
    table.replace(awkward)
    table.replace(awkward)
    expected = [(first or None, x, last or None) for first, x, last in rows(awkward)]
    assert sorted(rows(table.read()), key=repr) == sorted(expected, key=repr)
    files = list(Path(table.folders()[0]).glob("*.csv"))
    assert len(files) > 1
    assert all(file.read_bytes().startswith(b"first,x,last\n") for file in files)
    inferred_df = read_csv(workspace.spark, table.folders()[0])
    assert rows(bad_lines(inferred_df)) == []
    actual = rows(good_rows(inferred_df).drop("file_name"))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_cache_hit_skips_source_and_matches_cache_miss(workspace, awkward, file_format):
    miss = workspace.extracts(file_format).request("t", "source", lambda: awkward)
    hit = workspace.extracts(file_format).request("t", "source", pytest.fail)
    assert (miss.from_cache, hit.from_cache) == (False, True)
    assert miss.rows.dtypes == hit.rows.dtypes == awkward.dtypes
    assert_rows_equal(hit.rows, rows(awkward))


def test_cache_fetches_after_failure_query_change_or_refresh(spark, workspace):
    cache = workspace.extracts()
    with pytest.raises(Exception, match="stop"):
        cache.request("t", "query", lambda: build_failing_df(spark))
    assert cache.request("t", "query", lambda: spark.range(1)).rows.count() == 1
    assert cache.request("t", "other query", lambda: spark.range(2)).rows.count() == 2
    assert (
        cache.request("t", "query", lambda: spark.range(3), refresh=True).rows.count()
        == 3
    )
    assert cache.request("t", "query", pytest.fail).rows.count() == 3


def test_fit_once_reuses_saved_model(workspace):
    scaler = MinMaxScaler({"x": [0.1, float("inf")], "none": [None, None]})
    assert workspace.fit_once("scaler", lambda: scaler) == scaler
    assert workspace.fit_once("scaler", pytest.fail) == scaler
    with pytest.raises(FileNotFoundError):
        workspace.load_fit("other")


def test_intermediate_results_are_written_to_shared_dir(spark):
    materialized_df = session.materialize(spark.range(3))
    assert all(
        session.get_shared_dir(spark).split(":")[-1] in f
        for f in materialized_df.inputFiles()
    )
    assert values(session.checkpoint(spark.range(3)), "id") == [0, 1, 2]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert session.get_shared_dir(configured_spark) == "hdfs:/shared"
