"""Tests that streams process input exactly once across restarts and handle late-arriving data."""

import re
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tableprep.jobs import JOBS
from tableprep.operators import joins
from tableprep.plans.housing import HOME_MEASURES, select_single_family_homes
from tableprep.session import create_small_df
from tableprep.sources.csv_archives import get_archive_records, restore_new_lines
from tableprep.sources.csv_files import filter_data_lines
from tableprep.sources.tables import CompactingTable, read_table
from tableprep.streaming import monitoring, runner, transactions
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    rows,
    settings,
    started_early,
)
from tests.test_results_match_sql import SQL_QUERIES


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_recovers_from_failure_between_batch_write_and_commit(
    spark, odd_dir, workspace, monkeypatch, name
):
    original_start = runner.StreamJob.start
    batch_ids = []

    def start_and_fail_after_second_batch(job, **trigger):
        def write_batch(batch_df, batch_id):
            job.store(batch_df, batch_id)
            batch_ids.append(batch_id)
            if len(batch_ids) == 2:
                raise RuntimeError("stop")

        return original_start(replace(job, store=write_batch), **trigger)

    monkeypatch.setattr(runner.StreamJob, "start", start_and_fail_after_second_batch)
    with pytest.raises(StreamingQueryException, match="stop"):
        JOBS[name](spark, odd_dir, workspace.root)
    resumed_df = JOBS[name](spark, odd_dir, workspace.root)
    assert batch_ids == [0, 1, 1, 2, *range(3, len(batch_ids) - 1)]
    assert_matches_sql(resumed_df, odd_dir, SQL_QUERIES[name])
    assert len(list(Path(workspace.root).glob("fits/*/*.json"))) <= 1


def test_late_score_updates_daily_metrics_and_late_duplicate_is_dropped(
    spark, workspace, tmp_path
):
    schema = "score_id bigint, model_name string, y double, yhat double, scored_at timestamp_ntz"
    january = datetime(2017, 1, 1, 23)
    december = datetime(2017, 12, 1)
    landing_dir = tmp_path / "in"

    def ingest_scores(*scores):
        create_small_df(spark, scores, schema).write.mode("append").parquet(
            str(landing_dir)
        )
        stream = spark.readStream.schema(schema).parquet(str(landing_dir))
        daily_df = monitoring.monitor_errors(stream, workspace).catch_up()
        return daily_df.select("score_date", "n", "sse", "better")

    first_score = (1, "m", 10.0, 11.0, january)
    ingest_scores(first_score, (2, "m", 1.0, 1.0, december))
    daily_df = ingest_scores(first_score, (3, "m", 20.0, 22.0, january))
    assert_rows_equal(
        daily_df, [(date(2017, 1, 1), 2, 5.0, True), (date(2017, 12, 1), 1, 0.0, False)]
    )
    assert "RocksDB" in Path(workspace.path("progress/offsets/0")).read_text()
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_SETTINGS)


def test_long_running_stream_compacts_output(spark, workspace, tmp_path):
    landing_dir = str(tmp_path / "in")
    spark.range(0, 36, 1, 18).write.parquet(landing_dir)
    stream = (
        runner.make_batched_reader(spark, files=18, batches=18)
        .schema("id bigint")
        .parquet(landing_dir)
    )
    write_batch = runner.make_append_writer(workspace, stream, {"t": lambda df: df})
    table = workspace.table("t")
    result_df = runner.StreamJob(workspace, stream, write_batch, table.read).catch_up()
    assert_rows_equal(result_df, [(i,) for i in range(36)])
    assert (table.last_batch(), len(table.folders())) == (17, 3)


def test_batch_join_avoids_shuffling_homes_too_large_to_broadcast(spark):
    homes_df = spark.range(100_000).selectExpr("id AS parcelid", "id % 7 AS rooms")
    batch_df = spark.range(4).selectExpr(
        "id AS transaction_id", "(id div 2) * 10 AS parcelid"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sales_df = transactions.join_homes(batch_df, homes_df, homes_bytes=1 << 40)
        plan = get_physical_plan(sales_df)
        assert_rows_equal(sales_df, [(0, 0, 0), (0, 1, 0), (10, 2, 3), (10, 3, 3)])
    assert plan.count(" Exchange ") == 1 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("broadcast_bytes", [1_000, 1_000_000], ids=["large", "small"])
def test_batches_are_deduplicated_once_without_shuffling_homes(
    spark, workspace, tmp_path, monkeypatch, broadcast_bytes
):
    # Parcels 0 to 9 are duplicated, and one property has a null parcelid.
    properties_df = spark.range(30_011).selectExpr(
        "if(id = 30010, NULL, id % 30000) AS parcelid",
        *[f"double(nullif(id % 5, 0)) AS {name}" for name in [*HOME_MEASURES, "fips"]],
        "if(id % 4 = 0, 246L, 261L) AS propertylandusetypeid",
    )
    parcel_expr = (
        "CASE WHEN id % 5 = 0 THEN 7 WHEN id % 11 > 0 THEN id * 7 END AS parcelid"
    )
    sales_df = spark.range(6000).selectExpr(
        "id", parcel_expr, "string(nullif(id % 9, 0)) transactiondate"
    )
    landing_dir = str(tmp_path / "in")
    for predicate in ("id < 4000", "id >= 2000", "false"):
        sales_df.filter(predicate).coalesce(1).write.mode("append").parquet(landing_dir)
    stream = (
        runner.make_batched_reader(spark, files=3)
        .schema(sales_df.schema)
        .parquet(landing_dir)
    )
    original_append = CompactingTable.append
    plans = []

    def append_and_record_plan(table, df, batch_id):
        plans.append(get_physical_plan(df))
        original_append(table, df, batch_id)

    monkeypatch.setattr(CompactingTable, "append", append_and_record_plan)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        job = transactions.append_single_family_extract(
            stream, properties_df, workspace
        )
        query = job.start(availableNow=True)
        query.awaitTermination()

    num_state_updates = sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )
    assert num_state_updates == sales_df.filter("parcelid IS NOT NULL").count()
    extract_df = job.result()
    expected_df = sales_df.join(select_single_family_homes(properties_df), "parcelid")
    assert_rows_equal(
        extract_df, rows(expected_df.select("id", *extract_df.columns[1:]))
    )
    assert len(plans) == 3
    assert all(plan.count("Exchange hashpartitioning(parcelid") <= 1 for plan in plans)
    catalog_tables = set(re.findall(r"spark_catalog\.default\.\w+", "".join(plans)))
    assert len(catalog_tables) == (broadcast_bytes == 1_000)
    assert not any(spark.catalog.tableExists(name) for name in catalog_tables)


# Job name -> (input table that receives new files, how many of its four files exist on the first run).
INCREMENTAL_INPUTS = {
    "stream_latest_transaction": ("predictions_2017", 1),
    "stream_single_family_extract": ("predictions_2017", 3),
    "stream_outlier_quarantine": ("predictions_2017", 2),
    "stream_column_profile": ("properties_2017", 1),
    "stream_model_errors": ("model_scores", 2),
    "stream_csv_ingest": ("mall_customer_csv", 3),
    "stream_apply_fitted": ("mall_customer_csv", 1),
    "csv_load": ("mall_customer_csv", 2),
    "latest_transaction_merge": ("predictions_2017", 2),
}


@pytest.fixture(scope="module")
def reruns(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("growing")

    def check_incremental_rerun(name: str) -> None:
        (table_name, num_initial_files), input_dir, out_dir = (
            INCREMENTAL_INPUTS[name],
            base_dir / name,
            str(base_dir / f"{name} out"),
        )
        shutil.copytree(
            odd_dir, input_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
        )
        (input_dir / f"{table_name}.parquet").mkdir()
        full_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        for file_index in range(4):
            if file_index == num_initial_files:
                JOBS[name](spark, str(input_dir), out_dir)
            pq.write_table(
                full_table[file_index::4],
                input_dir / f"{table_name}.parquet/{file_index}.parquet",
            )
        # `verdict` depends on the outlier bounds from the first run, which the reference SQL cannot reproduce.
        result_df = JOBS[name](spark, str(input_dir), out_dir).drop("verdict")
        expected_sql = (
            f"SELECT {', '.join(result_df.columns)} FROM ({SQL_QUERIES[name]})"
        )
        assert_matches_sql(result_df, odd_dir, expected_sql)

    with started_early(request, check_incremental_rerun) as futures:
        yield futures


@pytest.mark.parametrize("name", INCREMENTAL_INPUTS)
def test_rerun_processes_new_input_exactly_once(reruns, name):
    reruns[name].result()


def test_replay_rejects_overwritten_input_file(odd_dir, workspace, tmp_path):
    full_table = pq.read_table(f"{odd_dir}/model_scores.parquet")
    pq.write_table(full_table[:5], tmp_path / "scores.parquet")
    runner.replay_table(workspace, str(tmp_path), "scores")
    pq.write_table(full_table, tmp_path / "scores.parquet")
    with pytest.raises(ValueError, match="new files"):
        runner.replay_table(workspace, str(tmp_path), "scores")


def test_lines_received_before_failure_are_restored_exactly_once(
    spark, odd_dir, workspace, monkeypatch
):
    archive_df = read_table(spark, odd_dir, "mall_customer_csv")
    files_table = workspace.table("files", "text")
    received_table = workspace.table("received")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files_table, "append", None)
        restore_new_lines(archive_df.filter("line_no < 9"), files_table, received_table)
    lines_df = restore_new_lines(archive_df, files_table, received_table).lines(
        spark.read
    )
    assert_rows_equal(
        filter_data_lines(lines_df),
        rows(get_archive_records(archive_df).drop("line_no")),
    )
