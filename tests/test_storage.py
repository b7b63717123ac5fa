"""Tests for idempotency, failure recovery and resets of tables, versioned folders and scratch storage."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from changefeed.functions.times import HOUR, utc_day
from changefeed.jobs.maintenance import CurrentCounts, load_histories
from changefeed.model import BY_WIKI
from changefeed.plans.dashboard.lists import recent_rows
from changefeed.plans.history.current import current_rows
from changefeed.sources import scratch, storage
from changefeed.sources.batch_table import BatchTable
from changefeed.sources.keyed_table import KeyedTable
from changefeed.sources.versions import VersionedFolder, publish_tables
from changefeed.sources.warehouse import Warehouse
from tests.building import at, with_task_failure, read_folder_files, make_df, histories
from tests.comparing import collect_sorted_rows

ROW = (at("10:00"), at("10:05"), "a", 5, at("10:01"))


def test_failed_publish_keeps_previous_version_and_leaves_no_orphan_files(
    spark, tmp_path
):
    df = make_df(spark, BY_WIKI.schema, [ROW])
    publish_tables(spark, str(tmp_path), {"one": df})
    files_before = read_folder_files(tmp_path)
    with pytest.raises(PySparkException):
        publish_tables(spark, str(tmp_path), {"one": df, "two": with_task_failure(df)})
    assert read_folder_files(tmp_path) == files_before
    assert VersionedFolder(spark, str(tmp_path)).current() == f"{tmp_path}/1"


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), BY_WIKI.schema)
    df = make_df(spark, BY_WIKI.schema, [ROW])
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(PySparkException):
        table.append(with_task_failure(df), "first")
    assert [
        table.append(df, batch_id) for batch_id in ("first", "first", "second")
    ] == [True, False, True]
    assert collect_sorted_rows(table.read()) == [ROW, ROW]


def make_rows_written_at(*timestamps):
    return [(*ROW[:4], written_at) for written_at in timestamps]


def fail_once_on(monkeypatch, target, name, substring=""):
    """Patch a function to raise ``OSError`` on the first call whose last argument contains ``substring``."""
    original = getattr(target, name)

    def fail_on_match(*args):
        if substring not in str(args[-1]):
            return original(*args)
        monkeypatch.setattr(target, name, original)
        raise OSError("failed on purpose")

    monkeypatch.setattr(target, name, fail_on_match)


def test_retry_completes_batch_interrupted_between_date_partitions(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(BY_WIKI)
    rows = make_rows_written_at(at("23:59:59.999999", day=8), at("00:00"))
    fail_once_on(monkeypatch, storage, "move", "write_day=2025-03-09")
    with pytest.raises(OSError, match="on purpose"):
        table.append(make_df(spark, BY_WIKI.schema, rows), "import")
    assert not table.append(make_df(spark, BY_WIKI.schema, rows), "import")
    assert collect_sorted_rows(table.read()) == rows
    assert collect_sorted_rows(table.read(since=date(2025, 3, 9))) == rows[1:]


def test_read_newest_prunes_partitions_despite_imports_and_backfills(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), BY_WIKI.schema)
    batches = {
        "import": make_rows_written_at(
            at("08:00", day=1), at("08:00", day=2), at("01:00"), at("10:02")
        ),
        "stream-0": make_rows_written_at(at("10:01")) * 3,
        "stream-1": make_rows_written_at(at("10:03")) * 2,
        "backfill-a": make_rows_written_at(at("10:03")),
        "stream-2": make_rows_written_at(at("09:00")),
    }
    for batch_id, rows in batches.items():
        table.append(
            make_df(
                spark, BY_WIKI.schema, [(*row[:2], batch_id, *row[3:]) for row in rows]
            ).coalesce(1),
            batch_id,
        )
    for limit, expected_file_count in {1: 2, 3: 2, 4: 4, 9: 5, 10: 6, 99: 7}.items():
        latest_df = table.read_newest(limit)
        assert len(latest_df.inputFiles()) == expected_file_count
        assert collect_sorted_rows(
            recent_rows(latest_df, BY_WIKI, limit)
        ) == collect_sorted_rows(recent_rows(table.read(), BY_WIKI, limit))


@pytest.mark.parametrize(
    "failure",
    [
        (storage, "move", "batch=merged"),
        (BatchTable, "register"),
        (storage, "move", "_replaced"),
    ],
)
def test_compaction_failure_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch, failure
):
    rows = make_rows_written_at(
        at("08:00", day=8),
        at("08:00", day=8),
        at("09:00", day=8),
        at("08:00"),
        at("09:00"),
    )
    table = warehouse.table(BY_WIKI)
    table.append(
        make_df(spark, BY_WIKI.schema, rows).coalesce(1), "import", period=HOUR
    )
    latest_files = {
        file for file in table.read(date.min).inputFiles() if "2025-03-09" in file
    }
    fail_once_on(monkeypatch, *failure)
    with pytest.raises(OSError, match="on purpose"):
        table.merge_finished_days()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_newest(99))
        == rows
    )

    table.merge_finished_days()
    files = set(table.read(date.min).inputFiles())
    assert len(files) == 3
    assert latest_files < files
    assert table.merge_finished_days() == []
    assert not table.append(make_df(spark, BY_WIKI.schema, rows), "import")
    assert set(table.read(date.min).inputFiles()) == files
    for df in (
        spark.table(warehouse.table_name(BY_WIKI)),
        spark.read.parquet(table.path),
    ):
        assert collect_sorted_rows(df, *BY_WIKI.columns) == rows


def test_compacted_partition_accepts_appends_and_recompacts_to_target_file_size(
    spark, warehouse
):
    table = warehouse.table(BY_WIKI)
    rows = make_rows_written_at(
        *(at(f"0{hour}:00", day=8) for hour in range(4)), at("08:00")
    )
    for batch_id, batch_rows in (("first", rows[1:]), ("second", rows[:1])):
        table.append(make_df(spark, BY_WIKI.schema, batch_rows), batch_id)
        assert table.merge_finished_days(file_bytes=1000) == [date(2025, 3, 8)]
    assert collect_sorted_rows(table.read()) == rows
    assert len(table.parts()) == 2
    assert len(table.read(date.min).inputFiles()) > 2


def test_custom_table_location_persists_across_reopen_and_reset(spark, tmp_path):
    make_warehouse = partial(
        Warehouse, spark, "own_locations", str(tmp_path / "warehouse")
    )
    load_histories(
        make_warehouse({BY_WIKI: str(tmp_path / "wikis")}).create(),
        histories(spark, by_wiki=[ROW]),
    )
    assert any((tmp_path / "wikis" / "1").rglob("*.parquet"))
    assert collect_sorted_rows(
        make_warehouse().newest_parts({BY_WIKI: 1})[BY_WIKI]
    ) == [ROW]
    with pytest.raises(ValueError, match="elsewhere"):
        make_warehouse({BY_WIKI: str(tmp_path / "other")}).create()
    make_warehouse().reset()
    assert make_warehouse().table(BY_WIKI).path.endswith("/wikis/2")
    assert collect_sorted_rows(make_warehouse().histories()[BY_WIKI]) == []


def test_upsert_rewrites_only_affected_partitions_and_tolerates_stale_rows_and_failures(
    spark, tmp_path
):
    other_day_row = (at("10:00", day=1), None, "a", 7, at("10:01", day=1))
    newer_lower_count_row = (at("10:00"), at("10:05"), "a", 2, at("10:02"))
    counts = CurrentCounts(spark, BY_WIKI, str(tmp_path))
    for rows in ([other_day_row, ROW], [newer_lower_count_row], [ROW], []):
        counts.merge(make_df(spark, BY_WIKI.schema, rows))
    with pytest.raises(PySparkException):
        counts.merge(with_task_failure(make_df(spark, BY_WIKI.schema, [ROW])))
    assert collect_sorted_rows(counts.read(), *BY_WIKI.columns) == [
        other_day_row,
        newer_lower_count_row,
    ]
    assert [partition_dir.name for partition_dir in (tmp_path / "2").glob("day=*")] == [
        "day=2025-03-09"
    ]


def test_keyed_table_deletes_only_superseded_versions_written_by_same_instance(
    spark, tmp_path
):
    def open_table():
        deduplicate = partial(current_rows, series=BY_WIKI)
        return KeyedTable(
            spark,
            str(tmp_path),
            BY_WIKI.schema,
            utc_day("window_start"),
            deduplicate,
            grace_merges=1,
        )

    other_day_row = (at("10:00", day=1), *ROW[1:])
    open_table().merge(make_df(spark, BY_WIKI.schema, [ROW]))
    table = open_table()
    for row in (other_day_row, ROW, ROW, ROW):
        table.merge(make_df(spark, BY_WIKI.schema, [row]))
    assert sorted(version.name for version in tmp_path.iterdir()) == [
        "1",
        "2",
        "4",
        "5",
    ]
    assert collect_sorted_rows(table.read()) == [other_day_row, ROW]


def test_create_and_load_are_idempotent(spark, warehouse):
    for _ in range(2):
        load_histories(warehouse.create(), histories(spark, by_wiki=[ROW, ROW]))
    assert warehouse.table_names() == ["by_wiki", "project_family", "throughput"]
    assert collect_sorted_rows(
        spark.table(f"{warehouse.database}.by_wiki"), *BY_WIKI.columns
    ) == [ROW, ROW]


def test_open_recovers_tables_missing_from_catalog(spark, warehouse, tmp_path):
    load_histories(warehouse, histories(spark, by_wiki=[ROW]))
    warehouse.unregister()
    assert not spark.catalog.databaseExists(warehouse.database)
    assert collect_sorted_rows(warehouse.open().histories()[BY_WIKI]) == [ROW]
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, "mistyped", str(tmp_path / "elsewhere")).open()


def test_reset_deletes_only_files_from_current_run(spark, warehouse, tmp_path):
    load_histories(warehouse, histories(spark, by_wiki=[ROW]))
    (tmp_path / "warehouse" / "notes.txt").write_text("not ours")
    assert warehouse.reset() is None
    assert collect_sorted_rows(warehouse.histories()[BY_WIKI]) == []
    assert list(read_folder_files(tmp_path)) == ["warehouse/notes.txt"]


def test_reset_preserves_previous_run_files_and_unrelated_tables(
    spark, warehouse, tmp_path
):
    load_histories(warehouse, histories(spark, by_wiki=[ROW]))
    spark.range(3).write.saveAsTable(f"{warehouse.database}.someone_elses")
    files_before = read_folder_files(tmp_path)
    next_run_warehouse = Warehouse(
        spark, warehouse.database, str(tmp_path / "warehouse")
    )
    assert next_run_warehouse.reset().endswith("/warehouse/1")
    assert collect_sorted_rows(next_run_warehouse.histories()[BY_WIKI]) == []
    assert spark.table(f"{warehouse.database}.someone_elses").count() == 3
    assert read_folder_files(tmp_path) == files_before


def test_create_and_reset_reject_tables_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    conflicting_warehouse = Warehouse(
        spark, warehouse.database, str(tmp_path / "other")
    )
    for action in (conflicting_warehouse.create, conflicting_warehouse.reset):
        with pytest.raises(ValueError, match="doesn't belong"):
            action()
    assert len(warehouse.table_names()) == 3


def test_scratch_tables_are_stored_in_shared_folder_until_released(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    scratch.release_scratch(spark)
    (shared_dir / "notes.txt").write_text("not ours")
    files_before = read_folder_files(shared_dir)
    scratch_files = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch_files
    assert all(file.startswith(shared_dir.as_uri()) for file in scratch_files)
    scratch.release_scratch(spark)
    assert read_folder_files(shared_dir) == files_before
    assert not any(shared_dir.rglob("*.parquet"))


def test_shared_folder_setting_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
