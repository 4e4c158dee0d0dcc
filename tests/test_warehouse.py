from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskframes.concurrency import run_concurrently
from riskframes.sources import storage
from riskframes.sources.warehouse import Table, Warehouse
from tests.comparison import collect_sorted_tuples
from tests.inputs import make_df

COLUMNS = {"id": "string", "day": "date", "x": "int"}
UNPARTITIONED_TABLE = Table("test.plain", COLUMNS, key=("id", "day"))
MONTHLY_TABLE = Table(
    "test.monthly", COLUMNS, key=("id", "day"), day="day", bucket_by="id"
)
DAILY_TABLE = Table("test.daily", COLUMNS, key=("id", "day"), partition_by=("day",))
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)

parametrize_table_layouts = pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, MONTHLY_TABLE], ids=lambda table: table.name
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "id string, day date, x int", values)


@parametrize_table_layouts
def test_reading_missing_table_returns_empty_df_with_schema(warehouse, table):
    assert not warehouse.exists(table)
    assert warehouse.read(table).dtypes == list(COLUMNS.items())
    assert warehouse.read(table).isEmpty()


@parametrize_table_layouts
@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_spark_reads_replaced_table_by_name_or_path(
    spark, tmp_path, rows, table, file_format
):
    warehouse = Warehouse(
        spark, str(tmp_path / "desk's risk"), f"risk_{tmp_path.name}", file_format
    )
    warehouse.replace(table, rows(("a", MAY, 1)))
    warehouse.replace(table, rows(("b", JUNE, None)))
    by_name_df = spark.read.table(
        f"risk_{tmp_path.name}.{table.name.replace('.', '_')}"
    )
    by_path_df = spark.read.load(warehouse.path(table), file_format)
    assert (
        collect_sorted_tuples(by_name_df, *COLUMNS)
        == collect_sorted_tuples(by_path_df, *COLUMNS)
        == [("b", JUNE, None)]
    )


@parametrize_table_layouts
def test_new_catalog_discovers_existing_tables_and_layout(spark, tmp_path, rows, table):
    Warehouse(spark, str(tmp_path), file_format="orc", buckets=7).replace(
        table, rows(("a", MAY, 1), ("b", JUNE, 1))
    )
    reopened_warehouse = Warehouse(
        spark, str(tmp_path), database=f"later_{tmp_path.name}"
    )
    reopened_warehouse.upsert(table, rows(("a", MAY, 2), ("b", JUNE, 3)))
    assert collect_sorted_tuples(reopened_warehouse.read(table)) == [
        ("a", MAY, 2),
        ("b", JUNE, 3),
    ]


def test_replace_does_not_overwrite_unmanaged_files(warehouse, rows):
    unmanaged_file = Path(warehouse.path(UNPARTITIONED_TABLE), "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        warehouse.replace(UNPARTITIONED_TABLE, rows(("a", MAY, 1)))
    assert unmanaged_file.read_text() == "keep"


@parametrize_table_layouts
def test_upsert_inserts_updates_and_preserves_unmatched_rows(warehouse, rows, table):
    warehouse.upsert(table, rows(("a", MAY, 1), ("a", JUNE, 1)))
    warehouse.append(table, rows(("b", JUNE, 1)))
    for changes_df in [rows(("a", JUNE, 2), ("c", JUNE, 2))] * 2 + [rows()]:
        warehouse.upsert(table, changes_df)
    assert collect_sorted_tuples(warehouse.read(table)) == [
        ("a", MAY, 1),
        ("a", JUNE, 2),
        ("b", JUNE, 1),
        ("c", JUNE, 2),
    ]


def test_upsert_rewrites_only_partitions_with_updated_rows(warehouse, rows, files_of):
    warehouse.replace(
        MONTHLY_TABLE,
        rows(*((row_id, month, 1) for row_id in "abcdefgh" for month in (MAY, JUNE))),
    )
    files_before = files_of(MONTHLY_TABLE)
    warehouse.upsert(MONTHLY_TABLE, rows(("a", JUNE, 2), ("new", MAY, 2)))
    assert len(files_before) == 4
    assert [file.parts[0] for file in files_before - files_of(MONTHLY_TABLE)] == [
        "period=2025-06-01"
    ]
    assert collect_sorted_tuples(
        warehouse.read(MONTHLY_TABLE).groupBy("x").count()
    ) == [(1, 15), (2, 2)]


def test_read_with_near_prunes_partitions(warehouse, rows):
    warehouse.replace(
        MONTHLY_TABLE, rows(("a", date(2025, 4, 30), 1), ("a", MAY, 2), ("a", JUNE, 3))
    )
    pruned_df = warehouse.read(MONTHLY_TABLE, near=rows(("a", date(2025, 5, 20), 0)))
    assert collect_sorted_tuples(pruned_df) == [("a", MAY, 2)]
    assert len(pruned_df.inputFiles()) == 1


def test_replace_partition_overwrites_or_clears_partition(warehouse, rows):
    warehouse.replace(DAILY_TABLE, rows(("a", MAY, 1), ("a", JUNE, 1)))
    assert collect_sorted_tuples(
        warehouse.replace_partition(DAILY_TABLE, rows(("b", JUNE, 2)), day=JUNE)
    ) == [("b", JUNE, 2)]
    warehouse.replace_partition(DAILY_TABLE, rows(), day=JUNE)
    assert collect_sorted_tuples(warehouse.read(DAILY_TABLE)) == [("a", MAY, 1)]


@parametrize_table_layouts
def test_delete_can_empty_partition_or_table(warehouse, rows, table):
    warehouse.replace(table, rows(("a", MAY, 1), ("a", JUNE, 1)))
    warehouse.delete(table, rows(("a", JUNE, 0)))
    assert collect_sorted_tuples(warehouse.read(table)) == [("a", MAY, 1)]
    warehouse.delete(table, rows(("a", MAY, 0)))
    assert warehouse.read(table).isEmpty()


@parametrize_table_layouts
@pytest.mark.parametrize(
    "change", [("a", MAY, 2), ("c", MAY, 2)], ids=["update", "insert"]
)
def test_interrupted_upsert_is_recovered_on_restart(
    warehouse, rows, table, change, stop_before_completing, files_of
):
    initial_rows = {"a": ("a", MAY, 1), "b": ("b", MAY, 1)}
    warehouse.replace(table, rows(*initial_rows.values()))
    files_before = files_of(table)
    stop_before_completing(table)
    with pytest.raises(InterruptedError):
        warehouse.upsert(table, rows(change))
    # Simulate a crash before the new files reached the table directory.
    for file in files_of(table) - files_before:
        Path(warehouse.path(table), file).unlink()
    restarted_warehouse = Warehouse(
        warehouse.spark, warehouse.root, database=f"{warehouse.database}_restarted"
    )
    assert collect_sorted_tuples(restarted_warehouse.read(table)) == list(
        (initial_rows | {change[0]: change}).values()
    )


def test_table_is_treated_as_missing_after_interrupted_replace(
    warehouse, rows, stop_before_completing
):
    stop_before_completing(UNPARTITIONED_TABLE)
    with pytest.raises(InterruptedError):
        warehouse.replace(UNPARTITIONED_TABLE, rows(("a", MAY, 1)))
    assert not warehouse.exists(UNPARTITIONED_TABLE)


def test_read_or_build_reuses_existing_table(warehouse, rows):
    warehouse.read_or_build(UNPARTITIONED_TABLE, lambda: rows(("a", MAY, 1)))
    assert collect_sorted_tuples(
        warehouse.read_or_build(UNPARTITIONED_TABLE, lambda: rows(("b", MAY, 2)))
    ) == [("a", MAY, 1)]


def test_materialize_writes_to_shared_folder(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        storage.get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
