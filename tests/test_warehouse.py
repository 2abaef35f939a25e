"""Tests for atomic writes, table layouts and scratch storage."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from playmart import Batch, Warehouse
from playmart.schemas import Table
from playmart.storage import filesystem
from playmart.storage.filesystem import Folder
from playmart.storage.scratch import get_scratch_root, spilled
from tests.support import collect_multiset, files_by_partition, measured

NUMBERS_TABLE = Table.of("numbers", {"id": "bigint", "label": "string"})
PARTITIONED_NUMBERS_TABLE = replace(NUMBERS_TABLE, part_by="id div 10", sort_by=("id",))


def numbers(spark, *range_args):
    return spark.range(*range_args).withColumn("label", lit("x"))


def ids(warehouse, table=NUMBERS_TABLE, **read_options):
    return sorted(row.id for row in warehouse.read(table, **read_options).collect())


def read_ids_by_load(warehouse, table=NUMBERS_TABLE):
    return sorted(
        collect_multiset(warehouse.read(table, hidden=True), "_load", "id").elements()
    )


def list_data_files(warehouse):
    return sorted(Path(urlparse(warehouse.root).path).rglob("*.parquet"))


def read_input_files(df):
    return [
        pq.read_table(urlparse(uri).path).to_pylist() for uri in sorted(df.inputFiles())
    ]


def test_create_makes_empty_typed_table_and_is_idempotent(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.read(NUMBERS_TABLE)
    warehouse.create(NUMBERS_TABLE)
    assert (warehouse.read(NUMBERS_TABLE).dtypes, ids(warehouse)) == (
        [("id", "bigint"), ("label", "string")],
        [],
    )
    warehouse.append(NUMBERS_TABLE, numbers(spark, 2))
    warehouse.create(NUMBERS_TABLE)
    assert ids(warehouse) == [0, 1]


def test_columns_are_matched_by_name_or_position_and_cast(spark, warehouse):
    warehouse.append(
        NUMBERS_TABLE, spark.sql("SELECT 5 AS label, true AS other, '7' AS id")
    )
    warehouse.append_by_position(
        NUMBERS_TABLE, spark.sql("SELECT 5 AS label, '7' AS id")
    )
    assert collect_multiset(warehouse.read(NUMBERS_TABLE)) == Counter(
        [(7, "5"), (5, "7")]
    )


def test_batch_append_is_idempotent(spark, warehouse):
    written = [
        warehouse.append(NUMBERS_TABLE, numbers(spark, n, n + 1), Batch("feed", n))
        for n in (0, 1, 1, 0, 2)
    ]
    assert written == [True, True, False, False, True]
    assert warehouse.append(NUMBERS_TABLE, numbers(spark, 9, 10), Batch("other feed"))
    assert read_ids_by_load(warehouse) == [(1, 0), (2, 1), (3, 2), (4, 9)]
    assert warehouse.state(NUMBERS_TABLE).loads == {"feed": 3, "other feed": 4}


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged_and_is_cleaned_up_by_next_write(
    spark, warehouse, write
):
    warehouse.append(NUMBERS_TABLE, numbers(spark, 3))
    failing_df = spark.range(0, 100, numPartitions=4).withColumn(
        "label", when(col("id") == 99, raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(warehouse, write)(NUMBERS_TABLE, failing_df, Batch("feed"))
    assert (ids(warehouse), len(warehouse.unused_folders())) == ([0, 1, 2], 1)
    assert warehouse.append(NUMBERS_TABLE, numbers(spark, 3, 4), Batch("feed"))
    assert warehouse.unused_folders() == []


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.store(NUMBERS_TABLE, numbers(spark, 3))
    warehouse.replace(NUMBERS_TABLE, snapshot_df.withColumn("id", col("id") + 10))
    assert (ids(warehouse), snapshot_df.count()) == ([10, 11, 12], 3)


def test_superseded_and_dropped_data_files_are_deleted(spark, warehouse):
    for _ in range(4):
        warehouse.replace(NUMBERS_TABLE, numbers(spark, 3).coalesce(1))
    assert len(list_data_files(warehouse)) == 2
    warehouse.drop(NUMBERS_TABLE)
    warehouse.drop(NUMBERS_TABLE)
    assert (list_data_files(warehouse), warehouse.table_names()) == ([], [])


def test_drop_preserves_other_tables_and_untracked_files(spark, warehouse, tmp_path):
    other_table = replace(NUMBERS_TABLE, name="numbers_old")
    warehouse.append(NUMBERS_TABLE, numbers(spark, 1))
    warehouse.append(other_table, numbers(spark, 2))
    (tmp_path / "warehouse" / "numbers" / "visitor.txt").write_text("keep")
    warehouse.drop(NUMBERS_TABLE)
    assert ids(warehouse, other_table) == [0, 1]
    assert (tmp_path / "warehouse" / "numbers" / "visitor.txt").exists()
    assert warehouse.unused_folders() == []


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.append(PARTITIONED_NUMBERS_TABLE, numbers(spark, 0, 30, 5))
    files_before = warehouse.read(PARTITIONED_NUMBERS_TABLE, parts=[0]).inputFiles()
    warehouse.replace_parts(
        PARTITIONED_NUMBERS_TABLE, numbers(spark, 11, 12), parts=[1, 2]
    )
    assert (ids(warehouse), warehouse.parts(PARTITIONED_NUMBERS_TABLE)) == (
        [0, 5, 11],
        ["0", "1"],
    )
    assert (
        warehouse.read(PARTITIONED_NUMBERS_TABLE, parts=[0]).inputFiles()
        == files_before
    )


def test_new_run_resumes_tables_and_lists_earlier_orphans_without_deleting_them(
    spark, warehouse, monkeypatch
):
    warehouse.append(NUMBERS_TABLE, numbers(spark, 2), Batch("feed"))
    previous_run_files = list_data_files(warehouse)
    monkeypatch.setattr(filesystem, "_own_folders", set())

    reopened = Warehouse(spark.newSession(), warehouse.root)
    assert not reopened.append(NUMBERS_TABLE, numbers(spark, 2), Batch("feed"))
    assert reopened.append(NUMBERS_TABLE, numbers(spark, 2, 3))
    assert (ids(reopened), reopened.unused_folders()) == ([0, 1, 2], [])

    reopened.drop(NUMBERS_TABLE)
    reopened.create(NUMBERS_TABLE)
    assert (ids(reopened), list_data_files(reopened)) == ([], previous_run_files)
    assert reopened.unused_folders() == [f"file:{previous_run_files[0].parent}"]


def test_removing_folder_not_created_by_this_process_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this process"):
        filesystem.remove_owned_folder(spark, str(tmp_path))


def test_append_rejects_column_type_mismatch(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, numbers(spark, 1))
    with pytest.raises(ValueError, match="is stored as"):
        warehouse.append(NUMBERS_TABLE.with_types({"id": "int"}), numbers(spark, 1))


def test_compaction_preserves_rows_and_committed_batches(spark, warehouse):
    for n in range(3):
        warehouse.append(NUMBERS_TABLE, numbers(spark, n, n + 1), Batch("feed", n))
    warehouse.compact(NUMBERS_TABLE)
    assert (ids(warehouse), len(warehouse.read(NUMBERS_TABLE).inputFiles())) == (
        [0, 1, 2],
        1,
    )
    assert warehouse.holds(NUMBERS_TABLE, Batch("feed", 2))


def test_sorted_tables_are_in_order_within_and_across_files(
    spark, warehouse, many_tasks
):
    unsorted_df = spark.range(5000).select(
        xxhash64("id").alias("id"), lit("x").alias("label")
    )
    rows_by_file = read_input_files(
        warehouse.store(replace(NUMBERS_TABLE, sort_by=("id",)), unsorted_df)
    )
    stored_ids = [row["id"] for file_rows in rows_by_file for row in file_rows]
    assert len(rows_by_file) == 8
    assert stored_ids == sorted(stored_ids)


def test_skewed_bucket_is_split_into_sorted_files(spark, warehouse, many_tasks):
    skewed_df = spark.range(6000).withColumn(
        "label", when(col("id") % 2 == 0, (col("id") % 100).cast("string"))
    )
    rows_by_file = read_input_files(
        warehouse.store(
            replace(
                NUMBERS_TABLE, part_by="pmod(hash(label), 4)", sort_by=("label", "id")
            ),
            skewed_df,
        )
    )
    assert sum(map(len, rows_by_file)) == 6000
    assert max(map(len, rows_by_file)) < 1500
    for file_rows in rows_by_file:
        sort_keys = [(row["label"] or "", row["id"]) for row in file_rows]
        assert sort_keys == sorted(sort_keys)


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("t/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create("t/1.json", "second")
    assert folder.read("t/1.json") == "first"


def test_spill_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with spilled(spark.range(3)) as spilled_df:
        path = Path(urlparse(spilled_df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.parent.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_rewrite_changes_only_selected_partitions_and_preserves_load_metadata(
    spark, warehouse
):
    warehouse.append(PARTITIONED_NUMBERS_TABLE, numbers(spark, 30), said="so")
    state_before = warehouse.state(PARTITIONED_NUMBERS_TABLE)
    files_before = files_by_partition(warehouse, PARTITIONED_NUMBERS_TABLE)
    warehouse.rewrite(
        PARTITIONED_NUMBERS_TABLE, lambda df: df.where("id = 15"), parts=[1]
    )
    state_after = warehouse.state(PARTITIONED_NUMBERS_TABLE)
    assert ids(warehouse) == [*range(10), 15, *range(20, 30)]
    assert [
        partition
        for partition, files in files_by_partition(
            warehouse, PARTITIONED_NUMBERS_TABLE
        ).items()
        if files != files_before[partition]
    ] == ["1"]
    assert (state_after.first_load, state_after.last_load, state_after.notes) == (
        state_before.first_load,
        state_before.last_load,
        {"said": "so"},
    )


@pytest.mark.parametrize("table", [NUMBERS_TABLE, PARTITIONED_NUMBERS_TABLE])
def test_compaction_preserves_row_load_ids(spark, warehouse, table):
    for n in range(4):
        warehouse.append(
            table, numbers(spark, n, n + 1), Batch(f"feed {n % 2}", n), said=n
        )
    warehouse.compact(NUMBERS_TABLE.name)
    state_after = warehouse.state(NUMBERS_TABLE)
    assert read_ids_by_load(warehouse) == [(1, 0), (2, 1), (3, 2), (4, 3)]
    assert (
        state_after.last_load,
        state_after.notes,
        warehouse.file_count(NUMBERS_TABLE),
    ) == (4, {"said": 3}, (1, 0))
    assert [
        sorted(collect_multiset(df, "id"))
        for df in warehouse.split_at(NUMBERS_TABLE, 1, 3)
    ] == [[(0,)], [(1,), (2,)]]


def test_incremental_read_does_not_scan_earlier_loads(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, numbers(spark, 50_000))
    warehouse.compact(NUMBERS_TABLE)
    warehouse.append(NUMBERS_TABLE, numbers(spark, 3))
    with measured(spark) as metrics:
        assert len(warehouse.split_at(NUMBERS_TABLE, 1)[1].collect()) == 3
    assert metrics["read"] == 3


def test_latest_commit_is_found_without_listing_commit_log(
    spark, warehouse, monkeypatch
):
    for _ in range(40):
        warehouse.create(NUMBERS_TABLE)
        warehouse.drop(NUMBERS_TABLE)
    checked_paths, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: checked_paths.append(name) or original_has(folder, name),
    )
    monkeypatch.setattr(Folder, "names", None)
    assert (
        Warehouse(spark, warehouse.root).state(NUMBERS_TABLE).version == 80
        and len(checked_paths) < 25
    )


def test_filtered_append_writes_once_and_commits_only_accepted_rows(spark, warehouse):
    df = spark.range(6).selectExpr(
        "int(id) AS id", "'x' AS label", "if(id = 5, NULL, id < 4) AS ok"
    )
    warehouse.append(NUMBERS_TABLE, numbers(spark, 8, 9))
    with warehouse.sifting(NUMBERS_TABLE, df, col("ok"), Batch("feed")) as staged_df:
        assert (staged_df.columns, staged_df.count(), ids(warehouse)) == (
            ["id", "label", "ok"],
            6,
            [8],
        )
        staged_files = staged_df.inputFiles()
    assert (
        set()
        < set(warehouse.read(NUMBERS_TABLE, parts=["accepted"]).inputFiles())
        < set(staged_files)
    )

    with warehouse.sifting(NUMBERS_TABLE, df, col("ok"), Batch("feed")):
        pass
    assert (ids(warehouse), warehouse.file_count(NUMBERS_TABLE)[1]) == (
        [0, 1, 2, 3, 8],
        0,
    )
    warehouse.publish("sifted")
    assert collect_multiset(
        spark.table("sifted.numbers"), "id", "label"
    ) == collect_multiset(warehouse.read(NUMBERS_TABLE))
    warehouse.compact(NUMBERS_TABLE)
    assert read_ids_by_load(warehouse) == [(1, 8), (2, 0), (2, 1), (2, 2), (2, 3)]


def test_filtered_append_leaves_no_data_on_error_or_when_no_rows_are_accepted(
    spark, warehouse
):
    with pytest.raises(KeyError), warehouse.sifting(
        NUMBERS_TABLE, numbers(spark, 3), lit(True), Batch("feed")
    ):
        raise KeyError
    assert not warehouse.exists(NUMBERS_TABLE) and not list_data_files(warehouse)
    for batch_id, row_count in enumerate((3, 0)):
        with warehouse.sifting(
            NUMBERS_TABLE,
            numbers(spark, row_count),
            lit(False),
            Batch("feed", batch_id),
        ) as staged_df:
            assert staged_df.count() == row_count
        assert warehouse.holds(NUMBERS_TABLE, Batch("feed", batch_id))
        assert (
            ids(warehouse)
            == list_data_files(warehouse)
            == warehouse.unused_folders()
            == []
        )


def test_unsorted_table_is_compacted_without_shuffle(spark, warehouse):
    for n in range(3):
        warehouse.append(NUMBERS_TABLE, numbers(spark, 1000 * n, 1000 * n + 1000))
    with measured(spark) as metrics:
        warehouse.compact(NUMBERS_TABLE)
    assert (ids(warehouse), warehouse.file_count(NUMBERS_TABLE)) == (
        list(range(3000)),
        (1, 0),
    )
    assert metrics["shuffled"] < 100
