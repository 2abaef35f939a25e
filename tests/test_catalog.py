"""Tests that the SQL catalog exposes only committed loads, as tables with partitions, buckets and statistics."""

import re

import pytest

from playmart import Warehouse
from playmart.maintenance import queries
from playmart.plans.queries import store_plays_by_artist
from playmart.sources.datasets import read_log
from playmart.storage.scratch import create_scratch_database
from tests.support import song
from tests.test_plans import get_final_plan
from tests.test_warehouse import PARTITIONED_NUMBERS_TABLE, NUMBERS_TABLE, numbers


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


def test_published_table_reflects_commits_from_any_writer_without_ddl_changes(
    spark, warehouse, database
):
    warehouse.create(NUMBERS_TABLE)
    warehouse.publish(database)
    table_name = f"{database}.numbers"
    reader = spark.newSession()
    writer = Warehouse(spark, warehouse.root)
    assert reader.table(table_name).isEmpty() and reader.table(table_name).columns == [
        "id",
        "label",
        "_folder",
    ]
    ddl_statements = set()
    for num_rows in (1, 2, 3):
        writer.replace(NUMBERS_TABLE, numbers(spark, num_rows))
        writer.append(NUMBERS_TABLE, numbers(spark, num_rows))
        assert reader.table(table_name).count() == 2 * num_rows
        ddl_statements.add(reader.sql(f"SHOW CREATE TABLE {table_name}").first()[0])
    writer.compact(NUMBERS_TABLE)
    assert (
        reader.table(table_name).count(),
        len(ddl_statements),
        reader.catalog.getTable(table_name).tableType,
    ) == (6, 1, "EXTERNAL")
    writer.drop(NUMBERS_TABLE)
    assert not reader.catalog.tableExists(table_name)


def test_publish_does_not_overwrite_table_it_does_not_own(spark, warehouse, database):
    spark.range(3).write.saveAsTable(f"{database}.numbers")
    warehouse.append(PARTITIONED_NUMBERS_TABLE, numbers(spark, 25))
    with pytest.raises(ValueError, match="does not belong to the warehouse"):
        warehouse.publish(database)
    assert spark.table(f"{database}.numbers").count() == 3


def test_matched_facts_are_grouped_by_artist_without_a_shuffle(spark, data_root):
    plan = get_final_plan(store_plays_by_artist(spark, str(data_root / "sf0.001")))
    matched_plan = plan[: plan.index("\n", plan.index("Bucketed: true"))]
    assert (
        len(re.findall("FileScan", matched_plan)) == 1
        and "HashAggregate" in matched_plan
        and "Exchange" not in matched_plan
    )
