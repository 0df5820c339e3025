"""Tests for warehouse table name resolution and overwrite safety."""

from collections import Counter

import pytest

from tests.builders import list_data_files, values
from tripmill.session import session_settings
from tripmill.sinks.warehouse import Warehouse


def test_stored_tables_are_readable_without_a_metastore(spark, tmp_path):
    df = spark.range(4).selectExpr(
        "id", "date_add(DATE '2019-01-01', int(id % 2)) AS day"
    )
    original = Warehouse(spark, str(tmp_path), "first_session")
    original.store(df, "plain")
    original.store(df, "by_day", partition_by=["day"])
    original.store(df.limit(0), "no_days", partition_by=["day"])

    reopened = Warehouse(spark, str(tmp_path), "second_session")
    for name in ("plain", "by_day"):
        assert reopened.table(name).dtypes == df.dtypes
        assert values(reopened.table(name).filter("day = '2019-01-02'"), "id") == [1, 3]
    assert reopened.table("no_days").dtypes == df.dtypes


@pytest.mark.parametrize("partition_by", [[], ["parity"]])
def test_failed_overwrite_preserves_existing_data(spark, partition_by):
    df = spark.range(4).selectExpr("id", "id % 2 AS parity")
    warehouse = Warehouse.scratch(spark)
    warehouse.store(df, "numbers", partition_by)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.store(
            df.selectExpr("8 DIV id AS id", "parity"), "numbers", partition_by
        )
    for instance in (
        warehouse,
        Warehouse(spark, warehouse.root, f"{warehouse.database}_later"),
    ):
        assert values(instance.table("numbers"), "id") == [0, 1, 2, 3]
    assert values(
        warehouse.store(df.filter("id = 3"), "numbers", partition_by), "id"
    ) == [3]


def test_only_skewed_partition_is_split_into_multiple_files(spark, tmp_path):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "if(id < 60, id % 3, 9) AS day"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        Warehouse(spark, str(tmp_path), "skewed").store(df, "numbers", ["day"])
    file_counts = Counter(path.parent.name for path in list_data_files(tmp_path))
    assert file_counts.pop("day=9") > 2 and set(file_counts.values()) == {1}


def test_replacing_external_table_preserves_its_files(spark, tmp_path):
    df = spark.range(3)
    warehouse = Warehouse.scratch(spark)
    df.write.parquet(str(tmp_path / "outside"))
    external_files = list_data_files(tmp_path)
    warehouse.register_external(str(tmp_path / "outside"), "numbers", df.schema)
    assert warehouse.store(spark.range(1), "numbers").count() == 1
    assert list_data_files(tmp_path) == external_files


def test_register_external_refuses_to_replace_managed_table(spark, tmp_path):
    df = spark.range(3)
    warehouse = Warehouse.scratch(spark)
    df.write.saveAsTable(warehouse.qualified("numbers"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register_external(str(tmp_path), "numbers", df.schema)
    assert warehouse.table("numbers").count() == 3


def test_table_name_resolves_to_latest_registration(spark):
    warehouse = Warehouse.scratch(spark)
    for size, register in enumerate(
        [warehouse.store, warehouse.publish_frame, warehouse.store]
    ):
        register(spark.range(size), "numbers")
        assert warehouse.table("numbers").count() == size


def test_rejects_path_traversal_in_table_name(spark):
    with pytest.raises(ValueError, match="plain SQL name"):
        Warehouse.scratch(spark).store(spark.range(1), "../elsewhere")
