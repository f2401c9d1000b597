"""Test the sinks under retries, replays and failures."""

import json
import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import assert_true, col
from quizcrate.runtime import create_literal_table
from quizcrate.sinks.tables import AppendTable, UpsertTable

PARTS_SCHEMA = (
    "bundle string, slice int, file_name string, position long, content binary"
)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id long")
    spark.range(100, 105).write.parquet(str(tmp_path / "version=1"))
    assert table.read().isEmpty()
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    assert sorted(row.id for row in table.read().collect()) == [0, 1]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "key int, value int", "key", compact_every=2)
    expected = {}
    for version in range(5):
        changes = [
            (version, version, False),
            (9, None if version % 2 else version, False),
            (version - 2, 0, True),
        ]
        table.upsert(
            create_literal_table(
                spark, changes, "key int, value int, _deleted boolean"
            ),
            table.next_version(),
        )
        expected |= {key: value for key, value, _ in changes}
        del expected[version - 2]
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert all("version=4" in file for file in table.read().inputFiles())


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "id long", "id")
    table.upsert(spark.range(3), 0)
    with pytest.raises(Exception, match="halfway"):
        table.upsert(
            spark.range(50).filter(assert_true(col("id") < 40, "halfway").isNull()), 1
        )
    assert table.read().count() == 3 and table.next_version() == 1
