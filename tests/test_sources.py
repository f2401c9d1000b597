"""Test snapshot loading, image folder scans and file storage operations."""

import json

import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from quizcrate import load_snapshot, read_tables, storage
from quizcrate.plans.audits import column_statistics
from quizcrate.runtime import create_literal_table
from quizcrate.sources.images import scan_assets
from quizcrate.sources.snapshot import COLUMNS, SnapshotError
from quizcrate.storage import Folder
from tests.banks import Bank, as_multiset
from tests.helpers import read_files


def test_database_export_loads_unchanged(spark, dirty_bank, tmp_path):
    dirty_bank.lay_out(tmp_path)
    spark.range(3).write.parquet(str(tmp_path / "public.live_session/1"))
    for _ in range(2):
        snapshot = load_snapshot(spark, tmp_path)
    assert set(snapshot) == {*COLUMNS, "live_session"}
    assert spark.table("live_session").count() == 3
    dirty_bank.assert_matches(spark.table("item"), "SELECT * FROM item")
    expected = []
    for table, columns in COLUMNS.items():
        for column, values in (
            dirty_bank.table(table).select(columns).to_pydict().items()
        ):
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert as_multiset(column_statistics(snapshot).collect()) == as_multiset(expected)


def test_snapshot_allows_extra_columns_and_reports_missing_columns_and_tables(
    spark, small_bank, tmp_path
):
    pools = small_bank.table("pool")
    small_bank.lay_out(
        tmp_path / "extra", pool=pools.append_column("colour", pools["title"])
    )
    assert "colour" in load_snapshot(spark, tmp_path / "extra")["pool"].columns

    small_bank.lay_out(tmp_path / "no-column", pool=pools.drop_columns("ownerId"))
    with pytest.raises(SnapshotError, match="pool.*ownerId"):
        load_snapshot(spark, tmp_path / "no-column")

    small_bank.lay_out(tmp_path / "no-table", item_tag=None)
    with pytest.raises(SnapshotError, match="item_tag"):
        load_snapshot(spark, tmp_path / "no-table")


def test_flat_tables_are_validated_on_first_access(spark, small_bank, tmp_path):
    folder = Bank.of(spark, tmp_path / "a folder, 100% odd").folder
    pq.write_table(
        small_bank.table("pool").drop_columns("title"), folder / "pool.parquet"
    )
    assert read_tables(spark, folder)["item"].isEmpty()
    with pytest.raises(SnapshotError, match="pool.*title"):
        read_tables(spark, folder)["pool"]
    with pytest.raises(SnapshotError, match="item"):
        read_tables(spark, tmp_path)["item"]


def test_scan_assets_returns_every_top_level_file(spark, tmp_path):
    names = [
        "a-1.png",
        "A-1.png",
        "_b-2.png",
        ".c-3.png",
        "d [1] {2}*.png",
        "é%20:.png",
        "e.tar.gz",
    ]
    files = {name: name.encode() for name in names} | {"empty-4.png": b""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "broken-5.png").symlink_to(tmp_path / "nowhere")
    (tmp_path / "thumbnails").mkdir()
    (tmp_path / "thumbnails/a-1.png").write_bytes(b"not in the flat store")

    rows = scan_assets(spark, tmp_path).collect()

    assert {row.asset_name: row.content for row in rows} == files | {
        "broken-5.png": None
    }
    assert [row.asset_name for row in rows if row.error] == ["broken-5.png"]
    with pytest.raises(FileNotFoundError):
        scan_assets(spark, tmp_path / "mistyped")


def test_folder_move_on_object_store_without_directory_rename(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(storage, "_connect", lambda scheme, bucket: (store, bucket))
    folder = Folder("s3a://made-up-bucket/out")
    folder.write("staged/_a", b"1")
    folder.write("staged/deep/b%20", b"2")
    folder.move("staged", "final")
    assert (
        not folder.is_mounted
        and (folder / "final").uri == "s3a://made-up-bucket/out/final"
    )
    assert read_files(tmp_path / "made-up-bucket/out") == {
        "final/_a": b"1",
        "final/deep/b%20": b"2",
    }


def test_temporary_folder_cleanup_preserves_other_files(tmp_path):
    folder = Folder(tmp_path)
    folder.write("kept", b"")
    with pytest.raises(RuntimeError), folder.temporary("scratch") as name:
        folder.write(f"{name}/file", b"")
        raise RuntimeError
    assert list(folder.children()) == [("kept", False)]
