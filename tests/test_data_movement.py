"""Tests for the shuffle, storage and disk usage of jobs that write output."""

import json
import re
from pathlib import Path

import pytest
from pyspark import SparkFiles

from quizcrate import runtime
from quizcrate.jobs.cleaning import clean_snapshot
from quizcrate.jobs.documents import render_bundle_documents
from quizcrate.jobs.folders import write_items_json
from quizcrate.jobs.importing import import_bundles
from quizcrate.jobs.publishing import publish_record_table
from quizcrate.jobs.volumes import split_large_bundles
from quizcrate.plans.keys import packed_id
from tests.banks import Bank, small_rows
from tests.helpers import plan_of, settings, write_zip


def find_large_shuffle_files():
    """Return shuffle files larger than 20 MB. No other test writes shuffle files that large."""
    large_files = set()
    for path in (
        Path(SparkFiles.getRootDirectory())
        .parents[1]
        .glob("blockmgr-*/*/shuffle_*.data")
    ):
        try:
            large_files |= {path} if path.stat().st_size > 20e6 else set()
        except FileNotFoundError:
            continue
    return large_files


def create_large_shuffle(spark):
    return (
        spark.range(0, 300_000, numPartitions=1)
        .selectExpr("sha2(string(id), 512) AS text")
        .repartition(2, "text")
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record each planned shuffle's columns and keys on checkpoint or write. Only tiny tables are broadcast."""
    shuffles, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_shuffles(df):
        shuffles.extend(re.findall(r"\) Exchange\nInput.*\n.*", plan_of(df)))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpoint(record_shuffles(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(record_shuffles(df)))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "800"}):
        yield lambda pattern: sum(
            bool(re.search(pattern, shuffle, re.DOTALL)) for shuffle in shuffles
        )


def test_cleaning_checks_foreign_keys_without_shuffling_documents(
    spark, tmp_path, shuffled
):
    rows = small_rows()
    bank = Bank.of(
        spark, tmp_path / "bank", **rows | {"item_revision": rows["item_revision"][:1]}
    )
    clean_snapshot(bank.snapshot, tmp_path / "clean")
    assert shuffled(r"hashpartitioning.*draftItemId#")
    assert not shuffled(r"itemDoc#.*hashpartitioning\(_key_hash#\d+, draft")


def test_splitting_into_volumes_shuffles_records_once(small_bank, tmp_path, shuffled):
    split_large_bundles(
        small_bank.snapshot, small_bank.assets, tmp_path, records_per_volume=5
    )
    assert shuffled(r"context#.*record_no#") == 1


def test_sort_partition_count_scales_with_markup_size(
    small_bank, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(runtime, "BYTES_PER_TASK", 1000)
    render_bundle_documents(small_bank.snapshot, small_bank.assets, tmp_path)
    assert shuffled(r"content#.*_task#\d+\), \d\d+\)") == 1


def test_imported_records_are_stored_with_zstd(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_zip(
        tmp_path / "in/a.zip",
        {"items.json": '[{"item_id":"r1"}]', "metadata.json": '{"id":"u1"}'},
    )
    assert import_bundles(spark, tmp_path / "in", tmp_path / "out").records.count() == 1
    assert {
        path.suffixes[-2] for path in (tmp_path / "out/records").glob("*.parquet")
    } == {".zstd"}


def test_published_records_are_not_shuffled_with_their_text(
    small_bank, tmp_path, shuffled
):
    publish_record_table(small_bank.snapshot, tmp_path)
    assert shuffled("item_doc#") and not shuffled("user_id#.*item_doc#")


def test_packed_ids_do_not_collide(spark):
    uuid = "6a6b6c6d-6e6f-7071-7273-747576777879"
    ids = [
        uuid,
        uuid.upper(),
        f"{uuid}\n",
        uuid.replace("-", ""),
        "jklmnopqrstuvwxy",
        "jklmnopqrstuvwxy\0",
        "",
        "é",
    ]
    ids += [prefix + uuid[1:] for prefix in "0-+ gé"] + [
        uuid.replace("-", "_"),
        "é" + uuid[2:],
    ]
    ids_df = runtime.create_literal_table(
        spark, [(raw_id,) for raw_id in [*ids, None]], "id string"
    )
    packed = dict(ids_df.select("id", packed_id("id")).collect())
    assert packed.pop(None) is None and packed[uuid] == b"jklmnopqrstuvwxy"
    assert len(set(map(bytes, packed.values()))) == len(ids)


def test_write_items_json_does_not_shuffle_image_links(dirty_bank, tmp_path, shuffled):
    write_items_json(dirty_bank.snapshot, tmp_path)
    assert shuffled("text_key#") and not shuffled("links#")
