"""Tests that read exported files back with the standard library."""

import json
import os
from collections import defaultdict
from dataclasses import replace

import pytest
from quizcrate.jobs.volumes import split_large_bundles
from quizcrate.layout import ARCHIVES_ONLY, DEFAULT_LAYOUT
from quizcrate.runtime import create_literal_table
from quizcrate.sources.images import ImageFolder
from quizcrate.statements import build_statement
from tests.banks import small_rows
from tests.helpers import LARGE_SCALE_SETTINGS, read_files, settings, unzip

LAYOUTS = {
    "whole": DEFAULT_LAYOUT,
    "sliced": replace(DEFAULT_LAYOUT, slice_bytes=3000),
    "sliced-appending": replace(DEFAULT_LAYOUT, slice_bytes=3000, shared_writes=False),
}


def actions(export):
    return dict(export.actions.select("user_id", "action").collect())


def test_rerun_with_fewer_volumes_supersedes_stale_volumes(small_bank, tmp_path):
    for size in (5, 12):
        manifest_df = split_large_bundles(
            small_bank.snapshot, small_bank.assets, tmp_path, records_per_volume=size
        )
    assert {f"zipped/{path}" for path in read_files(tmp_path / "zipped")} == {
        row.path for row in manifest_df.collect()
    }
    assert (tmp_path / "runs/000002/superseded/zipped/ed/3.zip").exists()


def test_volumes_are_ordered_and_self_contained(spark, dirty_bank, tmp_path):
    inputs = (dirty_bank.snapshot, dirty_bank.assets)
    layout = replace(ARCHIVES_ONLY, slice_bytes=4000)
    with settings(spark, LARGE_SCALE_SETTINGS):
        manifest_df = split_large_bundles(
            *inputs, tmp_path, records_per_volume=25, layout=layout
        )
    sort_columns = ("item_id", "context", "item_title", "item_doc", "explanation_doc")
    order_by = ", ".join(f"{column} NULLS FIRST" for column in sort_columns)
    records_by_owner = defaultdict(list)
    for row in dirty_bank.rows(
        f"{build_statement('kept_records')} ORDER BY source, {order_by}"
    ):
        records_by_owner[row["user_id"]].append(row)
    stored_assets = {
        row["asset_name"]
        for row in dirty_bank.rows("FROM asset WHERE content IS NOT NULL")
    }

    volumes = manifest_df.collect()
    assert max(row.volume for row in volumes) > 3
    owners = {row.user_id for row in volumes}
    assert sum(row.n_records for row in volumes) == sum(
        len(records_by_owner[owner]) for owner in owners
    )
    for row in volumes:
        files, expected = (
            unzip(tmp_path / row.path),
            records_by_owner[row.user_id][25 * (row.volume - 1) : 25 * row.volume],
        )
        assert row.path == f"zipped/{row.username}/{row.volume}.zip"
        assert json.loads(files.pop("items.json")) == [
            json.loads(record["json"]) for record in expected
        ]
        assert json.loads(files.pop("metadata.json"))["id"] == row.user_id
        assert set(files) == {
            f"images/{name}"
            for record in expected
            for name in record["links"]
            if name in stored_assets
        }
