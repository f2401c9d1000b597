"""Test the export rules against results computed by hand from ``banks.small_rows``."""

import json

import pytest
from pyspark.sql.functions import struct

from quizcrate import ExportRules
from quizcrate.functions.accounts import usable_address, username_fault
from quizcrate.functions.bundle_json import RECORD_FIELDS, record_json
from quizcrate.functions.links import extract_image_names
from quizcrate.plans.assets import missing_assets, owner_asset_refs
from quizcrate.plans.profiles import COUNT_CONDITIONS, owner_profiles
from quizcrate.plans.records import owner_items, requested_owner_items
from quizcrate.runtime import create_literal_table
from tests.banks import HOST, as_multiset


def counts_by_username(snapshot, rules=ExportRules()):
    return {
        row.username: tuple(row[name] for name in COUNT_CONDITIONS)
        for row in owner_profiles(snapshot, rules).collect()
    }


def evaluate(spark, column_fn, values):
    df = create_literal_table(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", column_fn("value")).collect())


def test_profiles_keep_owners_strictly_above_the_threshold(small_bank):
    assert counts_by_username(small_bank.snapshot) == {
        "ada": (11, 6, 5, 2, 1, 1, 2),
        "cy": (12, 12, 0, 0, 0, 0, 0),
        "ed": (13, 0, 13, 0, 13, 0, 0),
    }


def test_threshold_and_cutoff_are_configurable(small_bank):
    rules = ExportRules(more_than=12, recent_after="2022-12-31 23:59:59")
    assert counts_by_username(small_bank.snapshot, rules) == {
        "ed": (13, 0, 13, 0, 13, 0, 13)
    }


@pytest.mark.parametrize(
    "wrong",
    [{"more_than": -1}, {"recent_after": "last week"}, {"link_prefix": "images/"}],
)
def test_invalid_rules_are_rejected(wrong):
    with pytest.raises(ValueError):
        ExportRules(**wrong)


def test_records_include_placements_and_drafts_and_preserve_duplicates(small_bank):
    records = (
        owner_items(small_bank.snapshot)
        .select("user_id", "context", "item_id", "tags")
        .collect()
    )
    r1_tags = ["algebra", "algebra", "geometry"]
    assert as_multiset(records) == as_multiset(
        [
            *[("u1", "Quiz", "r1", r1_tags)] * 2,
            ("u1", "Lecture", "r2", None),
            ("u1", "Odd", "d1", [None]),
            ("u1", "Pool one", "d1", [None]),
            *[
                ("u1", "Pool one", draft, None)
                for draft in ("d2", "d3", "d4", "d5a", "d5b")
            ],
            *[("u5", "Drill", "r1", r1_tags)] * 13,
        ]
    )


def test_duplicate_account_doubles_records_but_not_counts(spark, small_bank):
    accounts = small_bank.snapshot["app_user"]
    duplicate_account = create_literal_table(
        spark, [("u5", "edwin", None, None)], accounts.schema
    )
    snapshot = small_bank.snapshot.with_tables(
        app_user=accounts.union(duplicate_account)
    )
    assert counts_by_username(snapshot)["edwin"][0] == 13
    assert requested_owner_items(snapshot, "u5").count() == 26


def test_owners_can_be_requested_by_id_or_by_table(spark, small_bank):
    owners_df = create_literal_table(
        spark,
        [("u2",), ("u2",), (None,), ("u404",), ("' OR '1'='1",)],
        "user_id string",
    )
    for request in ("u2", owners_df):
        assert [
            row.item_id
            for row in requested_owner_items(small_bank.snapshot, request).collect()
        ] == ["b1"]
    assert requested_owner_items(small_bank.snapshot, "' OR '1'='1").isEmpty()


def test_links_are_resolved_against_asset_store(small_bank):
    inputs = small_bank.snapshot, small_bank.assets
    assert as_multiset(
        owner_asset_refs(*inputs).filter("stored").collect()
    ) == as_multiset(
        [
            ("u1", "fig-1.png", 2, True, 14),
            ("u1", "_x-3.png", 2, True, 14),
            ("u1", "empty-4.png", 1, True, 0),
            ("u5", "fig-1.png", 13, True, 14),
        ]
    )
    assert as_multiset(missing_assets(*inputs).collect()) == as_multiset(
        [
            ("u1", "gone-2.png", "absent", 1, "r2"),
            ("u1", "locked-6.png", "unreadable", 1, "d2"),
        ]
    )
    assert owner_asset_refs(
        *inputs, ExportRules(link_prefix="https://elsewhere.example/")
    ).isEmpty()


def test_extract_image_names(spark):
    cases = {
        f"{HOST}a_b-c-12.JPG?w=2": ["a_b-c-12.JPG"],
        f"{HOST}fig-1.png and {HOST}fig-1.png": ["fig-1.png", "fig-1.png"],
        f"{HOST}clip-1.mp4 {HOST}data-1.tar.gz": ["clip-1.mp", "data-1.tar"],
        f"{HOST}a-1.png{HOST}b-2.png": ["a-1.pnghttps"],
        f"{HOST}fig.png {HOST}-1.png {HOST}my.fig-1.png {HOST}dir/fig-1.png": [],
        "http://assets.example.com/fig-1.png https://assetsXexample.com/fig-1.png": [],
    }
    assert evaluate(spark, lambda text: extract_image_names(text, HOST), cases) == cases


def test_username_validation(spark):
    cases = {
        **dict.fromkeys([None, ""], "empty"),
        **dict.fromkeys([".", "...", "../x", "a\\b", "a\n", "/" * 300], "unsafe"),
        "é" * 126: "too_long",
        **dict.fromkeys([" ", ".a", "_a", ". ", "é" * 125 + "x"]),
    }
    assert evaluate(spark, username_fault, cases) == cases


def test_email_normalization_and_validation(spark):
    # Synthetic email addresses.
    cases = {" A@Example.ORG ": "a@example.org", "É@x": "É@x"}
    cases |= dict.fromkeys(
        [None, "", "a", "@b", "a@", "a@b@c", "a b@c", "a@b\n", "\ta@b"]
    )
    assert evaluate(spark, usable_address, cases) == cases


def test_record_json_is_compact_and_omits_only_a_null_explanation(dirty_bank):
    rows = (
        owner_items(dirty_bank.snapshot)
        .select(struct(*RECORD_FIELDS), record_json())
        .collect()
    )
    assert {record.explanation_doc for record, _ in rows} >= {None, ""}
    for record, text in rows:
        fields = {
            name: record[name]
            for name in RECORD_FIELDS
            if (name, record[name]) != ("explanation_doc", None)
        }
        assert list(json.loads(text).items()) == list(fields.items())
        assert (
            text.lower()
            == json.dumps(fields, ensure_ascii=False, separators=(",", ":")).lower()
        )
