"""Tests for owner data erasure. All rows are synthetic."""

from quizcrate import load_snapshot
from quizcrate.jobs.erasure import erase_owners
from quizcrate.plans.records import records
from quizcrate.runtime import create_literal_table
from quizcrate.sources.images import read_assets
from tests.banks import HOST, OLD, PNG, Bank, as_multiset


def test_erasure_preserves_shared_data_and_is_idempotent(spark, tmp_path):
    bank = Bank.of(
        spark,
        tmp_path / "bank",
        app_user=[("a", "ann", None, None)] * 2 + [("b", "bo", None, None)],
        pool=[
            ("p", "a", None),
            ("shared", "a", None),
            ("shared", "b", None),
            (None, "a", None),
            ("o", "ghost", None),
        ],
        item=[
            ("i1", "p", OLD),
            ("i2", "p", OLD),
            ("i3", "shared", OLD),
            ("i4", None, OLD),
        ],
        challenge=[("c", "b", None, None)],
        challenge_item=[("c", "lent", OLD)],
        item_revision=[
            ("own", "i1", None, f"{HOST}own-1.png {HOST}both-1.png", None),
            ("own", None, None, None, None),
            (None, "i1", None, None, None),
            (None, "i3", None, None, None),
            ("lent", "i2", None, f"{HOST}both-1.png", None),
            ("unreached", None, None, None, None),
        ],
        item_tag=[("t1", "dropped", "p"), ("t2", "used", "p")],
        item_tag_mapping=[("own", "t1"), ("own", "t2"), ("lent", "t2")],
        asset=[("own-1.png", PNG), ("both-1.png", PNG), ("unlinked-1.png", None)],
    )
    owners_df = create_literal_table(
        spark, [("a",), ("a",), (None,), ("ghost",)], "user_id string"
    )
    assert as_multiset(
        erase_owners(bank.snapshot, bank.assets, owners_df, tmp_path / "once").collect()
    ) == as_multiset(
        [
            ("app_user", "a", 2, 0),
            ("pool", "p", 1, 0),
            ("pool", "shared", 1, 1),
            ("pool", None, 1, 0),
            ("item", "i1", 1, 0),
            ("item", "i2", 1, 0),
            ("item_revision", "own", 2, 0),
            ("item_revision", None, 1, 1),
            ("item_tag_mapping", "own", 2, 0),
            ("item_tag", "t1", 1, 0),
            ("asset", "own-1.png", 1, 0),
        ]
    )
    snapshot_after = load_snapshot(spark, tmp_path / "once")
    assets_after = read_assets(spark, tmp_path / "once")
    assert {row.asset_name for row in assets_after.collect()} == {
        "both-1.png",
        "unlinked-1.png",
    }
    assert as_multiset(records(snapshot_after, "b").collect()) == as_multiset(
        records(bank.snapshot, "b").collect()
    )
    assert erase_owners(
        snapshot_after, assets_after, owners_df, tmp_path / "twice"
    ).isEmpty()
