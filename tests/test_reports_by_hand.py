"""Test reports against expected rows computed by hand from ``small_rows``, independently of the SQL statements."""

from datetime import date

import pytest

from quizcrate.catalog import get_named_queries
from tests.banks import HOST, OLD, PNG, Bank, as_multiset, small_rows
from tests.helpers import submit_checks

# Query name -> (filter condition, columns to compare, expected rows).
SMALL_BANK_CASES = {
    "snapshot_key_audit": (
        "n_null_key + n_repeated_rows + n_conflicting_keys > 0",
        "*",
        [("challenge_item", 18, 0, 13, 2, 0), ("item_tag_mapping", 5, 0, 1, 1, 0)],
    ),
    "dangling_key_audit": (
        "n_single < n_rows",
        "*",
        [
            ("pool", "ownerId", 4, 0, 1, 3, 0, 1),
            ("challenge_item", "itemRevisionId", 18, 0, 1, 17, 0, 1),
            ("item_revision", "draftItemId", 9, 2, 0, 7, 0, 0),
            ("item_tag_mapping", "itemTagId", 5, 0, 1, 4, 0, 1),
        ],
    ),
    "count_record_gap": (
        "true",
        "*",
        [
            ("u1", 11, 1, 1, 1, 1, 10),
            ("u3", 12, 12, 0, 0, 1, 0),
            ("u5", 13, 0, 0, 0, 1, 13),
        ],
    ),
    "unexported_revisions": ("true", "*", [("b1", "below_threshold", 1)]),
    "orphaned_containers": ("true", "*", [("pool", "u404", 1, 11, 0, OLD)]),
    "monthly_activity": (
        "kind = 'all'",
        "month n_entries n_owners",
        [
            ("2023-01", 7 + 12 + 13, 3),
            ("2023-10", 2, 1),
            ("2024-01", 1 + 10, 2),
            ("unknown", 1, 1),
            ("all", 46, 4),
        ],
    ),
    "profile_history": (
        "user_id = 'u1'",
        "n_new n_total qualifies valid_until",
        [
            (7, 7, False, date(2023, 10, 1)),
            (2, 9, False, date(2024, 1, 1)),
            (1, 10, False, None),
        ],
    ),
    "threshold_sweep": (
        "threshold IN (9, 10, 12, 13)",
        "*",
        [(9, 4, 46, 0, 0), (10, 3, 36, 10, 1), (12, 1, 13, 33, 2), (13, 0, 0, 46, 2)],
    ),
    "export_wave_plan": (
        "true",
        "user_id position wave",
        [("u1", 1, 1), ("u5", 2, 4), ("u3", 3, 10)],
    ),
    "review_sample": ("user_id = 'u3'", "*", [("u3", "small", 12, "zipped/cy.zip", 3)]),
    "rewrite_asset_links": (
        "n_rewritten > 0",
        "item_doc n_left",
        [
            ('{"src":"images/fig-1.png"}', 0),
            ("images/_x-3.png?w=2", 0),
            (f"images/empty-4.png {HOST}locked-6.png", 1),
        ],
    ),
    "owner_top_tags": (
        "user_id = 'u1'",
        "tag share position",
        [("algebra", 1 / 8, 1), ("geometry", 1 / 8, 2)],
    ),
    "tag_usage": ("true", "*", [("algebra", 1, 1, 1, 0), ("geometry", 1, 1, 1, 0)]),
    "pool_tags": ("true", "*", [("p1", ["algebra", "geometry", None], 3)]),
    "most_placed_revisions": (
        "true",
        "revision_id n_owners position",
        [("r1", 2, 1), ("d1", 1, 2), ("r2", 1, 3)],
    ),
    "unreferenced_assets": ("true", "*", [("spare-5.png", "unlinked", 13)]),
    "asset_fanout": (
        "true",
        "*",
        [("fig-1.png", 2, 14, 28), ("_x-3.png", 1, 14, 14), ("empty-4.png", 1, 0, 0)],
    ),
    "asset_format_audit": (
        "true",
        "detected n_files n_bytes",
        [("png", 3, 41), ("empty", 1, 0), ("unreadable", 1, 0)],
    ),
    "unique_owners": (
        "email IS NOT NULL",
        "*",
        [("u1", "ada", "ada@example.org", None, 1)],
    ),
    "join_container_members": (
        "container_id = 'c3'",
        "*",
        [("u1", "challenge", "c3", "r404", OLD)],
    ),
    "filter_created_after": ("container_id != 'p2'", "member_id", [("i2",), ("r2",)]),
    "bucket_by_type": (
        "user_id = 'u1'",
        "bucket n_placements",
        [("assessment", 2), ("live", 1), ("video", 1), ("other", 1)],
    ),
    "pool_item_counts": (
        "true",
        "*",
        [("u1", 6), ("u2", 10), ("u3", 12), ("u404", 11)],
    ),
    "challenge_count_pivot": ("true", "*", [("u1", 2, 1, 1, 5), ("u5", 0, 13, 0, 13)]),
    "recent_counts": ("true", "*", [("u1", 1, 1, 2), ("u2", 10, 0, 10)]),
    "attach_counts": ("all_items IS NULL", "user_id", [("u4",)]),
    "zero_fill_counts": ("all_items = 0", "user_id recent_items", [("u4", 0)]),
    "null_safe_total": (
        "all_items < 12",
        "*",
        [("u1", 6, 5, 11), ("u2", 10, 0, 10), ("u4", 0, 0, 0)],
    ),
    "filter_min_items": ("true", "user_id", [("u1",), ("u3",), ("u5",)]),
    "attach_recent_count": ("true", "*", [("u1", 11, 2), ("u3", 12, 0), ("u5", 13, 0)]),
    "join_tag_bridge": (
        "true",
        "*",
        [("r1", "algebra"), ("r1", "algebra"), ("r1", "geometry"), ("d1", None)],
    ),
    "attach_tags": (
        "tags IS NOT NULL",
        "tags",
        [(["algebra", "algebra", "geometry"],), ([None],)],
    ),
    "challenge_items": (
        "user_id = 'u1'",
        "item_id",
        [("r1",), ("r1",), ("r2",), ("d1",)],
    ),
    "pool_draft_items": (
        "true",
        "item_id",
        [("d1",), ("d2",), ("d3",), ("d4",), ("d5a",), ("d5b",)],
    ),
    "distinct_owner_assets": ("user_id = 'u5'", "asset_name", [("fig-1.png",)]),
    "resolve_assets": (
        "user_id = 'u1'",
        "asset_name",
        [("fig-1.png",), ("_x-3.png",), ("empty-4.png",)],
    ),
}

# Synthetic documents of each shape, plus extra rows so the remaining reports return non-empty results.
SHAPES = {
    "json": [' {"blocks":[]}', "[1,2]", '{"a":"}"}\n'],
    "broken_json": [
        '{"a":1}} junk',
        '{"a":1},"x":1',
        "[1],[2]",
        "[1]]",
        "{'a':1}",
        '{"blocks":[{"cut',
    ],
    "empty": [" \t\n"],
    "plain_text": ["42", 'say {"a":1}'],
}
EXTRA_ROWS = {
    "challenge_item": [("c5", "d2", OLD)],
    "item_revision": [
        (
            "x1",
            None,
            None,
            f"http://assets.example.com/fig-1.png {HOST}dir/lost-9.png",
            None,
        ),
        ("x2", None, None, "https://Other.example/a https://other.example/b", None),
        ("d6", "i6", None, f"{HOST}FIG-1.png", None),
        *[
            ("shaped", None, None, None, text)
            for texts in SHAPES.values()
            for text in texts
        ],
    ],
    "asset": [("Gone-2.jpg", PNG + b"figure"), ("FIG-1.png", b"GIF89a")],
}
EXTRA_ROW_CASES = {
    "document_shape_audit": (
        "field = 'explanationDoc' AND shape != 'null'",
        "shape n_rows",
        [("json", 3), ("broken_json", 6), ("empty", 1 + 1), ("plain_text", 2)],
    ),
    "missed_asset_links": (
        "true",
        "*",
        [("x1", "fig-1.png", True), ("x1", "lost-9.png", False)],
    ),
    "external_link_hosts": ("true", "*", [("other.example", 2, 1)]),
    "borrowed_content": ("true", "*", [("u1", "u5", 1, 1)]),
    "missing_asset_candidates": (
        "true",
        "*",
        [("gone-2.png", 1, 1, "Gone-2.jpg"), ("locked-6.png", 2, 0, None)],
    ),
    "duplicate_assets": (
        "asset_name != canonical_name",
        "*",
        [("fig-1.png", "Gone-2.jpg", 2, 14)],
    ),
    "case_collisions": ("true", "user_id n_colliding", [("u1", 2), ("u1", 2)]),
}
CASES = SMALL_BANK_CASES | EXTRA_ROW_CASES


@pytest.fixture(scope="module")
def results(request, spark, small_bank, tmp_path_factory):
    rows = {
        table: base_rows + EXTRA_ROWS.get(table, [])
        for table, base_rows in small_rows().items()
    }
    extended_bank = Bank.of(spark, tmp_path_factory.mktemp("larger"), **rows)

    def run_query(name):
        bank, (condition, columns, _) = (
            extended_bank if name in EXTRA_ROW_CASES else small_bank
        ), CASES[name]
        return (
            get_named_queries()[name](spark, str(bank.folder))
            .filter(condition)
            .select(*columns.split())
            .collect()
        )

    return submit_checks(request, run_query)


@pytest.mark.parametrize("case", [(name,) for name in CASES], ids="".join)
def test_report_returns_expected_rows(results, case):
    assert as_multiset(results[case].result()) == as_multiset(CASES[case[0]][-1])
