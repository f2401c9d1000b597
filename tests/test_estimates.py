"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter

import pytest

from quizcrate.plans import estimates
from quizcrate.statements import build_statement


@pytest.fixture(params=["large_bank", "dirty_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def test_monthly_reach_is_within_five_percent(bank):
    exact_rows = bank.rows("""
        SELECT date_trunc('month', createdAt)::DATE AS month, list(itemRevisionId) AS placed, list(challengeId) AS used
        FROM challenge_item WHERE createdAt IS NOT NULL GROUP BY month ORDER BY month
    """)
    rows = sorted(estimates.approx_monthly_reach(bank.snapshot).collect())
    seen_revisions = set()
    for row, exact in zip(rows, exact_rows, strict=True):
        revisions = set(exact["placed"]) - {None}
        challenges = set(exact["used"]) - {None}
        seen_revisions |= revisions
        assert row[:2] == (exact["month"], len(exact["placed"]))
        assert row[2:] == pytest.approx(
            (len(revisions), len(challenges), len(seen_revisions)), rel=0.05
        )


def test_record_size_rank_error_is_within_half_a_percentile(bank):
    size_expr = "coalesce(strlen(item_doc), 0) + coalesce(strlen(explanation_doc), 0)"
    exact_rows = bank.rows(
        f"SELECT source, list({size_expr}) AS sizes FROM ({build_statement('kept_records')}) GROUP BY source"
    )
    sizes_by_source = {row["source"]: row["sizes"] for row in exact_rows}
    rows = estimates.approx_record_sizes(bank.snapshot).collect()
    assert sorted(row[:2] for row in rows) == [
        (source, p) for source in sorted(sizes_by_source) for p in (50, 90, 99)
    ]
    for row in rows:
        sizes = sizes_by_source[row.source]
        assert (row.n_records, row.max_bytes) == (
            len(sizes),
            max(sizes),
        ) and row.size_bytes in sizes
        assert sum(size < row.size_bytes for size in sizes) <= (
            row.percentile + 0.5
        ) / 100 * len(sizes)
        assert sum(size <= row.size_bytes for size in sizes) >= (
            row.percentile - 0.5
        ) / 100 * len(sizes)


def test_hot_keys_have_no_false_negatives_or_false_positives(bank):
    rows = estimates.approx_hot_keys(bank.snapshot).collect()
    for table, column in estimates.SHUFFLE_KEYS:
        values = bank.table(table)[column].to_pylist()
        exact_counts, total = Counter(
            value for value in values if value is not None
        ), len(values)
        reported = {
            row.key_value: row
            for row in rows
            if (row.table_name, row.column_name) == (table, column)
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert exact_counts[value] >= 0.005 * total and row.table_rows == total
            assert abs(row.est_rows - exact_counts[value]) <= 0.005 * total
