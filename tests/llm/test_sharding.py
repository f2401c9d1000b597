import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from quizcrate.llm import bins, queries
from quizcrate.llm.bins import best_fit_decreasing
from quizcrate.llm.sharding import (
    compute_target_shard_size,
    shard_by_capacity,
    shard_evenly,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents


def reference_best_fit_loads(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)
    return sorted(loads)


def planned_shard_loads(plan) -> list[int]:
    return sorted(
        sum(size * copies for size, copies in group.contents)
        for group in plan
        for _ in range(group.count)
    )


def actual_shard_loads(rows) -> list[int]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return sorted(sum(row["size"] for row in shard) for shard in shards.values())


@given(st.lists(st.integers(1, 30), max_size=80), st.integers(1, 40))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    assert planned_shard_loads(
        best_fit_decreasing(Counter(sizes), capacity)
    ) == reference_best_fit_loads(sizes, capacity)


@given(st.lists(st.integers(1, 200), min_size=1, max_size=80), st.integers(1, 8))
def test_fixed_bin_count_limits_overflow_to_one_item(sizes, n_bins):
    capacity = compute_target_shard_size(Counter(sizes), n_bins)
    loads = planned_shard_loads(best_fit_decreasing(Counter(sizes), capacity, n_bins))
    assert (
        len(loads) <= n_bins
        and sum(loads) == sum(sizes)
        and loads[-1] <= capacity + max(sizes)
    )


def test_packing_plan_stays_small_for_a_trillion_items():
    plan = best_fit_decreasing(dict.fromkeys(range(1, 5_001), 200_000_000), 100_000)
    assert len(plan) < 15_000


def test_shard_by_capacity_matches_reference_best_fit(spark, monkeypatch):
    monkeypatch.setattr(bins, "_RANKS_PER_BLOCK", 4)
    texts = [f"{i:03d}" + "x" * (i % 5 * 17) for i in range(90)] + ["hot"] * 45
    rows = shard_by_capacity(create_documents(spark, enumerate(texts)), 200).collect()
    sizes = [(len(text) + 16) * copies for text, copies in Counter(texts).items()]
    assert actual_shard_loads(rows) == reference_best_fit_loads(sizes, 200)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(sizes)


def test_document_shards_produces_forty_balanced_shards(spark, tables):
    loads = actual_shard_loads(queries.document_shards(spark, str(tables)).collect())
    assert len(loads) == 40 and loads[0] > 0.97 * loads[-3]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    rows = shard_evenly(odd_documents, 3).collect()
    encoded = [(doc_id, text and text.encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (key, len(data or b"") + 16, None if data is None else zlib.crc32(data or b""))
        for key, data in encoded
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert (
        len(actual_shard_loads(rows)) == 3
        and len({row.shard for row in rows if row.doc_id in (7, 8)}) == 1
    )
    assert shard_evenly(no_documents, 3).collect() == []
