import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from quizcrate.llm import queries
from quizcrate.llm.cells import assign_page_pairs
from quizcrate.llm.jaccard import JaccardSimilarity, drop_near_duplicates, jaccard_join
from quizcrate.llm.rtree import RTree
from tests.helpers import LARGE_SCALE_SETTINGS, settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents,
    links_by_brute_force,
    generate_text,
    run_statement,
)


def compute_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def generate_near_duplicates() -> list[str]:
    """Generate chains of cumulative edits, variants of one text, exact duplicates, and texts sharing only a prefix."""
    rng, texts = random.Random(0), []
    for length in (1, 2, 3, 6, 15, 17, 33, 64, 70, 130):
        words = generate_text(length, length).split()
        for step in range(8):
            texts.append(" ".join(words))
            words.insert(
                rng.choice([len(words), rng.randrange(len(words))]), f"new{step}"
            )
    for i in range(90):
        words = generate_text(66, 0).split()
        for _ in range(1 + i % 3):
            words[rng.randrange(66)] = f"edit{i % 40}"
        texts.append(" ".join(words))
    shared_prefix_texts = [
        generate_text(50, 1) + " " + generate_text(i, i) for i in range(2, 30)
    ]
    return (
        texts
        + [texts[-1], texts[-1].upper(), texts[-1].replace(" ", "\n ")] * 20
        + shared_prefix_texts
    )


@example_settings(deadline=None, max_examples=300)
@given(st.integers(1, 140), st.integers(0, 25), st.integers(0, 25), st.integers(0, 999))
def test_sets_at_exact_threshold_share_enough_blocking_keys(
    n_common, n_left_only, n_right_only, seed
):
    words = [f"{seed}-{i}" for i in range(n_left_only + n_common + n_right_only)]
    texts = pa.array(
        [" ".join(words[: n_left_only + n_common]), " ".join(words[n_left_only:])]
    )
    sizes, _, routes = JaccardSimilarity(1, Fraction(n_common, len(words))).profile(
        texts
    )
    size_class = int(sizes.max()).bit_length()
    left, right = (
        route
        for doc_routes in routes.to_pylist()
        for route in doc_routes
        if route["size_class"] == size_class
    )
    assert len(set(left["keys"]) & set(right["keys"])) >= max(
        left["agreeing"], right["agreeing"]
    )


def test_rtree_prunes_distant_leaves_without_missing_neighbours():
    points = np.random.default_rng(0).integers(0, 100, (2_000, 3))

    def is_near(query_points, low, high):
        return abs(query_points - np.clip(query_points, low, high)).sum(axis=1) <= 10

    visited = np.concatenate(
        [
            leaf
            for leaf, _ in RTree(points, np.arange(2_000), 16).search(
                np.array([0]), is_near
            )
        ]
    )
    assert (
        set(np.flatnonzero(abs(points - points[0]).sum(axis=1) <= 10)) <= set(visited)
        and len(visited) < 300
    )


def test_links_match_brute_force_across_pages(spark):
    rows = [*enumerate(generate_near_duplicates(), 100), *EDGE_CASE_ROWS]
    shingles = {
        doc_id: compute_shingles(text, 2)
        for doc_id, text, *_ in rows
        if doc_id is not None
    }
    expected = links_by_brute_force(
        shingles, lambda a, b: a and 5 * len(a & b) >= 4 * len(a | b)
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        result = jaccard_join(
            create_documents(spark, rows), 2, 0.8, page_bytes=25_000
        ).collect()
    assert sorted(result) == sorted(
        (key, len(shingles[key]), root, n_links)
        for key, (n_links, root) in expected.items()
    )


def test_skewed_cell_is_split_into_page_pairs_of_bounded_size(spark):
    cell_rows = spark.range(3_000).selectExpr(
        "id", "0 AS cell", "id < 2000 AS resident", "1 AS load"
    )
    sizes = [
        row["count"]
        for row in assign_page_pairs(cell_rows, ["cell"], 500)
        .groupBy("low", "high")
        .count()
        .collect()
    ]
    assert len(sizes) == 10 + 4 * 2 and max(sizes) < 1_150


def test_query_matches_reference_sql(spark, tables):
    expected = run_statement("similar_documents", tables, "documents")
    assert sorted(queries.similar_documents(spark, str(tables)).collect()) == expected
    assert sum(n_links > 0 for *_, n_links in expected) > 50


def test_deduplication_keeps_one_row_per_group(spark):
    documents = create_documents(
        spark, [*EDGE_CASE_ROWS, (4, "the same id with another text")]
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert jaccard_join(no_documents).collect() == []
