import math
import re

import numpy as np
import pytest

from quizcrate.llm import queries
from quizcrate.llm.cells import tally_links
from quizcrate.llm.embeddings import link_embeddings
from quizcrate.runtime import create_literal_table
from tests.helpers import plan_of
from tests.llm.corpora import links_by_brute_force, run_statement, with_clashing_columns

INVALID_EMBEDDINGS = [
    None,
    None,
    [],
    [0.0, -0.0],
    [0.0, 0.0],
    [1.0, None],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def generate_clusters(n_dims: int) -> list[list[float]]:
    """Generate clusters with cosine similarities around 0.9, a dense group of near-duplicates, and exact duplicates."""
    rng = np.random.default_rng(n_dims)
    centroids = rng.standard_normal((12, n_dims))
    clustered = (
        np.repeat(centroids, 20, axis=0) + rng.standard_normal((240, n_dims)) / 3
    )
    near_duplicates = centroids[0] + rng.standard_normal((60, n_dims)) / 1_000
    return np.concatenate([clustered, near_duplicates, clustered[[5] * 30]]).tolist()


def is_similar(one: list | None, other: list | None) -> bool:
    if (
        one in INVALID_EMBEDDINGS
        or other in INVALID_EMBEDDINGS
        or len(one) != len(other)
    ):
        return False
    norms = math.hypot(*one), math.hypot(*other)
    return sum(a / norms[0] * (b / norms[1]) for a, b in zip(one, other)) >= 0.9


@pytest.mark.parametrize(
    "grid_cost", [0, math.inf], ids=["a grid per block", "all blocks together"]
)
def test_links_match_brute_force_across_cells_and_pages(spark, monkeypatch, grid_cost):
    monkeypatch.setattr("quizcrate.llm.embeddings._ROWS_SENT_PER_PLACE", grid_cost)
    vectors = dict(
        enumerate(
            [
                *generate_clusters(19),
                *INVALID_EMBEDDINGS,
                [1e300, 1e300],
                [1e-300, 1.1e-300],
                [-1.0, -1.0],
                [2.0],
                [3.0],
            ]
        )
    )
    rows = [*vectors.items(), (0, vectors[0]), (None, vectors[0])]
    embeddings = with_clashing_columns(
        create_literal_table(spark, rows, "vec_id long, embedding array<double>")
    )
    result = link_embeddings(
        embeddings, 0.9, block_width=4, page_values=19 * 25, grid_sample=100
    ).collect()
    expected = links_by_brute_force(vectors, is_similar)
    assert sorted(result) == [
        (key, n_links, root, key == root) for key, (n_links, root) in expected.items()
    ]


def test_query_matches_reference_sql(spark, tmp_path):
    embeddings = create_literal_table(
        spark,
        enumerate(generate_clusters(64) + INVALID_EMBEDDINGS),
        "vec_id long, embedding array<float>",
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = run_statement("similar_embeddings", tmp_path, "embeddings")
    assert (
        sorted(queries.similar_embeddings(spark, str(tmp_path)).collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        link_embeddings(
            create_literal_table(spark, [], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )


def test_cell_and_page_pair_assignments_are_not_broadcast(spark, monkeypatch):
    plans = []

    def tally_links_spy(page_pairs, *args):
        page_pairs.collect()
        plans.append(plan_of(page_pairs))
        return tally_links(page_pairs, *args)

    monkeypatch.setattr("quizcrate.llm.embeddings.tally_links", tally_links_spy)
    embeddings = create_literal_table(
        spark, enumerate(generate_clusters(64)), "vec_id long, embedding array<float>"
    )
    link_embeddings(embeddings, page_values=64 * 50)
    broadcast_inputs = re.findall(r"BroadcastExchange\nInput.*", plans[0])
    assert not any(re.search(r"\bid#", columns) for columns in broadcast_inputs)
