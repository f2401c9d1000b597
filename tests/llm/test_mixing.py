from collections import Counter

import pytest

from quizcrate.llm import frames
from quizcrate.llm.mixing import (
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
    with_copy_counts,
    with_word_counts,
)
from quizcrate.runtime import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS


def test_excess_from_capped_sources_is_fully_redistributed(spark):
    # With a 1000-word budget, the null source is capped first, and "b" only after receiving part of that excess.
    sizes = [("B", 490), ("a", 300), ("b", 110), ("c", 99), ("d", None), (None, 1)]
    plan = plan_mix(
        create_literal_table(spark, sizes, "source string, size long"),
        cyclic_weights([1, 2, 3]),
    ).collect()
    share = (1000 - 330 - 3) / 4
    expected = {"B": share, "a": 2 * share, "b": 330, "c": share, "d": 0, None: 3}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)


def test_resamples_documents_at_planned_rates_with_or_without_broadcast(
    spark, monkeypatch
):
    documents = spark.range(12_000).selectExpr(
        "id AS doc_id", "if(id < 2000, 'rare', 'hot') AS source", "5 AS size"
    )
    plan = plan_mix(documents, named_weights({"rare": 2, "hot": 3}))
    copies = Counter(row.doc_id for row in mix_documents(documents, plan).collect())
    rare_counts = [copies[i] for i in range(2_000)]
    hot_counts = [copies[i] for i in range(2_000, 12_000)]
    assert (set(rare_counts), set(hot_counts)) == ({2, 3}, {0, 1})
    assert (sum(rare_counts), sum(hot_counts)) == pytest.approx(
        (4_800, 7_200), rel=0.03
    )
    assert (
        Counter(row.doc_id for row in mix_documents(documents, plan, seed=1).collect())
        != copies
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    assert (
        Counter(
            row.doc_id
            for row in mix_documents(documents.repartition(5), plan).collect()
        )
        == copies
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    sized_documents = with_word_counts(odd_documents)
    plan = plan_mix(sized_documents, named_weights({None: 5}, others=1))
    rows = with_copy_counts(sized_documents, plan).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if row["size"] == 0} == {1, 2, 3}
    assert {(row.source_size, row.copies) for row in rows if row.source is None} == {
        (41, 3)
    }
    mixed = mix_documents(odd_documents, plan)
    assert mixed.columns == odd_documents.columns and mixed.count() == sum(
        row.copies for row in rows
    )
    assert (
        mix_documents(
            no_documents, plan_mix(with_word_counts(no_documents), cyclic_weights([1]))
        ).collect()
        == []
    )
