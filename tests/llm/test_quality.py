import random
import re
from collections import Counter

import pytest

from quizcrate.llm import queries
from quizcrate.llm.quality import Rule, fit_vote_model, score_quality, with_text_metrics
from quizcrate.runtime import create_literal_table
from tests.helpers import plan_of
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents, generate_text


def compute_text_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def run_quality_pipeline(documents):
    metrics_df = with_text_metrics(documents)
    return score_quality(metrics_df, fit_vote_model(metrics_df))


def test_text_metrics_match_brute_force(spark):
    rng, parts = random.Random(0), ["a ", "a ", "a ", "a\n", "É🙂\t", "#<\r\n", "\n"]
    texts = ["".join(rng.choices(parts, k=length)) for length in range(120)] + [
        "x " * 8,
        "x " * 9,
    ]
    rows = with_text_metrics(
        create_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    assert sum(0 < row.n_repeat_words < row.n_words for row in rows) > 20
    for row in rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual == compute_text_counts(row.text or "")


def test_vote_model_recovers_accuracies_without_labels_and_overrides_majority(spark):
    rng = random.Random(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.6, "d": 0.6, "e": 0.55}
    labels = [rng.random() < 0.7 for _ in range(20_000)]
    votes = [
        tuple(label == (rng.random() < accuracy) for accuracy in accuracies.values())
        for label in labels
    ]
    votes_df = create_literal_table(
        spark, votes, ", ".join(f"{name} boolean" for name in accuracies)
    )
    model = fit_vote_model(
        votes_df, [Rule(name, f"NOT {name}", name) for name in accuracies]
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert (
        votes_df.filter("a AND b AND NOT (c OR d OR e)")
        .select(model.probability())
        .first()[0]
        > 0.9
    )


def test_predictions_agree_with_held_out_labels(spark, tables):
    labels_df = spark.read.parquet(f"{tables}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    rows = (
        queries.document_quality(spark, str(tables)).join(labels_df, "doc_id").collect()
    )
    confusion_matrix = Counter(
        (row.good, row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False] > 1
    assert not any(row.kept for row in rows if row.base_failed)


def test_keeps_all_clean_documents_without_python_udfs_or_shuffle(spark):
    texts = [
        generate_text(60, seed) + "\nand a last line with no stop" * (seed % 2)
        for seed in range(40)
    ]
    accepted_df = run_quality_pipeline(
        create_documents(spark, enumerate(texts))
    ).filter("kept")
    assert not re.search("Python|Arrow|Exchange", plan_of(accepted_df))
    assert accepted_df.count() == len(texts)


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    rows = run_quality_pipeline(odd_documents).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert Counter(row.doc_id for row in rows if row.kept) == {
        6: 1,
        7: 2,
        8: 1,
        None: 1,
    }
    assert run_quality_pipeline(no_documents).collect() == []
