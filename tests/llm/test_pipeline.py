from collections import Counter

import corpus_pipeline
from quizcrate.runtime import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents, generate_text


def test_each_stage_processes_previous_stage_output(spark, tokens_of):
    clean = [
        (100 + seed, generate_text(120, 100 + seed), "en", "ab"[seed % 4 == 0])
        for seed in range(40)
    ]
    # Add synthetic low-quality documents and a near-duplicate of the first clean document.
    low_quality = [
        (200 + seed, generate_text(60, seed).replace(" ", "### | "), "en", "a")
        for seed in range(5)
    ]
    rows = [
        *clean,
        *low_quality,
        (300, clean[0][1] + " one more.", "en", "a"),
        *(row for row in EDGE_CASE_ROWS if row[0] != 6),
    ]
    docs, ids_by_stage = create_documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, materialize(stage(spark, docs, ""))
        assert (
            docs.columns == columns
            and docs.filter("score != 'extra' OR kept != 'extra'").isEmpty()
        )
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    clean_ids = {row[0] for row in clean}
    assert ids_by_stage["language"].keys() == {row[0] for row in rows} - {1, 2, 3, 4}
    assert ids_by_stage["quality"].keys() == clean_ids | {7, 8, 300, None}
    assert ids_by_stage["near_duplicates"] == Counter(clean_ids | {7})
    assert (
        ids_by_stage["mixing"].keys() < ids_by_stage["near_duplicates"].keys()
        and ids_by_stage["mixing"][7] == 3
    )

    token_counts = Counter()
    texts = dict(row[:2] for row in rows)
    for piece in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: copies * len(tokens_of(texts[doc_id]))
        for doc_id, copies in ids_by_stage["mixing"].items()
    }


def test_empty_corpus_returns_no_pieces(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
