import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quizcrate.llm import queries
from quizcrate.llm.language import identify_languages, train_language_model
from tests.helpers import plan_of
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents

ORDER = 3
SAMPLES = {
    "aa": "abracadabra abba cab",
    "bb": "déjà bébé cédé",
    "twin": "abracadabra abba cab",
}


def code_length(training_text: str, text: str) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM escape method C with exclusion."""
    counts, padded = defaultdict(Counter), (" " * ORDER + training_text).encode()
    for pos in range(ORDER, len(padded)):
        for length in range(ORDER + 1):
            counts[padded[pos - length : pos]][padded[pos]] += 1
    bits, padded = 0.0, (" " * ORDER + text).encode()
    for pos in range(ORDER, len(padded)):
        excluded = set()
        for byte_counts in filter(
            None,
            (counts[padded[pos - length : pos]] for length in range(ORDER, -1, -1)),
        ):
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            bits += math.log2(total / byte_counts.get(padded[pos], len(byte_counts)))
            if padded[pos] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def samples(spark):
    return create_documents(
        spark,
        [(doc_id, text, lang) for doc_id, (lang, text) in enumerate(SAMPLES.items())],
    )


@pytest.fixture(scope="module")
def model(samples):
    return train_language_model(samples, ORDER)


@settings(deadline=None)
@given(st.lists(st.text("abcdré z🙂", max_size=12), min_size=1, max_size=4))
def test_code_lengths_match_reference_implementation(model, texts):
    expected = [
        code_length(sample, text) for text in texts for sample in SAMPLES.values()
    ]
    assert model.code_lengths(pa.array(texts)).ravel().tolist() == pytest.approx(
        expected
    )


def test_tie_resolves_to_first_language(model):
    languages, scores, _ = model.predict(pa.array(["abracadabra"]))
    assert (languages[0].as_py(), scores[0].as_py()) == ("aa", pytest.approx(0.5))


def test_pruned_model_probabilities_sum_to_one(samples):
    tree = train_language_model(samples, ORDER, model_grams=45).trees["aa"]
    ngrams = pa.array(
        [int.from_bytes(b"\x01abr" + bytes([byte])) for byte in range(256)]
    ).to_numpy()
    assert sum(len(level.grams) for level in tree.levels) == 15
    assert (2 ** -tree.bits(ngrams)).sum() == pytest.approx(1)


def test_classifies_held_out_documents_without_shuffle(spark, tables):
    result = queries.document_languages(spark, str(tables))
    assert "Exchange" not in plan_of(result)
    rows = (
        result.join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 100


def test_handles_edge_case_rows(odd_documents):
    rows = identify_languages(
        odd_documents, train_language_model(odd_documents)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row["a.b"] for row in rows} == {
        "extra"
    }
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    }
    assert {(row.doc_id, row.lang_pred) for row in rows} >= {
        (5, "de"),
        (6, "en"),
        (None, "en"),
    }


def test_predicts_undetermined_without_training_data(no_documents, odd_documents):
    model = train_language_model(no_documents)
    assert identify_languages(no_documents, model).collect() == []
    assert {
        row.lang_pred for row in identify_languages(odd_documents, model).collect()
    } == {"und"}
