import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from quizcrate.llm.queries import TOKENIZER_FILE
from quizcrate.llm.tokens import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return create_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return create_documents(spark, [])


@pytest.fixture(scope="session")
def tables(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE, end_id=2)


@pytest.fixture(scope="session")
def tokens_of():
    """Return a reference encoder that tokenizes the full text directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
