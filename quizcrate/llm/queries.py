"""Corpus operators with production settings. Each query reads a directory of ``<table>.parquet`` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quizcrate.llm import (
    embeddings,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    sharding,
    training_order,
)
from quizcrate.llm.tokens import Vocabulary
from quizcrate.runtime import materialize, new_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
PACKING_END_ID = 2
PACKED_TOKENS = 1024
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 40


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout of the documents, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels outside the holdout set."""
    documents = _read_table(spark, data_dir)
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "bits_per_byte"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards of token ids and return the index of sequence locations."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, END_OF_TEXT_ID)
    output = new_output_folder(spark, "training-shards")
    return training_order.write_training_order(
        _read_table(spark, data_dir), vocabulary, output, key="epoch-0"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, co-locating identical texts."""
    assignments = sharding.shard_evenly(_read_table(spark, data_dir), N_SHARDS)
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, its probability of being good prose, and whether to keep it."""
    metrics = materialize(
        quality.with_text_metrics(
            _read_table(spark, data_dir).select("doc_id", "text")
        ).drop("text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = quality.score_quality(metrics, quality.fit_vote_model(metrics))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard.jaccard_join(
        _read_table(spark, data_dir), shingle_words=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 1024 tokens and return each piece's position."""
    pieces = packing.split_into_pieces(
        _read_table(spark, data_dir),
        Vocabulary.load(TOKENIZER_FILE, PACKING_END_ID),
        PACKED_TOKENS,
    )
    return packing.assign_pieces_to_sequences(pieces, PACKED_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with cyclic source weights of 1, 2, 3."""
    word_counts = materialize(
        mixing.with_word_counts(_read_table(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mixed = mixing.with_copy_counts(
        word_counts, mixing.plan_mix(word_counts, mixing.cyclic_weights(SOURCE_WEIGHTS))
    )
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, cluster and deduplication flag at a cosine similarity of at least 0.9."""
    return embeddings.link_embeddings(
        _read_table(spark, data_dir, "embeddings"), threshold=0.9
    )
