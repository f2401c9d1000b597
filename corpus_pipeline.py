"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last return
rows of ``docs`` unchanged. The last returns the position of each document chunk in the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from quizcrate.llm import jaccard, language, mixing, packing, quality
from quizcrate.llm.queries import (
    PACKED_TOKENS,
    PACKING_END_ID,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
)
from quizcrate.llm.tokens import Vocabulary
from quizcrate.runtime import materialize, scratch_tables

MIN_LANGUAGE_SCORE = 0.65


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select the text and the full row as a struct, so derived columns cannot overwrite columns of ``docs``."""
    return docs.select("text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to one of the corpus's labelled languages."""
    predictions = language.identify_languages(
        _select_text_and_row(docs), language.train_language_model(docs)
    )
    is_known = (col("lang_pred") != language.UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by a weighted vote of quality rules. Computing metrics twice avoids persisting or shuffling the text."""
    metrics_df = quality.with_text_metrics(_select_text_and_row(docs))
    return (
        quality.score_quality(metrics_df, quality.fit_vote_model(metrics_df))
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the lowest id in each cluster."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Repeated documents keep their id."""
    plan = mixing.plan_mix(
        mixing.with_word_counts(docs), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    return mixing.mix_documents(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and pack the resulting chunks into sequences."""
    chunks = packing.split_into_pieces(
        docs, Vocabulary.load(TOKENIZER_FILE, PACKING_END_ID), PACKED_TOKENS
    )
    return packing.assign_pieces_to_sequences(chunks, PACKED_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``, through Parquet tables on shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
