"""Suggest tags based on a question's text.

Tags are free-form, so neither tags nor words have a bounded vocabulary, and a dense model would not fit on
one machine. The model is therefore a sparse weight table, trained by aggregation and applied with a join:
each word adds to the score of the tags that are clearly more likely when it is present.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
)

from quizcrate.functions.links import concat_search_text
from quizcrate.functions.scalars import in_quarter_sample
from quizcrate.functions.words import distinct_words
from quizcrate.models.fitted import FitResult
from quizcrate.operators.groups import top_per_group
from quizcrate.operators.joins import skew_join
from quizcrate.plans.tags import revision_labels
from quizcrate.runtime import checkpoint, run_concurrently
from quizcrate.sources.snapshot import Snapshot

# Smoothing pseudocount: P(tag | word) is estimated as if the word occurred this many more times without the tag.
_SHRINKAGE = 3
# Minimum gain, P(tag | word) - P(tag), to keep a word-tag pair. Weaker associations are treated as noise.
_MIN_GAIN = 0.05


def suggest_tags(snapshot: Snapshot, top_k: int = 3) -> FitResult:
    """Return the ``top_k`` tags for every revision id as ``(revision_id, position, tag, score, held_out)``.

    A quarter of the revisions are held out from training. The report compares the top-1 hit rate on them
    with a baseline that always suggests the most frequent tag.
    """
    revisions = (
        snapshot["item_revision"]
        .selectExpr("id AS revision_id", "*")
        .filter("id IS NOT NULL")
    )
    words_expr = distinct_words(
        concat_search_text("title", "itemDoc", "explanationDoc")
    )
    documents, labels = run_concurrently(
        snapshot.spark,
        lambda: checkpoint(
            revisions.groupBy("revision_id").agg(F.max(words_expr).alias("words"))
        ),
        lambda: checkpoint(revision_labels(snapshot)),
    )
    is_held_out = in_quarter_sample("revision_id")
    train_labels = labels.filter(~is_held_out)
    words = documents.select("revision_id", explode("words").alias("word"))
    tag_counts = train_labels.groupBy("tag").agg(count("*").alias("n_tag"))
    popular_tags = [
        row["tag"] for row in tag_counts.orderBy(desc("n_tag"), "tag").take(top_k)
    ]

    word_scores = skew_join(
        words, _fit_word_tag_weights(words, train_labels, tag_counts), "word"
    ).select("revision_id", "tag", "vote")
    # Give the most frequent tags a tiny default score, so revisions with no known words still get suggestions.
    fallback = documents.select(
        "revision_id", posexplode(lit(popular_tags).cast("array<string>"))
    )
    scores = (
        word_scores.union(fallback.selectExpr("revision_id", "col", "1e-6 / (pos + 1)"))
        .groupBy("revision_id", "tag")
        .agg(F.round(F.sum("vote"), 9).alias("score"))
    )
    top_tags = top_per_group(scores, "revision_id", [desc("score"), "tag"], top_k)
    suggestions = checkpoint(
        top_tags.select(
            "revision_id", "position", "tag", "score", is_held_out.alias("held_out")
        )
    )
    return FitResult(
        suggestions,
        _evaluate_suggestions(
            suggestions, labels.filter(is_held_out), popular_tags[:1]
        ),
    )


def _fit_word_tag_weights(
    words: DataFrame, train_labels: DataFrame, tag_counts: DataFrame
) -> DataFrame:
    """Return ``(word, tag, vote)``. ``vote`` is the squared gain, so one predictive word outweighs many weak ones."""
    train_ids = train_labels.select("revision_id").distinct()
    word_counts = (
        words.join(train_ids, "revision_id")
        .groupBy("word")
        .agg(count("*").alias("n_word"))
    )
    cooccurrences = (
        words.join(train_labels, "revision_id").groupBy("word", "tag").count()
    )
    gain = expr(
        f"count / (n_word + {_SHRINKAGE}) - n_tag / {max(train_ids.count(), 1)}"
    )
    pair_stats = skew_join(
        skew_join(cooccurrences, word_counts, "word"), tag_counts, "tag"
    )
    return pair_stats.filter(gain >= _MIN_GAIN).select(
        "word", "tag", (gain * gain).alias("vote")
    )


def _evaluate_suggestions(
    suggestions: DataFrame, test_labels: DataFrame, baseline_tags: list[str]
) -> DataFrame:
    top_suggestions = suggestions.filter("position = 1").selectExpr(
        "revision_id", "tag AS suggested"
    )
    n_held_out = countDistinct("revision_id")
    return test_labels.join(top_suggestions, "revision_id").agg(
        n_held_out.alias("n_held_out"),
        try_divide(count_if(col("tag") == col("suggested")), n_held_out).alias(
            "hit_rate"
        ),
        try_divide(count_if(col("tag").isin(baseline_tags)), n_held_out).alias(
            "baseline_hit_rate"
        ),
    )
