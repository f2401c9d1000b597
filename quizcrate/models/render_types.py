"""Predict the render type of challenges where it is missing or invalid."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    when,
)

from quizcrate.functions.scalars import RENDER_TYPES, in_quarter_sample
from quizcrate.functions.words import distinct_words
from quizcrate.models.fitted import FitResult
from quizcrate.runtime import checkpoint
from quizcrate.sources.snapshot import Snapshot

# Number of hashed features. This keeps the model size fixed regardless of data volume.
_FEATURES = 1 << 16


def infer_render_type(snapshot: Snapshot) -> FitResult:
    """Fit a naive Bayes model and return ``(challenge_id, label, held_out, predicted)`` for every challenge id.

    ``label`` is the render type if all of the challenge's rows have the same valid one. A quarter of the
    challenges are held out from training; the report compares accuracy on them with a majority-class baseline.
    """
    challenges = checkpoint(_build_challenge_features(snapshot))
    is_training = expr("label IS NOT NULL AND NOT held_out")
    label_counts = (
        challenges.filter(is_training)
        .groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
    )
    classes = [row["label"] for row in label_counts.take(len(RENDER_TYPES))]

    if len(classes) > 1:
        featurized = HashingTF(
            inputCol="clues", outputCol="features", numFeatures=_FEATURES
        ).transform(challenges)
        training = featurized.filter(is_training).withColumn(
            "class", array_position(lit(classes), col("label")) - 1
        )
        scored = (
            NaiveBayes(labelCol="class", smoothing=0.1)
            .fit(training)
            .transform(featurized)
        )
        predicted = scored.withColumn(
            "predicted", lit(classes)[col("prediction").cast("int")]
        )
    else:
        predicted = challenges.withColumn(
            "predicted", lit(classes[0] if classes else None).cast("string")
        )

    predictions = predicted.select("challenge_id", "label", "held_out", "predicted")
    report = predictions.filter("label IS NOT NULL AND held_out").agg(
        count("*").alias("n_held_out"),
        expr("avg(int(predicted = label)) AS accuracy"),
        avg(col("label").isin(classes[:1]).cast("int")).alias("baseline_accuracy"),
    )
    return FitResult(predictions, report)


def _build_challenge_features(snapshot: Snapshot) -> DataFrame:
    """Build each challenge's feature tokens (``clues``): title words, owner, and binned size and time per item."""
    item_stats = (
        snapshot["challenge_item"]
        .groupBy(col("challengeId").alias("id"))
        .agg(
            expr("count(*) AS n"),
            expr("(max(createdAt) - min(createdAt)) DIV INTERVAL 1 SECOND AS seconds"),
        )
    )
    valid_type = when(
        col("renderType").isin(*RENDER_TYPES), col("renderType")
    ).otherwise("")
    metadata_tokens = expr(
        "array('owner:' || nvl(owner, ''), 'size:' || floor(2 * log2(1 + zeroifnull(n))),"
        " 'pace:' || nvl(floor(log2(1 + seconds / n)), -1))"
    )
    return (
        snapshot["challenge"]
        .filter("id IS NOT NULL")
        .withColumn("type", valid_type)
        .groupBy("id")
        .agg(
            expr("if(min(type) = max(type), nullif(min(type), ''), NULL) AS label"),
            F.max("title").alias("title"),
            F.max("ownerId").alias("owner"),
        )
        .join(item_stats, "id", "left")
        .select(
            col("id").alias("challenge_id"),
            "label",
            in_quarter_sample("id").alias("held_out"),
            concat(distinct_words("title"), metadata_tokens).alias("clues"),
        )
    )
