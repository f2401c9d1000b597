"""Cluster owners by how they used the service."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import avg, broadcast, count, lit

from quizcrate.models.fitted import FitResult
from quizcrate.plans.profiles import owner_profiles
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import checkpoint, run_concurrently
from quizcrate.sources.snapshot import Snapshot

_KINDS = ["pool", "assessment", "live", "video", "recent"]
SHARE_COLUMNS = [f"{kind}_share" for kind in _KINDS]


def owner_segments(
    snapshot: Snapshot,
    rules: ExportRules = DEFAULT_RULES,
    n_segments: int = 5,
    n_init: int = 3,
) -> FitResult:
    """Return each qualified owner's content shares, k-means ``segment``, and ``distance`` to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` runs is used. The report
    gives each segment's size and centroid.
    """
    share_exprs = [f"{kind}_items / all_items AS {kind}_share" for kind in _KINDS]
    features = checkpoint(
        owner_profiles(snapshot, rules).selectExpr("user_id", *share_exprs)
    )
    if features.isEmpty():
        assignments = features.withColumn("segment", lit(0))
    else:
        vectors = VectorAssembler(
            inputCols=SHARE_COLUMNS, outputCol="features"
        ).transform(features)
        # The row solver handles fewer distinct points than clusters; the block solver does not.
        k_means = KMeans(k=n_segments, tol=0.005, solver="row", predictionCol="segment")
        fit_jobs = [
            partial(k_means.copy().setSeed(seed).fit, vectors) for seed in range(n_init)
        ]
        best_model = min(
            run_concurrently(snapshot.spark, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        assignments = best_model.transform(vectors)

    centroids = assignments.groupBy("segment").agg(
        count("*").alias("n_owners"),
        *[avg(share).alias(f"mean_{share}") for share in SHARE_COLUMNS],
    )
    distance = (
        "sqrt("
        + " + ".join(f"pow({share} - mean_{share}, 2)" for share in SHARE_COLUMNS)
        + ") AS distance"
    )
    # There is only one row per segment, so the centroids are safe to broadcast.
    predictions = assignments.join(broadcast(centroids), "segment").selectExpr(
        "user_id", *SHARE_COLUMNS, "segment", distance
    )
    return FitResult(predictions, centroids)
