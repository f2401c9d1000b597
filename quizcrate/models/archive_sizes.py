"""Predict compressed archive sizes from a pilot export."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lit

from quizcrate.functions.scalars import in_quarter_sample
from quizcrate.jobs.packing import packing
from quizcrate.layout import ARCHIVES_ONLY
from quizcrate.models.fitted import FitResult, linear_score
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import checkpoint
from quizcrate.sources.images import ImageStore
from quizcrate.sources.snapshot import Snapshot
from quizcrate.storage import Location

# Duplicates of a revision compress to almost nothing, so its bytes are counted once. Long documents
# compress much better than short ones, so bytes beyond this threshold are a separate feature.
_SHORT_RECORD_BYTES = 1000
_FEATURES = [
    "total_bytes",
    "n_records",
    "short_bytes",
    "long_bytes",
    "n_images",
    "image_bytes",
]
# L2 regularization strength, expressed as an equivalent number of pilot owners.
_RIDGE_PENALTY = 0.05


def predict_archive_size(
    snapshot: Snapshot,
    assets: ImageStore,
    output: Location,
    rules: ExportRules = DEFAULT_RULES,
) -> FitResult:
    """Predict each exported owner's archive size as ``(user_id, pilot, total_bytes, predicted_bytes)``.

    Writes archives for a deterministic 25% pilot sample of owners to ``output``, then fits a linear model to their
    sizes using features available before compression. The report contains the median relative error on the pilot.
    """
    with packing(snapshot, output, rules, ARCHIVES_ONLY) as packer:
        contents = packer.gather(assets)
        bundles = packer.stash(
            contents.bundles.withColumn("pilot", in_quarter_sample("user_id"))
        )
        write_results = packer.write(packer.restrict(contents, bundles.filter("pilot")))
        distinct_bytes = _sum_distinct_record_bytes(contents.records)
        bundle_stats = bundles.join(distinct_bytes, "bundle_id", "left").join(
            write_results, "bundle", "left"
        )
        sizes = checkpoint(
            bundle_stats.select("user_id", "pilot", "n_bytes", *_FEATURES).fillna(0)
        )

    predictions = with_predicted_bytes(sizes)
    report = predictions.filter("pilot").selectExpr(
        "count(*) AS n_pilot",
        "percentile_approx(abs(predicted_bytes / n_bytes - 1), 0.5) AS median_relative_error",
    )
    return FitResult(
        predictions.select("user_id", "pilot", "total_bytes", "predicted_bytes"), report
    )


def _sum_distinct_record_bytes(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("bundle_id", "source", "body_digest")
        .agg(F.min("json_bytes").alias("size"))
        .groupBy("bundle_id")
        .agg(
            expr(f"sum(least(size, {_SHORT_RECORD_BYTES})) AS short_bytes"),
            expr(f"sum(greatest(size - {_SHORT_RECORD_BYTES}, 0)) AS long_bytes"),
        )
    )


def with_predicted_bytes(sizes: DataFrame) -> DataFrame:
    """Add ``predicted_bytes`` using the pilot's median compression ratio plus a ridge regression on the residuals.

    Regularization keeps predictions closer to the ratio baseline for smaller pilots. The fit minimizes relative error
    so that a few very large archives do not dominate. If the pilot is empty, no compression is assumed.
    """
    pilot = sizes.filter("pilot")
    summary_exprs = [
        "count(*)",
        "percentile_approx(n_bytes / total_bytes, 0.5)",
        "double(min(n_bytes))",
    ]
    n_pilot, median_ratio, min_bytes = pilot.selectExpr(*summary_exprs).first()
    if not n_pilot:
        return sizes.withColumn("predicted_bytes", col("total_bytes").cast("double"))
    baseline = col("total_bytes") * median_ratio
    terms = [
        term / col("n_bytes")
        for term in (lit(1), *map(col, _FEATURES), col("n_bytes") - baseline)
    ]
    moments = np.array(
        pilot.agg(*[array(*[F.sum(a * b) for b in terms]) for a in terms[:-1]]).first()
    )
    gram = moments[:, :-1]
    residual_moments = moments[:, -1]
    penalty = np.where(
        gram.diagonal() > 0, _RIDGE_PENALTY * gram.diagonal() / n_pilot, 1
    )
    intercept, *coefficients = np.linalg.solve(
        gram + np.diag(penalty), residual_moments
    ).tolist()
    predicted = baseline + linear_score(_FEATURES, coefficients, intercept)
    return sizes.withColumn("predicted_bytes", greatest(predicted, lit(min_bytes / 2)))
