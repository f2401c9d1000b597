"""Predict whether an owner is still active from their historical activity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    date_diff,
    exp,
    expr,
    isnotnull,
    lit,
    to_date,
    when,
)

from quizcrate.functions.scalars import in_quarter_sample, is_after
from quizcrate.models.fitted import FitResult, linear_score
from quizcrate.operators.groups import with_running_totals
from quizcrate.plans.entries import entry_counts, owner_ids
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import checkpoint
from quizcrate.sources.snapshot import Snapshot

# Owner features as of the cutoff, aggregated from daily entry counts; ``age`` is in days before the cutoff.
_FEATURES = {
    "entries": "sum(before)",
    "idle_days": "min(age)",
    "days_known": "max(age)",
    "active_days": "count(age)",
    "active_days_last_quarter": "count_if(age <= 90)",
    "active_days_last_year": "count_if(age <= 365)",
}


def predict_recent_activity(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> FitResult:
    """Score owners with an entry at or before the cutoff as ``(user_id, n_before, active, held_out, probability)``.

    Fits a logistic regression on entries up to the cutoff to predict whether an owner has any entries after it.
    25% of owners are held out from training; the report contains the ROC AUC on that holdout set.
    """
    owner_features = checkpoint(_build_owner_features(snapshot, rules))
    (active_rate,) = owner_features.filter("NOT held_out").agg(avg("label")).first()
    if active_rate in (None, 0, 1):
        scored = owner_features.withColumn(
            "probability", lit(0.5 if active_rate is None else active_rate)
        )
    else:
        assembled = VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform(owner_features)
        model = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4).fit(
            assembled.filter("NOT held_out")
        )
        log_odds = linear_score(_FEATURES, model.coefficients, model.intercept)
        scored = owner_features.withColumn("probability", 1 / (1 + exp(-log_odds)))
    predictions = scored.select(
        "user_id", "n_before", "active", "held_out", "probability"
    )
    return FitResult(predictions, _area_under_curve(predictions.filter("held_out")))


def _build_owner_features(snapshot: Snapshot, rules: ExportRules) -> DataFrame:
    dated_snapshot = snapshot.with_members_where(isnotnull("createdAt"))
    days_before_cutoff = date_diff(
        to_date(lit(rules.recent_after)), to_date("created_at")
    )
    # Entries after the cutoff get a null age to prevent target leakage into the features.
    age = when(~is_after("created_at", rules.recent_after), days_before_cutoff)
    return (
        entry_counts(dated_snapshot, age=age)
        .groupBy("user_id", "age")
        .agg(expr("sum(nvl2(age, n, 0)) AS before"))
        .groupBy("user_id")
        .agg(
            expr("sum(before) AS n_before"),
            expr("bool_or(age IS NULL) AS active"),
            *[
                expr(f"log1p({feature}) AS {name}")
                for name, feature in _FEATURES.items()
            ],
        )
        .filter("n_before > 0")
        .join(owner_ids(snapshot), "user_id")
        .withColumns(
            {
                "held_out": in_quarter_sample("user_id"),
                "label": col("active").cast("double"),
            }
        )
    )


def _area_under_curve(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that an active owner scores above an inactive one, counting ties as half."""
    counts_by_score = predictions.groupBy("probability").agg(
        expr("count_if(active) AS n_active"), expr("count_if(NOT active) AS n_inactive")
    )
    u_statistic = "sum(n_active * (inactive_so_far - n_inactive / 2))"
    return with_running_totals(
        counts_by_score, ["probability"], inactive_so_far="n_inactive"
    ).selectExpr(
        "zeroifnull(sum(n_active)) AS n_active",
        "zeroifnull(sum(n_inactive)) AS n_inactive",
        f"try_divide({u_statistic}, double(sum(n_active)) * sum(n_inactive)) AS area_under_curve",
    )
