"""Recompute holdout metrics from model predictions and check that holdout labels do not leak into training."""

import hashlib
import math
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from quizcrate.functions.scalars import in_quarter_sample
from quizcrate.models.archive_sizes import predict_archive_size, with_predicted_bytes
from quizcrate.models.recent_activity import predict_recent_activity
from quizcrate.models.render_types import infer_render_type
from quizcrate.models.segments import SHARE_COLUMNS, owner_segments
from quizcrate.models.tag_suggestions import suggest_tags
from quizcrate.statements import build_statement


def is_held_out(key):
    return hashlib.sha256(key.encode()).hexdigest()[0] in "0123"


def split_labels(bank):
    labels = {
        row["revision_id"]: set(row["tags"]) - {None}
        for row in bank.rows(build_statement("revision_tags"))
    }
    train_counts = Counter(
        tag
        for revision, tags in labels.items()
        if not is_held_out(revision)
        for tag in tags
    )
    return {
        revision: tags
        for revision, tags in labels.items()
        if tags and is_held_out(revision)
    }, train_counts


def test_tag_suggestions_beat_most_frequent_tag_baseline(sample_bank):
    fitted = suggest_tags(sample_bank.snapshot)
    top_tags = dict(
        fitted.predictions.where("position = 1").select("revision_id", "tag").collect()
    )
    holdout_labels, train_counts = split_labels(sample_bank)
    hit_rate = mean(
        top_tags[revision] in tags for revision, tags in holdout_labels.items()
    )
    baseline = mean(
        train_counts.most_common(1)[0][0] in tags for tags in holdout_labels.values()
    )
    assert hit_rate >= baseline + 0.2
    assert tuple(fitted.report.first()) == pytest.approx(
        (len(holdout_labels), hit_rate, baseline)
    )


def test_every_revision_gets_three_training_tags_without_label_leakage(dirty_bank):
    rows = sorted(suggest_tags(dirty_bank.snapshot).predictions.collect())
    by_revision, (_, train_counts) = defaultdict(list), split_labels(dirty_bank)
    for row in rows:
        by_revision[row.revision_id].append(row)
        assert row.tag in train_counts and row.held_out == is_held_out(row.revision_id)
    assert by_revision.keys() == set(
        dirty_bank.table("item_revision")["id"].to_pylist()
    ) - {None}
    for best, second, third in by_revision.values():
        assert (
            len({best.tag, second.tag, third.tag}) == 3
            and math.inf > best.score >= second.score >= third.score
        )

    train_df = dirty_bank.snapshot["item_tag_mapping"].where(
        ~in_quarter_sample("itemRevisionId")
    )
    assert (
        sorted(
            suggest_tags(
                dirty_bank.snapshot.with_tables(item_tag_mapping=train_df)
            ).predictions.collect()
        )
        == rows
    )


def test_no_tags_are_suggested_without_labels(small_bank):
    unlabelled = small_bank.snapshot.with_tables(
        item_tag=small_bank.snapshot["item_tag"].limit(0)
    )
    assert suggest_tags(unlabelled).predictions.isEmpty()


def test_render_type_model_beats_majority_baseline_without_label_leakage(sample_bank):
    fitted = infer_render_type(sample_bank.snapshot)
    rows = fitted.predictions.collect()
    majority_class = Counter(
        row.label for row in rows if row.label and not row.held_out
    ).most_common(1)[0][0]
    holdout = [row for row in rows if row.label and is_held_out(row.challenge_id)]
    accuracy = mean(r.predicted == r.label for r in holdout)
    baseline = mean(r.label == majority_class for r in holdout)
    assert accuracy >= baseline + 0.1
    assert tuple(fitted.report.first()) == pytest.approx(
        (len(holdout), accuracy, baseline)
    )

    corrupted_label = when(in_quarter_sample("id"), "VIDEO").otherwise(
        col("renderType")
    )
    snapshot = sample_bank.snapshot
    corrupted_snapshot = snapshot.with_tables(
        challenge=snapshot["challenge"].withColumn("renderType", corrupted_label)
    )
    refit_predictions = infer_render_type(corrupted_snapshot).predictions.select(
        "challenge_id", "predicted"
    )
    assert dict(refit_predictions.collect()) == {
        row.challenge_id: row.predicted for row in rows
    }


def test_render_type_labels_require_consistent_rows(dirty_bank):
    predictions = infer_render_type(dirty_bank.snapshot).predictions
    assert {row.predicted for row in predictions.collect()} <= {
        "ASSESSMENT",
        "LIVE",
        "VIDEO",
    }
    dirty_bank.assert_matches(
        predictions.select("challenge_id", "label"),
        """SELECT id AS challenge_id, if(count(DISTINCT coalesce(renderType, '')) = 1
                  AND min(renderType) IN ('ASSESSMENT', 'LIVE', 'VIDEO'), min(renderType), NULL) AS label
           FROM challenge WHERE id IS NOT NULL GROUP BY id""",
    )


@pytest.mark.parametrize("only_type", [None, "LIVE"])
def test_render_type_model_handles_fewer_than_two_classes(small_bank, only_type):
    challenges = small_bank.snapshot["challenge"].withColumn(
        "renderType", lit(only_type).cast("string")
    )
    predictions = infer_render_type(
        small_bank.snapshot.with_tables(challenge=challenges)
    ).predictions
    assert [row.predicted for row in predictions.collect()] == [only_type] * 5


def test_recent_activity_model_meets_auc_threshold(large_bank):
    fitted = predict_recent_activity(large_bank.snapshot)
    holdout = [row for row in fitted.predictions.collect() if is_held_out(row.user_id)]
    active, inactive = (
        [row.probability for row in holdout if row.active == flag]
        for flag in (True, False)
    )
    auc = mean((a > b) + (a == b) / 2 for a in active for b in inactive)
    assert auc >= 0.68
    assert tuple(fitted.report.first()) == pytest.approx(
        (len(active), len(inactive), auc)
    )


def test_recent_activity_model_ignores_holdout_activity_after_cutoff(dirty_bank):
    snapshot = dirty_bank.snapshot
    predictions = predict_recent_activity(snapshot).predictions
    dirty_bank.assert_matches(
        predictions.where("probability BETWEEN 0 AND 1").select(
            "user_id", "n_before", "active"
        ),
        f"""SELECT user_id, count(created_at) FILTER (NOT recent) AS n_before, bool_or(recent) AS active
            FROM ({build_statement("entries")}) SEMI JOIN app_user ON id = user_id GROUP BY user_id HAVING n_before > 0""",
    )
    pools = (
        snapshot["app_user"]
        .where(in_quarter_sample("id"))
        .selectExpr("'new' || id AS id", "id AS ownerId", "''")
    )
    items = pools.selectExpr(
        "id", "id AS poolId", "TIMESTAMP_NTZ '2023-10-01 00:00:01'"
    )
    updated_snapshot = snapshot.with_tables(
        pool=snapshot["pool"].union(pools), item=snapshot["item"].union(items)
    )
    refit_predictions = predict_recent_activity(updated_snapshot).predictions.select(
        "user_id", "probability"
    )
    assert dict(refit_predictions.collect()) == pytest.approx(
        dict(predictions.select("user_id", "probability").collect())
    )


@pytest.mark.parametrize("n_pilot, tolerance", [(1, 1.0), (19, 0.05), (20, 0.05)])
def test_regression_error_is_within_tolerance_across_pilot_sizes(
    spark, n_pilot, tolerance
):
    sizes = spark.range(60).selectExpr(
        f"id < {n_pilot} AS pilot",
        "9000 + id % 7 * 4000 AS short_bytes",
        "1000 + id % 5 * 3000 AS image_bytes",
    )
    totals = (
        "short_bytes + image_bytes AS total_bytes",
        "short_bytes DIV 10 + image_bytes AS n_bytes",
    )
    df = with_predicted_bytes(
        sizes.selectExpr(
            "*", *totals, "9 AS n_records", "0 AS long_bytes", "1 AS n_images"
        )
    )
    assert (
        median(abs(row.predicted_bytes / row.n_bytes - 1) for row in df.collect())
        < tolerance
    )


def test_archive_size_falls_back_to_uncompressed_size_without_pilot(
    small_bank, tmp_path
):
    snapshot = small_bank.snapshot.with_tables(
        app_user=small_bank.snapshot["app_user"].where(~in_quarter_sample("id"))
    )
    rows = predict_archive_size(
        snapshot, small_bank.assets, tmp_path
    ).predictions.collect()
    assert rows and all(row.predicted_bytes == row.total_bytes for row in rows)


def test_segments_explain_most_of_the_variance(sample_bank):
    fitted = owner_segments(sample_bank.snapshot)
    owners = fitted.predictions.toPandas()
    points = owners[SHARE_COLUMNS]
    centroids = owners.groupby("segment")[SHARE_COLUMNS].transform("mean")
    assert set(owners["segment"]) <= set(range(5))
    assert np.allclose(owners["distance"], np.linalg.norm(points - centroids, axis=1))
    assert (owners["distance"] ** 2).sum() <= 0.45 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()
    assert dict(fitted.report.select("segment", "n_owners").collect()) == Counter(
        owners["segment"]
    )


@pytest.mark.parametrize("owners", [["u5"], ["u1", "u3", "u5"]])
def test_fewer_owners_than_segments(small_bank, owners):
    snapshot = small_bank.snapshot.with_tables(
        app_user=small_bank.snapshot["app_user"].where(col("id").isin(owners))
    )
    assert [row.distance for row in owner_segments(snapshot).predictions.collect()] == [
        0
    ] * len(owners)
