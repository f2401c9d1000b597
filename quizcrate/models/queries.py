"""Named model queries over a directory of ``<table>.parquet`` files. Each query logs its evaluation report."""

from pyspark.sql import DataFrame, SparkSession

from quizcrate.models import (
    archive_sizes,
    recent_activity,
    render_types,
    segments,
    tag_suggestions,
)
from quizcrate.runtime import new_output_folder
from quizcrate.sources.images import read_assets
from quizcrate.sources.snapshot import read_tables


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each revision to make untagged questions searchable."""
    return tag_suggestions.suggest_tags(read_tables(spark, data_dir)).logged(
        "suggest_tags"
    )


def infer_render_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each challenge's render type, to cover challenges missing from a profile's buckets."""
    return render_types.infer_render_type(read_tables(spark, data_dir)).logged(
        "infer_render_type"
    )


def predict_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each owner is still active, so active owners can be notified and served first."""
    return recent_activity.predict_recent_activity(read_tables(spark, data_dir)).logged(
        "predict_recent_activity"
    )


def predict_archive_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each archive's compressed size from a pilot export, for storage capacity planning."""
    snapshot = read_tables(spark, data_dir)
    output = new_output_folder(spark, "pilot")
    fit_result = archive_sizes.predict_archive_size(
        snapshot, read_assets(spark, data_dir), output
    )
    return fit_result.logged("predict_archive_size")


def owner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retained owners into five segments by the content they created, so each gets relevant advice."""
    return segments.owner_segments(read_tables(spark, data_dir)).logged(
        "owner_segments"
    )
