"""Write jobs exposed as named queries over a folder of ``<table>.parquet`` files.

Each query writes to a new folder under ``spark.checkpoint.dir`` and returns a DataFrame describing its output.
"""

from pyspark.sql import DataFrame, SparkSession

from quizcrate.jobs import (
    blocks,
    cleaning,
    documents,
    erasure,
    folders,
    messages,
    publishing,
    volumes,
)
from quizcrate.layout import ARCHIVES_ONLY
from quizcrate.plans import delivery, entries, profiles
from quizcrate.runtime import new_output_folder
from quizcrate.sources.images import read_assets
from quizcrate.sources.snapshot import read_tables


def render_bundle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each exported owner's questions as ``.docx`` documents and list the documents written."""
    output = new_output_folder(spark, "documents")
    return documents.render_bundle_documents(
        read_tables(spark, data_dir), read_assets(spark, data_dir), output
    )


def delivery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mailing list: each archive's delivery address, plus the unreachable owners."""
    return publishing.publish_delivery_list(
        read_tables(spark, data_dir), new_output_folder(spark, "delivery")
    )


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot with unique ids and valid foreign keys, and count each table's rows by outcome."""
    return cleaning.clean_snapshot(
        read_tables(spark, data_dir), new_output_folder(spark, "clean")
    )


def publish_question_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish questions and explanations as typed blocks, and quarantine documents that do not parse into blocks."""
    output = new_output_folder(spark, "blocks")
    return blocks.publish_question_blocks(read_tables(spark, data_dir), output).drop(
        "block_json"
    )


def erase_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot and image store that exclude owners with no recent entry, and count the rows removed."""
    snapshot = read_tables(spark, data_dir)
    output = new_output_folder(spark, "erasure")
    inactive_owners = entries.owner_ids(snapshot).join(
        profiles.recent_counts(snapshot), "user_id", "left_anti"
    )
    return erasure.erase_owners(
        snapshot, read_assets(spark, data_dir), inactive_owners, output
    )
