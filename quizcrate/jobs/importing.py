"""Import bundles back into tables, as the first step of migrating their content to another system."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from quizcrate.functions.bundle_json import (
    PROFILE_TYPE,
    RECORD_TYPE,
    flatten_profile,
    parse_json_strict,
)
from quizcrate.layout import ITEMS_FILE, METADATA_FILE
from quizcrate.operators.joins import skew_join
from quizcrate.runtime import run_concurrently, scratch_tables, staged_job_settings
from quizcrate.sinks.runs import Run
from quizcrate.sources.archives import image_name, list_archives, read_any_archives
from quizcrate.storage import Location


@dataclass(frozen=True)
class ImportResult:
    """Output tables of an import, each published under its field name. All record the source file in ``archive``."""

    profiles: DataFrame
    records: DataFrame
    images: DataFrame
    quarantine: DataFrame

    def with_profile(self, table: DataFrame, *columns: str) -> DataFrame:
        """Join ``records`` or ``images`` to the owner profiles, replacing ``archive`` with the given columns."""
        # Every row has a profile, but an inner join could broadcast the content, which far exceeds its on-disk size.
        joined = skew_join(
            table, self.profiles.select("archive", *columns), "archive", "left"
        )
        return joined.select(*columns, *table.drop("archive").columns)


def import_bundles(
    spark: SparkSession, archive_folder: Location, output: Location
) -> ImportResult:
    """Load every ZIP archive under ``archive_folder``. No other input is required.

    Each archive is imported in full or rejected. Archives that are corrupt, are missing a JSON file, or fail
    schema validation are listed in the quarantine with their ``problem`` and do not fail the job.
    """
    raw_contents = read_any_archives(
        list_archives(spark, archive_folder), archive_folder
    )
    run = Run.begin(output)
    with staged_job_settings(spark), scratch_tables(spark) as checkpoint:
        contents = checkpoint(_parse_archive_contents(raw_contents))
        archive_status = checkpoint(_validate_archives(contents))
        quarantine = run.publish(
            "quarantine",
            archive_status.filter("problem IS NOT NULL").select("archive", "problem"),
        )
        # The quarantine is normally tiny and Spark knows its size, so the content is filtered without a shuffle.
        valid_contents = skew_join(contents, quarantine, "archive", "left_anti")
        tables = {
            "profiles": archive_status.filter("problem IS NULL").select(
                "archive", *flatten_profile("profile")
            ),
            "records": valid_contents.filter("record IS NOT NULL").select(
                "archive", "record.*"
            ),
            "images": valid_contents.filter("asset_name IS NOT NULL").select(
                "archive", "asset_name", "content"
            ),
        }
        published = run_concurrently(
            spark, *[partial(run.publish, name, df) for name, df in tables.items()]
        )
    return ImportResult(*published, quarantine)


def _parse_archive_contents(raw_contents: DataFrame) -> DataFrame:
    """Parse archive contents into one row per profile, record, image or error."""
    is_items = col("file_name") == ITEMS_FILE
    is_metadata = col("file_name") == METADATA_FILE
    parsed = raw_contents.withColumns(
        {
            "records": when(
                is_items, parse_json_strict("content", f"array<{RECORD_TYPE}>")
            ),
            "profile": when(is_metadata, parse_json_strict("content", PROFILE_TYPE)),
            "asset_name": image_name(),
        }
    )
    has_invalid_items = is_items & expr(
        "records IS NULL OR exists(records, record -> record IS NULL)"
    )
    has_invalid_metadata = is_metadata & isnull("profile.id")
    schema_error = when(
        has_invalid_items | has_invalid_metadata,
        expr("file_name || ' does not fit its schema'"),
    )
    validated = parsed.withColumns(
        {
            "error": coalesce("error", schema_error),
            "content": expr("nvl2(asset_name, content, NULL)"),
        }
    )
    output_cols = ["file_name", "error", "profile", "asset_name", "content"]
    return validated.selectExpr(
        "path AS archive", *output_cols, "explode_outer(records) AS record"
    )


def _validate_archives(contents: DataFrame) -> DataFrame:
    """Return one row per archive with its ``profile`` and its rejection reason, if any, in ``problem``."""
    missing_file_checks = [
        f"if(bool_or(file_name <=> '{name}'), NULL, 'lacks {name}')"
        for name in (ITEMS_FILE, METADATA_FILE)
    ]
    return contents.groupBy("archive").agg(
        expr(f"coalesce(min(error), {', '.join(missing_file_checks)}) AS problem"),
        F.max("profile").alias("profile"),
    )
