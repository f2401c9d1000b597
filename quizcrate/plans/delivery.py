"""Bundle delivery planning: owner validation, output paths, export order and recipient addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, sha2, when

from quizcrate.functions.accounts import format_path, usable_address, username_fault
from quizcrate.layout import ARCHIVE_PATH, FOLDER_PATH
from quizcrate.operators.groups import (
    top_per_group,
    with_group_totals,
    with_running_totals,
)
from quizcrate.plans.contents import with_size_forecast
from quizcrate.plans.profiles import PROFILE_COLUMNS, owner_profiles
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import checkpoint
from quizcrate.sources.snapshot import Snapshot


def validate_owners(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return qualified owners' profiles with ``status``: ``ok``, or why the username is not a valid bundle name.

    Usernames come from the source data and are used in paths, so nothing is written for an owner who fails validation.
    If qualified owners share a username, all of them are rejected. The result is cheap to read more than once.
    """
    profiles = checkpoint(owner_profiles(snapshot, rules))
    status = coalesce(
        username_fault("username"), expr("if(namesakes > 1, 'shared', 'ok')")
    )
    profiles_with_counts = with_group_totals(
        profiles, "username", count("*").alias("namesakes")
    )
    return profiles_with_counts.select(*PROFILE_COLUMNS, status.alias("status"))


def exported_owners(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the profiles of qualified owners with a valid username."""
    return validate_owners(snapshot, rules).filter("status = 'ok'").drop("status")


def bundle_paths(snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Return each qualified owner's status, with folder and archive paths if the status is ``ok``."""
    valid_username = expr("if(status = 'ok', username, NULL)")
    return validate_owners(snapshot, rules).select(
        "user_id",
        "username",
        "status",
        format_path(FOLDER_PATH, valid_username).alias("folder"),
        format_path(ARCHIVE_PATH, valid_username).alias("archive"),
    )


def delivery_list(snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Return each archive's recipient: the contact address if valid, else the sign-in address, else null.

    ``n_archives`` is the number of archives that the address will receive.
    """
    recipients = (
        exported_owners(snapshot, rules)
        .withColumns(
            {column: usable_address(column) for column in ("email", "google_email")}
        )
        .selectExpr(
            "user_id",
            "username",
            "coalesce(email, google_email) AS address",
            "nvl2(email, 'email', nvl2(google_email, 'googleEmail', 'none')) AS address_source",
        )
        .withColumn("archive", format_path(ARCHIVE_PATH, "username"))
    )
    recipients_with_counts = with_group_totals(
        recipients, "address", count("*").alias("n_archives")
    )
    return recipients_with_counts.select(*recipients.columns, "n_archives").fillna(
        {"n_archives": 0}
    )


def export_wave_plan(
    snapshot: Snapshot,
    assets: DataFrame,
    rules: ExportRules = DEFAULT_RULES,
    n_waves: int = 10,
) -> DataFrame:
    """Split exported owners into ``n_waves`` batches of roughly equal byte size, highest recent activity first.

    An owner is never split across waves, so a very large one may leave a wave empty.
    """
    bundle_sizes = with_size_forecast(
        checkpoint(exported_owners(snapshot, rules)), snapshot, assets, rules
    )
    queue = with_running_totals(
        bundle_sizes.select("user_id", "recent_items", "all_items", "total_bytes"),
        [desc("recent_items"), desc("all_items"), "user_id"],
        position=lit(1),
        bytes_so_far="total_bytes",
    ).selectExpr(
        "user_id",
        "position",
        "total_bytes",
        "bytes_so_far - total_bytes AS bytes_before",
    )
    (export_bytes,) = queue.agg(F.sum("total_bytes")).first()
    wave_index_expr = (
        f"CAST(bytes_before AS decimal(20, 0)) * {n_waves:d} DIV {export_bytes or 1}"
    )
    return queue.selectExpr("*", f"int(1 + {wave_index_expr}) AS wave")


def review_sample(
    snapshot: Snapshot,
    rules: ExportRules = DEFAULT_RULES,
    samples_per_band: int = 20,
    small_max_items: int = 50,
    medium_max_items: int = 500,
) -> DataFrame:
    """Return a deterministic, hash-based stratified sample of small, medium and large bundles for manual review."""
    size = col("all_items")
    band = (
        when(size <= small_max_items, "small")
        .when(size <= medium_max_items, "medium")
        .otherwise("large")
    )
    stratified_df = exported_owners(snapshot, rules).select(
        "user_id",
        band.alias("band"),
        "all_items",
        format_path(ARCHIVE_PATH, "username").alias("archive"),
    )
    band_counts = stratified_df.groupBy("band").agg(count("*").alias("band_owners"))
    sample_df = top_per_group(
        stratified_df, "band", [sha2("user_id", 256)], samples_per_band
    )
    return sample_df.join(band_counts, "band").select(
        *stratified_df.columns, "band_owners"
    )
