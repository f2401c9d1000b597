"""Extract, rewrite and audit the links in all revisions of the question bank, exported or not."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    countDistinct,
    explode,
    expr,
    lower,
    posexplode,
    sha,
    size,
)

from quizcrate.functions.links import (
    extract_image_names,
    extract_image_urls,
    extract_link_hosts,
    extract_image_names_lenient,
    name_from_url,
    rewrite_image_links,
    concat_search_text,
)
from quizcrate.layout import IMAGE_FOLDER
from quizcrate.operators.joins import skew_join
from quizcrate.plans.contents import with_asset_metadata
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.sources.snapshot import Snapshot

_TEXT_FIELDS = ["title", "itemDoc", "explanationDoc"]


def _revision_texts(snapshot: Snapshot) -> DataFrame:
    """Return each revision row with its text fields concatenated into ``text``."""
    df = snapshot["item_revision"].selectExpr("id AS revision_id", *_TEXT_FIELDS)
    return df.withColumn("text", concat_search_text(*_TEXT_FIELDS))


def extract_asset_urls(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per image link, with the revision, the field and the link's position in that field."""
    stack_args = ", ".join(f"'{field}', {field}" for field in _TEXT_FIELDS)
    return (
        snapshot["item_revision"]
        .selectExpr(
            "id AS revision_id",
            f"stack({len(_TEXT_FIELDS)}, {stack_args}) AS (field, text)",
        )
        .select(
            "revision_id",
            "field",
            posexplode(extract_image_urls("text", rules.link_prefix)).alias(
                "index", "url"
            ),
        )
        .selectExpr("revision_id", "field", "index + 1 AS ordinal", "url")
        .withColumn("asset_name", name_from_url("url", rules.link_prefix))
    )


def rewrite_asset_links(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return every revision row, with links to stored images rewritten to ``images/<name>`` inside the bundle.

    Rows have no reliable key, so the missing images to skip are looked up per distinct list of linked names.
    Rows without links pass through with no shuffle.
    """
    prefix = rules.link_prefix
    revisions_df = _revision_texts(snapshot)
    has_link_prefix = col("text").contains(prefix)
    candidates = revisions_df.filter(has_link_prefix).withColumn(
        "names", extract_image_names("text", prefix)
    )
    candidates = candidates.withColumn(
        "list_key", sha(concat_search_text("names"))
    ).drop("text")

    linked_assets = candidates.select(
        "list_key", explode(array_distinct("names")).alias("asset_name")
    )
    missing_assets = (
        with_asset_metadata(linked_assets, assets)
        .filter("NOT stored")
        .groupBy("list_key")
        .agg(collect_set("asset_name").alias("leave"))
    )
    rewritten_df = (
        skew_join(candidates, missing_assets, "list_key", "left")
        .withColumns(
            {
                field: rewrite_image_links(field, prefix, IMAGE_FOLDER, "leave")
                for field in _TEXT_FIELDS
            }
        )
        .withColumn(
            "n_left",
            expr("bigint(size(filter(names, name -> array_contains(leave, name))))"),
        )
        .selectExpr("revision_id", *_TEXT_FIELDS, "size(names) - n_left", "n_left")
    )
    unchanged_df = revisions_df.filter(~has_link_prefix).selectExpr(
        "revision_id", *_TEXT_FIELDS, "0L", "0L"
    )
    return rewritten_df.union(unchanged_df).toDF(
        "revision_id", "title", "item_doc", "explanation_doc", "n_rewritten", "n_left"
    )


def missed_asset_links(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Find asset names that a revision links to on the image host, but the export's pattern misses or truncates."""
    extracted_names = (
        _revision_texts(snapshot)
        .filter("revision_id IS NOT NULL")
        .withColumn("strict", extract_image_names("text", rules.link_prefix))
        .withColumn("loose", extract_image_names_lenient("text", rules.link_prefix))
        .withColumn("n_strict", size("strict"))
        .selectExpr(
            "revision_id",
            "n_strict",
            "posexplode(strict || loose) AS (index, asset_name)",
        )
    )
    unmatched_names = (
        extracted_names.filter("asset_name != ''")
        .groupBy("revision_id", "asset_name")
        .agg(expr("bool_or(index < n_strict) AS matched"))
        .filter("NOT matched")
    )
    return with_asset_metadata(unmatched_names, assets).select(
        "revision_id", "asset_name", "stored"
    )


def external_link_hosts(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Count links and revisions per host, excluding the image host. Content on these hosts is never bundled."""
    return (
        _revision_texts(snapshot)
        .select("revision_id", explode(extract_link_hosts("text")).alias("host"))
        .withColumn("host", lower("host"))
        .filter(col("host") != urlsplit(rules.link_prefix).hostname)
        .groupBy("host")
        .agg(
            count("*").alias("n_links"),
            countDistinct("revision_id").alias("n_revisions"),
        )
    )
