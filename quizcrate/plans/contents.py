"""Compute each bundle's inventory without shuffling documents or images.

Revisions and containers are each reduced to metadata: the size and hash of their fragment of a record's
JSON, and the images that they link to. Only this metadata goes through the joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    isnotnull,
    lit,
    md5,
    octet_length,
    unhex,
    when,
)

from quizcrate.functions.bundle_json import (
    BODY_FIELDS,
    HEAD_FIELDS,
    json_body,
    json_end,
    json_head,
)
from quizcrate.functions.digests import asset_digest, multiset_digest, record_digest
from quizcrate.functions.links import extract_image_names, concat_search_text
from quizcrate.operators.joins import find_hot_keys_per_column, skew_join
from quizcrate.plans.entries import members
from quizcrate.plans.keys import packed_id, encode_snapshot_ids
from quizcrate.plans.profiles import owner_profiles
from quizcrate.plans.records import (
    Cohort,
    cohort_containers,
    join_records,
    revisions,
    tagged_revisions,
    with_tags,
)
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import checkpoint
from quizcrate.sources.images import ImageStore, resolve_asset_table
from quizcrate.sources.snapshot import Snapshot


def _with_json_metadata(
    df: DataFrame, prefix: str, json: Column, fields: list[str], rules: ExportRules
) -> DataFrame:
    image_names = extract_image_names(concat_search_text(*fields), rules.link_prefix)
    return df.withColumns(
        {f"{prefix}_json": json, f"{prefix}_links": image_names}
    ).selectExpr(
        "*",
        f"octet_length({prefix}_json) AS {prefix}_bytes",
        f"xxhash64({prefix}_json) AS {prefix}_digest",
    )


def revision_texts(snapshot: Snapshot) -> DataFrame:
    """Return ``(text_key, text)`` for every revision row, directly from the table scan."""
    # Make the key non-nullable, or Spark would serialize every text a second time just for the null check.
    text_key = coalesce(unhex(md5("text")), lit(b""))
    return (
        revisions(snapshot)
        .select(json_body().alias("text"))
        .withColumn("text_key", text_key)
    )


def serialize_revisions(
    snapshot: Snapshot, rules: ExportRules, order_by: Sequence[str] = ()
) -> DataFrame:
    """Serialize each revision row to the JSON fragments ``text`` and ``end_json``, with metadata; optionally sorted.

    Metadata is computed before the tag join, so ``text`` is only shuffled if selected. A plan can instead look it up
    later in ``revision_texts`` by ``text_key``. Sorting needs the raw documents, so it runs before serialization to
    avoid shuffling their JSON too. ``item_id`` and ``draft_of`` are binary-encoded; ``revision_id`` is the original id.
    """
    source_df = (
        tagged_revisions(snapshot).orderBy(*order_by)
        if order_by
        else revisions(snapshot)
    )
    bodies = _with_json_metadata(source_df, "body", json_body(), BODY_FIELDS, rules)
    bodies = bodies.withColumns(
        {"text_key": unhex(md5("body_json")), "revision_id": col("item_id")}
    )
    bodies = bodies.withColumns(
        {column: packed_id(column) for column in ("item_id", "draft_of")}
    )
    tagged_df = bodies if order_by else with_tags(bodies, encode_snapshot_ids(snapshot))
    return _with_json_metadata(
        tagged_df, "end", json_end(), ["tags"], rules
    ).selectExpr(
        "revision_id",
        "item_id",
        "draft_of",
        "text_key",
        "body_json AS text",
        "end_json",
        "body_links || end_links AS text_links",
        "bigint(body_bytes) + end_bytes AS text_bytes",
        "body_digest",
        "end_digest",
    )


def build_record_metadata(
    snapshot: Snapshot,
    cohort: Cohort,
    rules: ExportRules,
    serialized_revisions: DataFrame | None = None,
    carried: Sequence[str] = (),
    **container_columns: Column,
) -> DataFrame:
    """Return the cohort's records with ``links`` (image names, including duplicates), ``json_bytes`` and ``digest``.

    The JSON fragments ``head_json``, ``text`` and ``end_json`` are pruned unless selected. ``serialized_revisions``
    is an optional materialized result of ``serialize_revisions``. The joins use binary-encoded ids, and a numeric
    cohort column listed in ``carried`` can act as a surrogate key for ``user_id`` in them. ``container_columns`` are
    added to the containers before the joins.
    """
    encoded = encode_snapshot_ids(snapshot)
    heads = _with_json_metadata(
        cohort_containers(encoded, cohort, carried),
        "head",
        json_head(),
        HEAD_FIELDS,
        rules,
    )
    revisions_df = (
        serialize_revisions(snapshot, rules)
        if serialized_revisions is None
        else serialized_revisions
    )
    hot_keys = find_hot_keys_per_column(
        members(snapshot), "container_id", "member_id", key=packed_id
    )
    return (
        join_records(
            encoded, heads.withColumns(container_columns), revisions_df, hot_keys
        )
        .drop("container_id", "member_id", "item_id", "draft_of")
        .withColumnRenamed("revision_id", "item_id")
        .selectExpr(
            "*",
            "head_links || text_links AS links",
            "head_bytes + text_bytes AS json_bytes",
        )
        .withColumn("digest", record_digest("head_digest", "body_digest", "end_digest"))
    )


def with_asset_metadata(df: DataFrame, assets: ImageStore) -> DataFrame:
    """Join image store metadata on ``asset_name``, without the image content.

    Adds ``listed`` (the name exists in the store), ``stored`` (its content is also readable), and for stored images
    ``n_bytes`` and ``asset_digest``.
    """
    asset_metadata = resolve_asset_table(assets, df).select(
        "asset_name",
        lit(True).alias("listed"),
        octet_length("content").cast("long").alias("n_bytes"),
        when(isnotnull("content"), asset_digest("asset_name", "content")).alias(
            "asset_digest"
        ),
    )
    return skew_join(df, asset_metadata, "asset_name", "left").withColumns(
        {"listed": isnotnull("listed"), "stored": isnotnull("n_bytes")}
    )


def build_inventory(
    records: DataFrame, assets: ImageStore, bundle_key: str = "user_id"
) -> DataFrame:
    """List the files of each bundle that has records, in one pass over the output of ``build_record_metadata``.

    There is a row for every linked image, stored or not, and one with a null ``asset_name`` for
    ``items.json``. ``n_records`` counts the records that link to the image or are written to the file, and
    ``digest`` identifies the file's content.
    """
    files = (
        records.selectExpr(
            bundle_key,
            "json_bytes",
            "digest",
            "array_append(array_distinct(links), NULL) AS names",
        )
        .withColumn("asset_name", explode_outer("names"))
        .groupBy(bundle_key, "asset_name")
        .agg(
            expr("count(*) AS n_records"),
            # Add one byte for the opening bracket, and one per record for the comma or closing bracket after it.
            expr("1 + sum(json_bytes + 1) AS json_bytes"),
            multiset_digest("digest").alias("records_digest"),
        )
    )
    return with_asset_metadata(files, assets).selectExpr(
        bundle_key,
        "asset_name",
        "n_records",
        "listed",
        "stored",
        "if(asset_name IS NULL, json_bytes, n_bytes) AS n_bytes",
        "if(asset_name IS NULL, records_digest, asset_digest) AS digest",
    )


def with_bundle_totals(
    bundles: DataFrame, inventory: DataFrame, bundle_key: str = "user_id"
) -> DataFrame:
    """Add per-bundle totals from the output of ``build_inventory``, and a ``content_digest`` covering all files."""
    agg_exprs = {
        "n_records": "sum(n_records) FILTER (WHERE asset_name IS NULL)",
        "json_bytes": "sum(n_bytes) FILTER (WHERE asset_name IS NULL)",
        "n_images": "count_if(stored)",
        "image_bytes": "sum(n_bytes) FILTER (WHERE stored)",
        "n_missing": "count(asset_name) FILTER (WHERE NOT stored)",
    }
    totals = inventory.groupBy(bundle_key).agg(
        *[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()],
        multiset_digest("digest").alias("content_digest"),
    )
    empty_defaults = dict.fromkeys(agg_exprs, 0) | {"json_bytes": len("[]")}
    joined_df = bundles.join(totals, bundle_key, "left").fillna(empty_defaults)
    return joined_df.selectExpr("*", "json_bytes + image_bytes AS total_bytes")


def with_size_forecast(
    cohort: DataFrame, snapshot: Snapshot, assets: ImageStore, rules: ExportRules
) -> DataFrame:
    """Apply ``with_bundle_totals`` with one bundle per row of ``cohort``, which is read twice."""
    return with_bundle_totals(
        cohort, build_inventory(build_record_metadata(snapshot, cohort, rules), assets)
    )


def bundle_size_forecast(
    snapshot: Snapshot, assets: ImageStore, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact uncompressed size of each qualified owner's records and images before they are written."""
    qualified_owners = checkpoint(owner_profiles(snapshot, rules).select("user_id"))
    return with_size_forecast(qualified_owners, snapshot, assets, rules).drop(
        "n_missing", "content_digest"
    )
