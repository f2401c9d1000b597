"""Flatten questions and explanations into a table of typed blocks for downstream systems, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    lit,
    posexplode,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from quizcrate.functions.bundle_json import is_json, parse_json
from quizcrate.runtime import run_concurrently, default_settings
from quizcrate.sinks.runs import Run
from quizcrate.sources.snapshot import Snapshot
from quizcrate.storage import Location

# Maps each block kind to the JSON field that holds its content.
_CONTENT_MEMBERS = {"text": "text", "math": "tex", "image": "src", "input": "expects"}
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def publish_question_blocks(snapshot: Snapshot, output: Location) -> DataFrame:
    """Publish ``blocks`` and ``quarantine/documents`` from both documents of each revision row; return their union.

    A document that is exactly one JSON object with a ``blocks`` array yields one row per element, with status
    ``block``, a 1-based ``position``, ``kind``, ``content`` (or ``options`` and ``answer`` for a choice), and the full
    element as ``block_json``. Missing or wrongly typed fields become null, and duplicate keys use the last value.
    Null and empty documents are skipped. Any other document yields one ``unparsed`` row with its raw ``content``.
    """
    unpivot_expr = (
        "stack(2, 'itemDoc', itemDoc, 'explanationDoc', explanationDoc) AS (field, doc)"
    )
    documents = (
        snapshot["item_revision"]
        .selectExpr("id AS revision_id", unpivot_expr)
        .filter("doc != ''")
    )
    elements = when(
        is_json("doc"),
        parse_json("doc", "blocks variant")["blocks"].try_cast("array<variant>"),
    )
    blocks = _with_typed_columns(
        documents.select(
            "revision_id", "field", posexplode(elements).alias("index", "block")
        )
    )
    unparsed = documents.filter(elements.isNull()).selectExpr(
        "revision_id", "field", "'unparsed' AS status", "doc AS content"
    )
    run = Run.begin(output)
    with default_settings(snapshot.spark, _ALLOW_DUPLICATE_KEYS_SETTINGS):
        published, quarantined = run_concurrently(
            snapshot.spark,
            lambda: run.publish("blocks", blocks),
            lambda: run.publish("quarantine/documents", unparsed),
        )
    return published.unionByName(quarantined, allowMissingColumns=True)


def _with_typed_columns(blocks: DataFrame) -> DataFrame:
    kind = col("kind")
    raw_options = _get_block_field("options").try_cast("array<variant>")
    content = coalesce(
        *[
            when(kind == name, _get_block_field(field))
            for name, field in _CONTENT_MEMBERS.items()
        ]
    )
    all_strings = forall(
        raw_options, lambda option: _get_if_type_matches(option, "STRING").isNotNull()
    )
    return (
        blocks.withColumn(
            "kind", _get_if_type_matches(_get_block_field("kind"), "STRING")
        )
        .withColumn(
            "options",
            when((kind == "choice") & all_strings, raw_options.cast("array<string>")),
        )
        .select(
            "revision_id",
            "field",
            lit("block").alias("status"),
            (col("index") + 1).alias("position"),
            "kind",
            _get_if_type_matches(content, "STRING").alias("content"),
            "options",
            get(
                "options",
                _get_if_type_matches(_get_block_field("correct"), "BIGINT").try_cast(
                    "int"
                ),
            ).alias("answer"),
            coalesce(to_json("block"), lit("null")).alias("block_json"),
        )
    )


def _get_block_field(name: str) -> Column:
    return try_variant_get("block", f"$.{name}", "variant")


def _get_if_type_matches(value: Column, data_type: str) -> Column:
    """Return the variant's value if its type matches exactly. A plain cast would coerce between 1 and "1"."""
    return when(schema_of_variant(value) == data_type, value.try_cast(data_type))
