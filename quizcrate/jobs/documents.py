"""Export bundles as Word documents, for owners who want to read and reuse their questions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    format_string,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    octet_length,
    regexp_count,
    replace,
    sort_array,
    struct,
    when,
)

from quizcrate.formats import docx
from quizcrate.functions import wordml
from quizcrate.functions.accounts import format_path
from quizcrate.functions.bundle_json import BODY_FIELDS, HEAD_FIELDS
from quizcrate.functions.images import aspect_ratio, detect_format
from quizcrate.functions.links import extract_image_names, concat_search_text
from quizcrate.jobs.packing import Packer, packing
from quizcrate.jobs.parts import (
    as_parts,
    in_volumes,
    volume_bundles,
    with_image_content,
    with_revision_text,
)
from quizcrate.operators.joins import skew_join
from quizcrate.plans.records import cohort_containers, join_records, tagged_revisions
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.sources.images import ImageStore, validate_assets, resolve_asset_table
from quizcrate.sources.snapshot import Snapshot
from quizcrate.storage import Location


def render_bundle_documents(
    snapshot: Snapshot,
    assets: ImageStore,
    output: Location,
    rules: ExportRules = DEFAULT_RULES,
    questions_per_document: int = 2000,
) -> DataFrame:
    """Write every exported owner's records as ``documents/<username>/<volume>.docx``.

    Questions are grouped by challenge or pool, in the order they were added. Formulas are editable
    equations, correct answers are checked, and all the bundle's images are embedded. An owner with
    more questions than a word processor handles well gets multiple volumes.

    Each revision is rendered once and reused across documents. Returns the published ``document_list``:
    ``user_id``, ``volume``, ``path``, ``n_questions``, ``n_formulas``, ``n_images`` and ``n_bytes``.
    """
    snapshot.check()
    validate_assets(assets)
    with packing(snapshot, output, rules, docx.DOCUMENT_LAYOUT) as packer:
        owners, revisions = packer.together(
            packer.admit_owners, lambda: _render_revisions(packer, assets)
        )
        sort_cols = ["source", "context", "container_id", "created_at", "item_id"]
        headings = _with_pictures(
            packer,
            cohort_containers(snapshot, owners),
            "container_no",
            HEAD_FIELDS,
            assets,
        )
        headings = headings.selectExpr(
            "user_id",
            "source",
            "context",
            "container_id",
            "nvl(pictures, map()) AS heading_pictures",
        )
        records = join_records(snapshot, headings, revisions).selectExpr(
            "user_id",
            *sort_cols,
            "text_key",
            "text_bytes",
            "n_formulas",
            "heading_pictures",
            "shown || map_keys(heading_pictures) AS shown",
        )
        records = packer.numbered(records, "record_no")
        records = in_volumes(records, sort_cols, questions_per_document, packer.stash)
        sizes = records.groupBy("bundle_id").agg(
            F.sum("text_bytes").alias("total_bytes")
        )
        volumes, images = packer.together(
            lambda: packer.stash(
                volume_bundles(owners, records).join(sizes, "bundle_id", "left")
            ),
            lambda: packer.stash(
                records.selectExpr(
                    "bundle_id", "explode(shown) AS asset_name"
                ).distinct()
            ),
        )
        packer.set_aside_volumes(owners)
        write_results = packer.write_parts(
            volumes,
            _build_front_matter_parts(volumes),
            _build_question_parts(packer, records, revisions, questions_per_document),
            _build_media_parts(with_image_content(images, assets, packer.stash)),
        )
        return packer.run.publish(
            "document_list",
            _build_manifest(volumes.join(write_results, "bundle"), records, images),
        )


def _with_pictures(
    packer: Packer, df: DataFrame, id_col: str, text_cols: list[str], assets: ImageStore
) -> DataFrame:
    """Add a row id as ``id_col`` and a ``pictures`` map of markup for stored images referenced in ``text_cols``."""
    df = packer.numbered(df, id_col)
    asset_names = array_distinct(
        extract_image_names(concat_search_text(*text_cols), packer.rules.link_prefix)
    )
    image_refs = df.select(id_col, explode(asset_names).alias("asset_name"))
    image_metadata = (
        resolve_asset_table(assets, image_refs)
        .filter("content IS NOT NULL")
        .select(
            "asset_name",
            aspect_ratio("content").alias("aspect"),
            detect_format("content").alias("format"),
        )
    )
    entry = struct(
        "asset_name",
        wordml.render_picture("asset_name", "aspect", col("format") == "svg"),
    )
    pictures = map_from_entries(sort_array(collect_list(entry))).alias("pictures")
    return df.join(
        skew_join(image_refs, image_metadata, "asset_name")
        .groupBy(id_col)
        .agg(pictures),
        id_col,
        "left",
    )


def _render_revisions(packer: Packer, assets: ImageStore) -> DataFrame:
    """Render each revision's markup into ``text`` and list its embedded image names in ``shown``."""
    return packer.stash(
        _with_pictures(
            packer,
            tagged_revisions(packer.snapshot),
            "text_key",
            [*BODY_FIELDS, "tags"],
            assets,
        )
        .withColumn("text", wordml.render_question(packer.rules.link_prefix))
        .withColumn("n_formulas", regexp_count("text", lit(wordml.FORMULA_START)))
        .selectExpr(
            "text_key",
            "item_id",
            "draft_of",
            "text",
            "n_formulas",
            "nvl(map_keys(pictures), array()) AS shown",
        )
        .withColumn("text_bytes", octet_length("text"))
    )


def _build_front_matter_parts(volumes: DataFrame) -> DataFrame:
    """Build the parts for the title and the static files common to all documents."""
    title = expr(
        "concat('Questions of ', username, if(volume > 1, concat(', volume ', volume), ''))"
    )
    files = {name: lit(text) for name, text in docx.STATIC_FILES.items()}
    files |= {
        docx.BODY_FILE: wordml.render_paragraph(title, "Title"),
        docx.RELATIONSHIPS_FILE: lit(""),
    }
    content_by_path = map_from_arrays(lit(list(files)), array(*files.values()))
    return as_parts(
        volumes.select("bundle_id", explode(content_by_path)), col("key"), col("value")
    )


def _build_question_parts(
    packer: Packer, records: DataFrame, revisions: DataFrame, per_document: int
) -> DataFrame:
    container = struct("source", "context", "container_id")
    is_same_container = container.eqNullSafe(
        lag(container).over(Window.partitionBy("bundle_id").orderBy("position"))
    )
    heading = expr(
        "concat(initcap(source), ': ', coalesce(nullif(trim(context), ''), 'untitled'))"
    )
    with_headings = records.withColumn("heading", when(~is_same_container, heading))
    # Picture ids must be unique within a document, so prefix each with its question number.
    id_prefix = concat(
        lit(wordml.PICTURE_ID_START), expr(f"(position - 1) % {per_document:d} + 1")
    )
    pictures = when(isnotnull("heading"), map_values("heading_pictures"))
    markup = concat_ws(
        "", wordml.render_paragraph("heading", "Heading1"), pictures, "text"
    )
    markup = replace(markup, lit(wordml.PICTURE_ID_START), id_prefix)
    return as_parts(
        with_revision_text(with_headings, revisions, packer.stash),
        lit(docx.BODY_FILE),
        markup,
    )


def _build_media_parts(images: DataFrame) -> DataFrame:
    """Build each image's media file and relationship entry, using the detected format as the file extension."""
    image_id = wordml.relationship_id("asset_name")
    image_format = detect_format("content")
    file_name = concat_ws(
        ".",
        image_id,
        when(image_format.isin(*docx.MEDIA_TYPES), image_format).otherwise("bin"),
    )
    content_by_path = create_map(
        concat(lit(docx.MEDIA_FOLDER), file_name),
        col("content"),
        lit(docx.RELATIONSHIPS_FILE),
        format_string(docx.IMAGE_RELATIONSHIP, image_id, file_name).cast("binary"),
    )
    return as_parts(
        images.select("bundle_id", explode(content_by_path)), col("key"), col("value")
    )


def _build_manifest(
    written_volumes: DataFrame, records: DataFrame, images: DataFrame
) -> DataFrame:
    question_counts = records.groupBy("bundle_id").agg(
        count("*").alias("n_questions"), F.sum("n_formulas").alias("n_formulas")
    )
    image_counts = images.groupBy("bundle_id").agg(count("*").alias("n_images"))
    return (
        written_volumes.join(question_counts, "bundle_id", "left")
        .join(image_counts, "bundle_id", "left")
        .withColumn("path", format_path(docx.DOCUMENT_LAYOUT.archive, "bundle"))
        .select(
            "user_id",
            "volume",
            "path",
            "n_questions",
            "n_formulas",
            "n_images",
            "n_bytes",
        )
        .fillna(0)
    )
