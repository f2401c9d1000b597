"""Render questions as WordprocessingML, the XML inside a ``.docx`` file (ECMA-376).

A question document is JSON with a list of blocks: text, a TeX formula, an image, a choice, or an input
field. Unparseable content and extra fields are rendered as plain text, so no data is lost.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    least,
    lit,
    map_entries,
    md5,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    str_to_map,
    struct,
    transform,
    when,
    zip_with,
)

from quizcrate.functions.bundle_json import parse_json, parse_json_strict
from quizcrate.functions.links import extract_image_names
from quizcrate.functions.scalars import ColumnLike, as_column

_BLOCK_TYPE = "kind string, text string, tex string, src string, options array<string>, correct int, expects string"
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_TEXT_START = '<w:t xml:space="preserve">'

# TeX commands that map to a single Unicode character.
_SYMBOLS = (
    r"\alpha:α,\beta:β,\gamma:γ,\delta:δ,\theta:θ,\lambda:λ,\mu:μ,\pi:π,\sigma:σ,\phi:φ,\omega:ω,\Delta:Δ,"
    r"\cdot:⋅,\times:×,\div:÷,\pm:±,\le:≤,\leq:≤,\ge:≥,\geq:≥,\ne:≠,\neq:≠,\approx:≈,\to:→,\infty:∞,\sum:∑,\int:∫"
)
_MATH_START = '<m:r><m:t xml:space="preserve">'
_MATH_END = "</m:t></m:r>"
_GROUP = r"\{([^{}]*)\}"
_BASE = r"([\p{L}\p{N})]?)"
_SCRIPT = r"(?:\{([^{}]*)\}|([\p{L}\p{N}]))"
_NO_DEGREE = '<m:radPr><m:degHide m:val="1"/></m:radPr><m:deg/>'
# One rule per TeX construct: (substring for a cheap pre-check, regex, Office Math replacement). Square
# brackets in the replacement are placeholders for the start and end of a text run.
_STRUCTURES = [
    (
        "frac",
        rf"\\[dt]?frac{_GROUP}{_GROUP}",
        "]<m:f><m:num>[$1]</m:num><m:den>[$2]</m:den></m:f>[",
    ),
    ("sqrt", rf"\\sqrt{_GROUP}", f"]<m:rad>{_NO_DEGREE}<m:e>[$1]</m:e></m:rad>["),
    (
        "^",
        rf"{_BASE}\^{_SCRIPT}",
        "]<m:sSup><m:e>[$1]</m:e><m:sup>[$2$3]</m:sup></m:sSup>[",
    ),
    (
        "_",
        rf"{_BASE}_{_SCRIPT}",
        "]<m:sSub><m:e>[$1]</m:e><m:sub>[$2$3]</m:sub></m:sSub>[",
    ),
]

FORMULA_START = "<m:oMath>"
PICTURE_ID_START = '<wp:docPr id="'
_PICTURE = (
    '<w:p><w:r><w:drawing><wp:inline><wp:extent cx="%3$d" cy="%4$d"/>'
    f'{PICTURE_ID_START}%5$04d" name="%1$s" descr="%1$s"/>'
    '<a:graphic><a:graphicData uri="http://schemas.openxmlformats.org/drawingml/2006/picture"><pic:pic>'
    '<pic:nvPicPr><pic:cNvPr id="0" name="%1$s"/><pic:cNvPicPr/></pic:nvPicPr>'
    '<pic:blipFill><a:blip r:embed="%2$s">%6$s</a:blip><a:stretch><a:fillRect/></a:stretch></pic:blipFill>'
    '<pic:spPr><a:xfrm><a:off x="0" y="0"/><a:ext cx="%3$d" cy="%4$d"/></a:xfrm>'
    '<a:prstGeom prst="rect"><a:avLst/></a:prstGeom></pic:spPr>'
    "</pic:pic></a:graphicData></a:graphic></wp:inline></w:drawing></w:r></w:p>"
)
# DrawingML extension that word processors use to recognise an SVG image.
_SVG_EXTENSION = (
    '<a:extLst><a:ext uri="{96DAC541-7B7A-43D3-8B79-37D633B846F1}"><asvg:svgBlip '
    'xmlns:asvg="http://schemas.microsoft.com/office/drawing/2016/SVG/main" r:embed="%s"/></a:ext></a:extLst>'
)
# Length of a picture's longer side in English Metric Units (8 cm).
_PICTURE_SIDE = 2_880_000


def _wrap(prefix: str, content: Column, suffix: str) -> Column:
    return concat(lit(prefix), content, lit(suffix))


def _concat_fragments(*fragments: Column) -> Column:
    """Concatenate fragments, or arrays of fragments, into one string, skipping nulls."""
    return concat_ws("", *fragments)


def escape_xml(text: ColumnLike) -> Column:
    escaped = regexp_replace(text, _INVALID_XML_CHARS, " ")
    for character, entity in {"&": "&amp;", "<": "&lt;", ">": "&gt;"}.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def render_paragraph(text: ColumnLike, style: ColumnLike = "Normal") -> Column:
    """Render a paragraph in the given style, preserving line breaks. Returns null for null text."""
    lines = regexp_replace(escape_xml(text), r"\r\n?|\n", f"</w:t><w:br/>{_TEXT_START}")
    opening_tags = _wrap(
        '<w:p><w:pPr><w:pStyle w:val="', lit(style), f'"/></w:pPr><w:r>{_TEXT_START}'
    )
    return concat(opening_tags, lines, lit("</w:t></w:r></w:p>"))


def _expand_math_runs(markup: str) -> str:
    return markup.replace("[", _MATH_START).replace("]", _MATH_END)


def _nesting_depth(tex: ColumnLike) -> Column:
    def update_depth(acc: Column, brace: Column) -> Column:
        depth = when(brace == "{", acc["now"] + 1).otherwise(
            greatest(acc["now"] - 1, lit(0))
        )
        return struct(depth.alias("now"), greatest(depth, acc["most"]).alias("most"))

    initial = struct(lit(0).alias("now"), lit(0).alias("most"))
    return aggregate(regexp_extract_all(tex, lit("[{}]"), 0), initial, update_depth)[
        "most"
    ]


def render_formula(tex: ColumnLike) -> Column:
    """Render a TeX formula as a paragraph containing an editable equation.

    Fractions, roots, superscripts, subscripts and common symbols are converted, innermost first. Unsupported
    syntax is left as literal TeX.
    """
    symbols = str_to_map(lit(_SYMBOLS))
    tokens = split(escape_xml(tex), r"(?=\\)|(?<=[a-zA-Z])(?![a-zA-Z])")
    math = array_join(
        transform(tokens, lambda token: coalesce(symbols[token], token)), ""
    )
    rules = [
        [marker, pattern, _expand_math_runs(markup)]
        for marker, pattern, markup in _STRUCTURES
    ]
    math = aggregate(
        flatten(array_repeat(lit(rules), _nesting_depth(tex) + 1)),
        math,
        lambda text, rule: when(
            text.contains(rule[0]), regexp_replace(text, rule[1], rule[2])
        ).otherwise(text),
    )
    runs = replace(
        _wrap(_MATH_START, math, _MATH_END), lit(_MATH_START + _MATH_END), lit("")
    )
    return _wrap(
        f"<w:p><m:oMathPara>{FORMULA_START}", runs, "</m:oMath></m:oMathPara></w:p>"
    )


def relationship_id(asset_name: ColumnLike) -> Column:
    return concat(lit("image"), md5(asset_name))


def render_picture(
    asset_name: ColumnLike, aspect: ColumnLike, is_svg: ColumnLike
) -> Column:
    """Render a paragraph containing an embedded image. ``aspect`` is its width-to-height ratio."""
    width = least(as_column(aspect), lit(1.0)) * _PICTURE_SIDE
    image_id = relationship_id(asset_name)
    size = [ceil(width), ceil(width / as_column(aspect))]
    extension = when(
        as_column(is_svg), format_string(_SVG_EXTENSION, image_id)
    ).otherwise("")
    return format_string(
        _PICTURE,
        asset_name,
        image_id,
        *size,
        pmod(F.hash(asset_name), 10_000),
        extension,
    )


def render_linked_pictures(
    text: ColumnLike, pictures: ColumnLike, link_prefix: str
) -> Column:
    """Render the images referenced in ``text``. ``pictures`` maps asset names to ``render_picture`` markup."""
    asset_names = array_distinct(extract_image_names(text, link_prefix))
    return _concat_fragments(
        transform(asset_names, lambda name: as_column(pictures)[name])
    )


def _format_extra_fields(json_object: ColumnLike, rendered_fields: Column) -> Column:
    """Format fields not in ``rendered_fields`` as ``name: value``. Include all fields if any key is duplicated."""

    def format_lines(fields: Column) -> Column:
        has_duplicates = F.size(array_distinct(fields["key"])) < F.size(fields)
        extra_fields = F.filter(
            fields,
            lambda field: has_duplicates
            | ~array_contains(rendered_fields, field["key"]),
        )
        return transform(
            extra_fields, lambda field: concat_ws(": ", field["key"], field["value"])
        )

    return transform(
        array(map_entries(parse_json(json_object, "map<string, string>"))), format_lines
    )[0]


def _get_rendered_fields(block: Column) -> Column:
    """Return the field names covered by a block's rendering, or null if it falls back to raw text."""
    has_answer = get(block["options"], block["correct"]).isNotNull()
    content_fields = {
        "text": "text",
        "math": "tex",
        "image": "src",
        "choice": "options",
    }
    fields = when(block["kind"] == "input", lit(["kind", "expects"]))
    fields = fields.when(
        (block["kind"] == "choice") & has_answer, lit(["kind", "options", "correct"])
    )
    for kind, field in content_fields.items():
        fields = fields.when(
            (block["kind"] == kind) & block[field].isNotNull(), lit(["kind", field])
        )
    return fields


def render_document_body(
    document: ColumnLike, pictures: ColumnLike, link_prefix: str
) -> Column:
    """Render a question or explanation as paragraphs, with each block followed by the images it references."""

    def render_choice(block: Column) -> Column:
        def render_option(text: Column, index: Column) -> Column:
            is_correct = index == block["correct"]
            label = _concat_fragments(when(is_correct, "☑ ").otherwise("☐ "), text)
            return render_paragraph(
                label, when(is_correct, "RightOption").otherwise("Option")
            )

        return array_join(transform(block["options"], render_option), "")

    def render_block(item: Column) -> Column:
        block = item["block"]
        kind = item["block"]["kind"]
        images_xml = item["shown"]
        note = when(
            (kind == "image") & (images_xml == ""),
            concat(lit("Image not available: "), block["src"]),
        ).when(
            kind == "input",
            _wrap("Answer (", coalesce(block["expects"], lit("text")), "): ________"),
        )
        text = coalesce(when(kind == "text", block["text"]), item["raw"])
        content = coalesce(
            when(kind == "math", render_formula(block["tex"]))
            .when(kind == "choice", render_choice(block))
            .when(
                (kind == "image") & (images_xml != "") & block["src"].isNotNull(), ""
            ),
            render_paragraph(note, "Note"),
            render_paragraph(text),
        )
        extra_fields = transform(
            _format_extra_fields(item["raw"], _get_rendered_fields(block)),
            lambda line: render_paragraph(line, "Note"),
        )
        return _concat_fragments(content, extra_fields, images_xml)

    def prepare_block(raw: Column) -> Column:
        parsed = parse_json(raw, _BLOCK_TYPE)
        images_xml = render_linked_pictures(raw, pictures, link_prefix)
        return struct(
            raw.alias("raw"), parsed.alias("block"), images_xml.alias("shown")
        )

    def render_extra_field(line: Column) -> Column:
        return _concat_fragments(
            render_paragraph(line, "Note"),
            render_linked_pictures(line, pictures, link_prefix),
        )

    def render_body(blocks: Column) -> Column:
        rendered = transform(
            transform(coalesce(blocks, array(document)), prepare_block), render_block
        )
        extra_fields = when(
            blocks.isNotNull(), _format_extra_fields(document, lit(["blocks"]))
        )
        return _concat_fragments(rendered, transform(extra_fields, render_extra_field))

    return transform(
        array(parse_json_strict(document, "struct<blocks array<string>>")["blocks"]),
        render_body,
    )[0]


def render_question(link_prefix: str) -> Column:
    """Render a complete question from a tagged revision's columns and the ``pictures`` map column."""
    has_explanation = col("explanation_doc") != ""
    documents = array("item_doc", when(has_explanation, col("explanation_doc")))
    headings = array(
        lit(""), when(has_explanation, render_paragraph(lit("Explanation"), "Heading3"))
    )
    tags = expr("nullif(array_join(array_distinct(array_remove(tags, '')), ', '), '')")
    bodies = transform(
        documents,
        lambda document: render_document_body(document, "pictures", link_prefix),
    )
    return _concat_fragments(
        render_paragraph(
            expr("coalesce(nullif(trim(item_title), ''), 'Untitled question')"),
            "Heading2",
        ),
        render_linked_pictures(
            concat_ws("\n", "item_id", "item_title", "tags"), "pictures", link_prefix
        ),
        zip_with(
            headings, bodies, lambda heading, body: _concat_fragments(heading, body)
        ),
        render_paragraph(concat(lit("Tags: "), tags), "Note"),
    )
