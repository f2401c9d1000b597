"""Tests for DOCX rendering that parse the output as XML."""

import struct
from xml.etree import ElementTree

import pytest

from quizcrate.functions import wordml
from quizcrate.functions.images import aspect_ratio
from quizcrate.jobs.documents import render_bundle_documents
from quizcrate.runtime import create_literal_table
from tests.banks import HOST, OLD, PNG, Bank
from tests.helpers import unzip

WIDE_PNG = PNG + b"\0\0\0\rIHDR" + struct.pack(">2L", 400, 100)


def open_document(path):
    """Return the body and images, asserting that all XML parts are well-formed and all image references resolve."""
    files = unzip(path)
    parts = {
        name: ElementTree.fromstring(files[name])
        for name in files
        if not name.startswith("word/media/")
    }
    assert {"[Content_Types].xml", "_rels/.rels", "word/styles.xml"} < parts.keys()
    targets = {
        rel.get("Id"): f"word/{rel.get('Target')}"
        for rel in parts["word/_rels/document.xml.rels"]
    }
    body = parts["word/document.xml"]
    image_paths = {
        targets[rel_id]
        for blip in body.iterfind(".//{*}blip")
        for rel_id in blip.attrib.values()
    }
    assert image_paths == files.keys() - parts.keys()
    declared_extensions = {
        content_type.get("Extension") for content_type in parts["[Content_Types].xml"]
    }
    assert {name.rpartition(".")[2] for name in image_paths} <= declared_extensions
    return body, [files[name] for name in image_paths]


def extract_paragraphs(body):
    def get_style(paragraph):
        return next(
            (
                value
                for style in paragraph.iterfind(".//{*}pStyle")
                for value in style.attrib.values()
            ),
            None,
        )

    return [
        (get_style(paragraph), "".join(paragraph.itertext()))
        for paragraph in body.iterfind(".//{*}p")
    ]


def test_renders_question_with_every_block_kind(spark, tmp_path):
    blocks = [
        '{"kind":"text","text":"Is 1 < 2 & 3?"}',
        '{"kind":"math","tex":"\\\\frac{6x}{2}"}',
        f'{{"kind":"image","src":"{HOST}wide-1.gif"}}',
        f'{{"kind":"image","src":"{HOST}gone-2.png"}}',
        '{"kind":"choice","options":["no","yes"],"correct":1}',
        '{"kind":"input","expects":"number"}',
        '{"kind":"slider"}',
        '{"kind":"choice","text":"Pick one","options":["maybe"],"correct":4}',
    ]
    bank = Bank.of(
        spark,
        tmp_path / "tables",
        app_user=[("u1", "ada", None, None)],
        pool=[("p1", "u1", "Ratios")],
        item=[(f"i{n}", "p1", OLD) for n in range(11)],
        item_revision=[
            (
                "r1",
                "i1",
                "Halves",
                f'{{"blocks":[{",".join(blocks)}],"v":2}}',
                '{"blocks":[{"cut',
            )
        ],
        item_tag=[("t1", "algebra", "p1")],
        item_tag_mapping=[("r1", "t1"), ("r1", "t1")],
        asset=[("wide-1.gif", WIDE_PNG)],
    )
    (row,) = render_bundle_documents(
        bank.snapshot, bank.assets, tmp_path / "out"
    ).collect()

    assert row[:-1] == ("u1", 1, "documents/ada/1.docx", 1, 1, 1)
    body, images = open_document(tmp_path / "out" / row.path)
    assert images == [WIDE_PNG]
    assert extract_paragraphs(body) == [
        ("Title", "Questions of ada"),
        ("Heading1", "Pool: Ratios"),
        ("Heading2", "Halves"),
        ("Normal", "Is 1 < 2 & 3?"),
        (None, "6x2"),
        (None, ""),
        ("Note", f"Image not available: {HOST}gone-2.png"),
        ("Option", "☐ no"),
        ("RightOption", "☑ yes"),
        ("Note", "Answer (number): ________"),
        ("Normal", '{"kind":"slider"}'),
        ("Option", "☐ maybe"),
        ("Note", "text: Pick one"),
        ("Note", "correct: 4"),
        ("Note", "v: 2"),
        ("Heading3", "Explanation"),
        ("Normal", '{"blocks":[{"cut'),
        ("Note", "Tags: algebra"),
    ]
    extent = body.find(".//{*}extent")
    assert int(extent.get("cx")) == 4 * int(extent.get("cy"))


def test_renders_nested_formulas(spark):
    def build_outline(element):
        inner = element.text or "".join(map(build_outline, element))
        tag = element.tag.partition("}")[2]
        return (
            f"{tag}({inner})"
            if tag in ("num", "den", "rad", "sSup", "sup", "sub")
            else inner
        )

    cases = {
        r"\frac{1}{\sqrt{x^2+\pi}}": "num(1)den(rad(sSup(xsup(2))+π))",
        r"a_{n+1} \le b<c": "asub(n+1) ≤ b<c",
        r"\unknown{x} \frac{1}{ \pie": r"\unknown{x} \frac{1}{ \pie",
        r"\frac{1}{" * 12 + "x" + "}" * 12: "num(1)den(" * 12 + "x" + ")" * 12,
        "": "",
    }
    rendered_df = create_literal_table(
        spark, [(tex,) for tex in cases], "tex string"
    ).select("tex", wordml.render_formula("tex"))
    wrap_in_root = '<root xmlns:w="w" xmlns:m="m">{}</root>'.format
    assert {
        tex: build_outline(ElementTree.fromstring(wrap_in_root(markup)))
        for tex, markup in rendered_df.collect()
    } == cases


def test_reads_aspect_ratio_from_image_header(spark):
    cases = {
        WIDE_PNG: 4,
        b"GIF89a" + struct.pack("<2H", 900, 30): 30,
        b"GIF89a" + struct.pack("<2H", 300, 600): 0.5,
        b"\xff\xd8\xff\xe0\0\2\xff\xc0\0\x11\x08" + struct.pack(">2H", 266, 798): 3,
        **dict.fromkeys([PNG, PNG + bytes(16), b"\xff\xd8\xff", b""], 4 / 3),
    }
    ratios_df = create_literal_table(
        spark, [(content,) for content in cases], "content binary"
    ).select(aspect_ratio("content"))
    assert [ratio for (ratio,) in ratios_df.collect()] == pytest.approx(
        list(cases.values())
    )
