"""Tests for parsing documents into typed blocks. All documents are synthetic, and many are intentionally malformed."""

import json

from quizcrate.jobs.blocks import publish_question_blocks
from tests.banks import Bank, as_multiset

# Maps each block's JSON to its expected (kind, content, options, answer).
BLOCKS = {
    r'{"kind":"text","text":" a\né\/","extra":[1]}': ("text", " a\né/", None, None),
    '{"kind":"math","tex":"x","text":"y"}': ("math", "x", None, None),
    '{"kind":"text","kind":"image","src":"old","src":"new"}': (
        "image",
        "new",
        None,
        None,
    ),
    '{"kind":"input","expects":"4"}': ("input", "4", None, None),
    '{"kind":"input","expects":4}': ("input", None, None, None),
    '{"kind":"Text","text":"a","options":["a"],"correct":0}': (
        "Text",
        None,
        None,
        None,
    ),
    '{"kind":"choice","options":["a","b"],"correct":1}': (
        "choice",
        None,
        ["a", "b"],
        "b",
    ),
    '{"kind":"choice","options":[],"correct":0}': ("choice", None, [], None),
    **{
        f'{{"kind":"choice","options":["a","b"],"correct":{correct}}}': (
            "choice",
            None,
            ["a", "b"],
            None,
        )
        for correct in ("-1", "2", '"1"', "0.5", "true", "4294967296")
    },
    **{
        f'{{"kind":"choice","options":{options},"correct":0}}': (
            "choice",
            None,
            None,
            None,
        )
        for options in ('["a",1]', '["a",null]', '"[]"', "{}")
    },
    **dict.fromkeys(['{"kind":7}', "null", '"text"', "[]"], (None, None, None, None)),
}
UNPARSEABLE_DOCS = [
    " ",
    "plain",
    "{}",
    '{"blocks":[',
    '{"blocks":[]} junk',
    '[{"blocks":[1]}]',
    '{"blocks":null}',
    '{"blocks":"[1]"}',
    '{"Blocks":[1]}',
    '{"blocks":[1],"blocks":3}',
    "{'blocks':[1]}",
]


def publish_revisions(spark, tmp_path, revisions):
    bank = Bank.of(spark, tmp_path / "bank", item_revision=revisions)
    return publish_question_blocks(bank.snapshot, tmp_path / "out")


def test_extracts_fields_only_when_kind_and_type_match(spark, tmp_path):
    document = f' {{"blocks":3,"blocks":[{",".join(BLOCKS)}]}}\n'
    rows = (
        publish_revisions(spark, tmp_path, [("r", None, None, None, document)])
        .orderBy("position")
        .collect()
    )
    assert [tuple(row)[:-1] for row in rows] == [
        ("r", "explanationDoc", "block", position, *fields)
        for position, fields in enumerate(BLOCKS.values(), 1)
    ]
    assert [json.loads(row.block_json) for row in rows] == list(map(json.loads, BLOCKS))


def test_quarantines_unparseable_documents_intact_including_duplicates(spark, tmp_path):
    documents = [*UNPARSEABLE_DOCS, "", None, '{"blocks":[]}'] * 2
    blocks_df = publish_revisions(
        spark, tmp_path, [(None, None, None, document, None) for document in documents]
    )
    expected = [
        (None, "itemDoc", "unparsed", None, None, document, None, None, None)
        for document in UNPARSEABLE_DOCS * 2
    ]
    assert as_multiset(blocks_df.collect()) == as_multiset(expected)


def test_very_long_text_is_not_truncated(spark, tmp_path):
    document = json.dumps({"blocks": [{"kind": "text", "text": "x" * 21_000_000}]})
    blocks_df = publish_revisions(spark, tmp_path, [("r", None, None, document, None)])
    assert blocks_df.selectExpr("status", "length(content)").collect() == [
        ("block", 21_000_000)
    ]
