"""Reconstruct conversation threads from quoted text, using only Spark SQL expressions.

A line's quote level is its number of leading ``>`` markers. A passage is a run of consecutive lines at the same level.
Quoted passages are matched by hash to their source messages to determine each reply's parent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from quizcrate.llm.frames import let, sanitize_text, with_struct_fields, workspace
from quizcrate.operators.groups import with_running_totals
from quizcrate.operators.joins import skew_join
from quizcrate.runtime import Materializer, materialize

MIN_SENTENCE_CHARACTERS = 20
_QUOTE_MARKS = r"^[ \t]*+>[> \t]*+"
# Matches the end of the attribution line that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = (
    r"(?iu)(?<!\p{L})(wrote|writes|schrieb|a écrit|escribió)(?!\p{L}).{0,80}:\s*$"
)


def parse_quotations(messages: DataFrame) -> DataFrame:
    """Add ``own_text`` (the text without quotes or attribution lines) and a ``passages`` array of ``(level, text)``."""
    lines = transform(split(sanitize_text(), r"\r\n|\r|\n"), _parse_line)
    return with_struct_fields(
        messages, let(let(lines, _remove_attributions), _split_text_and_quotations)
    )


def _parse_line(line: Column) -> Column:
    markers = regexp_replace(regexp_extract(line, _QUOTE_MARKS, 0), "[^>]", "")
    text = regexp_replace(line, _QUOTE_MARKS, "")
    return struct(
        length(markers).alias("level"),
        text.alias("text"),
        line.rlike(r"[^>\s]").alias("filled"),
    )


def _remove_attributions(lines: Column) -> Column:
    def is_content(line: Column, index: Column) -> Column:
        next_line = when(
            get(lines, index + 1)["filled"], get(lines, index + 1)
        ).otherwise(get(lines, index + 2))
        return when(
            next_line["level"] > line["level"], ~line["text"].rlike(_ATTRIBUTION)
        ).otherwise(True)

    return F.filter(lines, is_content)


def _split_text_and_quotations(lines: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        def is_boundary(index: Column) -> Column:
            line = lines[index]
            neighbour = get(lines, index + step)
            return line["filled"] & ~(
                neighbour["filled"] & (neighbour["level"] == line["level"])
            ).eqNullSafe(True)

        return F.filter(transform(lines, lambda _, index: index), is_boundary)

    def build_passage(first: Column, last: Column) -> Column:
        text = concat_ws(" ", F.slice(lines, first + 1, last - first + 1)["text"])
        return struct(lines[first]["level"].alias("level"), text.alias("text"))

    unquoted_lines = concat_ws(
        "\n", F.filter(lines, lambda line: line["level"] == 0)["text"]
    )
    own_text = btrim(regexp_replace(unquoted_lines, r"\n{3,}", "\n\n"), lit(" \t\n"))
    return struct(
        own_text.alias("own_text"),
        zip_with(find_boundaries(-1), find_boundaries(1), build_passage).alias(
            "passages"
        ),
    )


def _fingerprint_passage(passage: Column) -> Column:
    """Return a passage's fingerprints, weighted by text length and ignoring case, punctuation and line wrapping.

    Every passage is hashed in full. Unquoted passages also get a hash for each sentence that meets the minimum
    length. Quoted passages get one for their longest such sentence, so a trimmed quote can still match.
    """
    level = passage["level"].alias("level")

    def fingerprint_text(text: Column) -> Column:
        normalized = trim(regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
        return let(
            normalized,
            lambda x: struct(
                length(x).alias("weight"), xxhash64(x).alias("key"), level
            ),
        )

    sentences = transform(split(passage["text"], r"[.!?]\s|[。！？]"), fingerprint_text)
    sentences = sort_array(
        F.filter(sentences, lambda x: x["weight"] >= MIN_SENTENCE_CHARACTERS), asc=False
    )
    selected = when(passage["level"] == 0, sentences).otherwise(
        F.slice(sentences, 1, 1)
    )
    return F.filter(
        concat(selected, array(fingerprint_text(passage["text"]))),
        lambda x: x["weight"] > 0,
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Return ``(conversation_id, turn, message_id, parent_id, depth, author, text)`` with quoted text removed.

    ``messages`` needs ``message_id``, ``sent``, ``author`` and ``text``; the first two may have any sortable type.
    Each quote resolves to the latest earlier message that contains it as unquoted text. The parent is the message
    with the most quoted text at the lowest quote level that has a match, so a reply to a missing message attaches
    to that message's parent. Ties go to the later message. The conversation id is the id of the root message.
    Turns are numbered from 0 by depth and then time, so a reply always follows its parent.

    Messages are ordered by ``sent`` (nulls first) and then by id. Null text is treated as empty, and a message with
    no matching quotes starts a new conversation. Rows with a null id are dropped, and the rest are deduplicated by
    id, keeping the earliest.
    """
    earliest = F.min(struct("sent", "author", "text")).alias("first")
    deduplicated = (
        messages.filter("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(earliest)
        .select("message_id", "first.*")
    )
    fingerprints = flatten(transform("passages", _fingerprint_passage)).alias("clues")
    with workspace(messages.sparkSession) as persist:
        parsed = persist(
            parse_quotations(deduplicated).select(
                "message_id", "sent", "author", "own_text", fingerprints
            )
        )
        replies = _with_roots(
            _find_parents(
                parsed.select("message_id", "sent", inline("clues")), persist
            ),
            persist,
        )
        conversations = parsed.join(replies, "message_id", "left").selectExpr(
            "nvl(root, message_id) AS conversation_id",
            "message_id",
            "sent",
            "parent_id",
            "nvl(depth, 0) AS depth",
        )
        turns = with_running_totals(
            persist(conversations),
            ["depth", "sent", "message_id"],
            "conversation_id",
            place=lit(1),
        )
        threaded = turns.join(
            parsed.select("message_id", "author", "own_text"), "message_id"
        ).selectExpr(
            "conversation_id",
            "place - 1 AS turn",
            "message_id",
            "parent_id",
            "depth",
            "author",
            "own_text AS text",
        )
        return materialize(threaded)


def _find_parents(fingerprints: DataFrame, persist: Materializer) -> DataFrame:
    """Return ``(message_id, parent_id)`` for each reply, using an as-of join from quotes to originals.

    Originals are numbered by key and time, and each quote takes the number of the preceding original. It therefore
    joins to at most one row, which avoids fan-out when many messages contain the same text.
    """
    is_original = col("level") == 0
    quotes = fingerprints.filter(~is_original)
    matched_originals = skew_join(
        fingerprints.filter(is_original), quotes.select("key").distinct(), "key"
    )
    occurrences = persist(quotes.unionByName(matched_originals).distinct())
    numbered = persist(
        with_running_totals(
            occurrences, ["key", "sent", "message_id", is_original], number=is_original
        )
    )
    originals = numbered.filter(is_original).selectExpr(
        "key", "number", "struct(sent, message_id) AS parent"
    )
    best_match = F.max(struct(-col("level"), "weight", "parent"))
    return (
        skew_join(numbered.filter(~is_original), originals, ["key", "number"])
        .groupBy("message_id", "level", "parent")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("message_id")
        .agg(best_match["parent"]["message_id"].alias("parent_id"))
    )


def _with_roots(parents: DataFrame, persist: Materializer) -> DataFrame:
    """Add each reply's ``root`` and ``depth`` by pointer jumping, which doubles the distance covered in each pass."""
    replies = persist(parents.selectExpr("*", "parent_id AS root", "1L AS depth"))
    jump_distance = 1
    while not replies.filter(col("depth") == jump_distance).isEmpty():
        ancestors = replies.selectExpr(
            "message_id AS root", "root AS further_root", "depth AS further"
        )
        updated = skew_join(replies, ancestors, "root", "left").selectExpr(
            "message_id",
            "parent_id",
            "nvl(further_root, root) AS root",
            "depth + nvl(further, 0) AS depth",
        )
        replies = persist(updated)
        jump_distance = 2 * jump_distance
    return replies
