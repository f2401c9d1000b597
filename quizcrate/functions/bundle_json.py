"""The JSON inside a bundle: records in ``items.json`` and the profile in ``metadata.json``.

A record's JSON is built in three pieces. The head depends only on the pool or challenge, the body on the
revision and the end on its tags, so each is encoded once, however many records share it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from quizcrate.functions.scalars import ColumnLike, as_column

HEAD_FIELDS = ["user_id", "context"]
BODY_FIELDS = ["item_id", "item_title", "item_doc", "explanation_doc"]
RECORD_FIELDS = [*HEAD_FIELDS, *BODY_FIELDS, "tags"]
RECORD_SCHEMA = (
    "user_id string, context string, item_id string, item_title string, item_doc string, "
    "explanation_doc string, tags array<string>"
)
RECORD_TYPE = f"struct<{RECORD_SCHEMA}>"

# Map metadata.json fields, in output order, to their source profile columns.
_IDENTITY_FIELDS = {
    "id": "user_id",
    "username": "username",
    "email": "email",
    "googleEmail": "google_email",
}
_COUNT_FIELDS = {
    "all": "all_items",
    "poolItems": "pool_items",
    "challengeItems": "challenge_items",
    "assessmentItems": "assessment_items",
    "liveItems": "live_items",
    "videoItems": "video_items",
}
PROFILE_TYPE = (
    "struct<id string, username string, email string, googleEmail string, "
    f"itemCounts struct<{', '.join(f'`{field}` bigint' for field in _COUNT_FIELDS)}>, recentItemCount bigint>"
)

_KEEP_NULLS = {"ignoreNullFields": "false"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def _members(fields: list[str]) -> Column:
    """Serialize the fields as JSON and trim the outer braces. Safe because no value starts or ends with a brace."""
    return btrim(to_json(struct(*fields), _KEEP_NULLS), lit("{}"))


def json_head() -> Column:
    """Build the ``{"user_id":...,"context":...,`` fragment from the corresponding columns."""
    return concat(lit("{"), _members(HEAD_FIELDS), lit(","))


def json_member(field: str) -> Column:
    """Serialize the named column as a ``"field":...`` fragment."""
    return _members([field])


def json_body() -> Column:
    """Build the ``"item_id":...,"explanation_doc":...`` fragment, omitting a null explanation but no other nulls."""
    required_fields = [field for field in BODY_FIELDS if field != "explanation_doc"]
    return when(isnull("explanation_doc"), _members(required_fields)).otherwise(
        _members(BODY_FIELDS)
    )


def json_end() -> Column:
    """Build the closing ``,"tags":...}`` fragment."""
    return concat(lit(","), _members(["tags"]), lit("}"))


def record_json() -> Column:
    """Serialize the ``RECORD_FIELDS`` columns as one element of ``items.json``."""
    return concat(json_head(), json_body(), json_end())


def nest_profile() -> Column:
    """Combine the flat profile columns into a struct, with the counts nested under ``itemCounts``."""
    return struct(
        *[col(column).alias(field) for field, column in _IDENTITY_FIELDS.items()],
        struct(
            *[col(column).alias(field) for field, column in _COUNT_FIELDS.items()]
        ).alias("itemCounts"),
        col("recent_items").alias("recentItemCount"),
    )


def flatten_profile(struct_column: str) -> list[Column]:
    """Flatten a profile struct into columns. The inverse of ``nest_profile``."""
    fields = (
        _IDENTITY_FIELDS
        | {f"itemCounts.{field}": column for field, column in _COUNT_FIELDS.items()}
        | {"recentItemCount": "recent_items"}
    )
    return [
        col(f"{struct_column}.{field}").alias(column)
        for field, column in fields.items()
    ]


def metadata_json() -> Column:
    """The text of ``metadata.json``: the nested profile, indented by two spaces."""
    pretty_json = to_json(nest_profile(), _KEEP_NULLS | {"pretty": "true"})
    return regexp_replace(pretty_json, r'(\n +"\w+") :', "$1:")


def json_outline(text: ColumnLike) -> Column:
    """Normalize JSON by sorting keys, removing whitespace and emptying string values. Return null if malformed.

    Two documents are equivalent if their outlines and parsed strings are equal, regardless of string length.
    """
    key_or_value_pattern = f'"(?:({_STRING_CONTENT})(?="\\s*:)|{_STRING_CONTENT})"'
    return when(
        is_json(text),
        to_json(try_parse_json(regexp_replace(text, key_or_value_pattern, '"$1"'))),
    )


def is_json(text: ColumnLike) -> Column:
    """Check whether the entire text is exactly one JSON value.

    Spark's parsers ignore trailing content. To detect it, wrap the text in an array followed by a sentinel, which
    must parse as the second element. The sentinel is the text's own hash, so the text cannot contain it.
    """
    text = as_column(text).cast("string")
    sentinel = xxhash64(text).cast("string")
    parsed = parse_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        **_STRICT_JSON_OPTIONS,
    )
    return get(parsed, 1).eqNullSafe(sentinel)


def parse_json(text: ColumnLike, data_type: str, **options: str) -> Column:
    """Parse text or UTF-8 bytes with ``from_json``, lifting its default limit of 20 million characters per string."""
    return from_json(
        as_column(text).cast("string"),
        data_type,
        {"maxStringLen": str(2**31 - 1), **options},
    )


def parse_json_strict(text: ColumnLike, data_type: str) -> Column:
    """Parse JSON as ``data_type``. Return null unless it is a single well-formed value of that type.

    ``from_json`` alone would return partial results. It reports corrupt records only for a top-level
    struct, so the text is wrapped in one.
    """
    wrapped = concat(lit('{"value":'), as_column(text).cast("string"), lit("}"))
    wrapper_schema = f"value {data_type}, damaged string"
    parsed = parse_json(
        wrapped,
        wrapper_schema,
        columnNameOfCorruptRecord="damaged",
        **_STRICT_JSON_OPTIONS,
    )
    valid_value = get(
        F.filter(array(parsed), lambda result: result["damaged"].isNull()), 0
    )["value"]
    return when(is_json(text), valid_value)
