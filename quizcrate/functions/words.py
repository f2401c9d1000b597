"""Text tokenization for the models."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from quizcrate.functions.scalars import ColumnLike

_LINKS_KEYS_AND_ESCAPES = r'https?:[^\s"]*|"\w+":|\\[nrt]'


def distinct_words(text: ColumnLike) -> Column:
    """Return the distinct lowercase words in plain text or JSON, excluding URLs and JSON keys."""
    cleaned_text = regexp_replace(
        lower(coalesce(text, lit(""))), _LINKS_KEYS_AND_ESCAPES, " "
    )
    return array_distinct(regexp_extract_all(cleaned_text, lit(r"\p{L}{2,}"), 0))
