"""Column helpers for counts, timestamps and strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    sha2,
    substring_index,
    to_date,
    translate,
    trunc,
    when,
    zeroifnull,
)

ColumnLike = Column | str

# Render types that are counted separately in a profile.
RENDER_TYPES = ("ASSESSMENT", "LIVE", "VIDEO")


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(count: ColumnLike) -> Column:
    """Replace a null count, such as from an outer join or an empty sum, with 0."""
    return zeroifnull(count)


def sum_where(condition: Column, amount: ColumnLike) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(when(condition, as_column(amount))))


def is_after(timestamp: ColumnLike, cutoff: str) -> Column:
    """Check whether ``timestamp`` is strictly later than ``cutoff``, an ISO date or timestamp.

    The literal is coerced to the column's type, which avoids time zone shifts and allows Parquet predicate pushdown.
    """
    return as_column(timestamp) > cutoff


def month_start(timestamp: ColumnLike) -> Column:
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: ColumnLike) -> Column:
    """Format a timestamp as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return coalesce(
        substring_index(to_date(timestamp).cast("string"), "-", 2), lit("unknown")
    )


def render_kind(render_type: ColumnLike) -> Column:
    """Map exact ``RENDER_TYPES`` matches to ``assessment``, ``live`` or ``video``, and anything else to ``other``."""
    return when(
        as_column(render_type).isin(*RENDER_TYPES), lower(render_type)
    ).otherwise("other")


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def in_quarter_sample(key: ColumnLike) -> Column:
    """Check whether the key is in a deterministic 25% sample: its SHA-256 hex digest starts with 0, 1, 2 or 3."""
    return sha2(key, 256) < "4"
