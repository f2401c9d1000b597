"""Extract and rewrite links. Documents are searched as opaque text and never parsed."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from quizcrate.functions.scalars import ColumnLike

# Uploaded images are named <stem>-<number>.<letters>. The pattern is unanchored, so clip-1.mp4 matches as clip-1.mp.
IMAGE_NAME = r"[a-zA-Z0-9_-]+-[0-9]+\.[a-zA-Z]+"

_HTTP_SCHEME_PATTERN = r"(?i)https?://"


def image_link_pattern(prefix: str) -> str:
    """Build a regex that matches an image link and captures the image name in group 1."""
    return f"{re.escape(prefix)}({IMAGE_NAME})"


def concat_search_text(*texts: ColumnLike) -> Column:
    """Concatenate strings or string arrays with newlines, so a link match cannot span two values."""
    return concat_ws("\n", *texts)


def extract_image_names(text: ColumnLike, prefix: str) -> Column:
    """Extract the name from every image link in ``text``, in order and including duplicates."""
    return regexp_extract_all(text, lit(image_link_pattern(prefix)), 1)


def extract_image_urls(text: ColumnLike, prefix: str) -> Column:
    """Extract every full image URL in ``text``, in order and including duplicates."""
    return regexp_extract_all(text, lit(image_link_pattern(prefix)), 0)


def name_from_url(url: ColumnLike, prefix: str) -> Column:
    return substr(url, lit(len(prefix) + 1))


def rewrite_image_links(
    text: ColumnLike, prefix: str, new_prefix: str, excluded_names: ColumnLike
) -> Column:
    """Replace ``prefix`` with ``new_prefix`` in each image link, skipping names in the ``excluded_names`` array."""

    def append_link(segment: Column, name: Column) -> Column:
        link_prefix = when(array_contains(excluded_names, name), prefix).otherwise(
            new_prefix
        )
        return concat_ws("", segment, concat(link_prefix, name))

    text_segments = split(text, image_link_pattern(prefix))
    return array_join(
        zip_with(text_segments, extract_image_names(text, prefix), append_link), ""
    )


def _unescape_slashes(text: ColumnLike) -> Column:
    return replace(text, lit("\\/"), lit("/"))


def extract_image_names_lenient(text: ColumnLike, prefix: str) -> Column:
    """Extract file names from anything that looks like a link to the image host, including malformed links.

    Accepts HTTP or HTTPS, any case, escaped slashes, subfolders and any extension. A link with a
    trailing slash yields an empty name.
    """
    host_and_folder = prefix.split("://", 1)[-1]
    pattern = f"{_HTTP_SCHEME_PATTERN}{re.escape(host_and_folder)}([A-Za-z0-9._/-]*)"
    paths = regexp_extract_all(_unescape_slashes(text), lit(pattern), 1)
    return transform(
        paths, lambda path: rtrim(substring_index(path, "/", -1), lit("."))
    )


def extract_link_hosts(text: ColumnLike) -> Column:
    """Extract the host of every HTTP or HTTPS link in ``text``, without normalizing it."""
    return regexp_extract_all(
        _unescape_slashes(text), lit(f"{_HTTP_SCHEME_PATTERN}([A-Za-z0-9.-]+)"), 1
    )
