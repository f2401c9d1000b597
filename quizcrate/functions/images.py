"""Extract image metadata from file names and header bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    decode,
    encode,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    substring,
    substring_index,
    try_divide,
    when,
)

from quizcrate.functions.scalars import ColumnLike, as_column, ascii_lower

# Leading magic bytes for each image format.
SIGNATURES = {
    "png": b"\x89PNG\r\n\x1a\n",
    "jpeg": b"\xff\xd8\xff",
    "gif": b"GIF8",
    "svg": b"<svg",
}


def get_extension(name: ColumnLike) -> Column:
    """Return the lowercased text after the last dot, or an empty string if there is no dot."""
    return ascii_lower(regexp_extract(name, r"\.([^.]*)\z", 1))


def stem(name: ColumnLike) -> Column:
    """Return the lowercased text before the first dot, or the whole name if there is no dot."""
    return ascii_lower(substring_index(name, ".", 1))


def detect_format(content: ColumnLike) -> Column:
    """Detect the format from magic bytes: a ``SIGNATURES`` key, ``unreadable`` (null), ``empty`` or ``other``."""
    detected_format = when(isnull(content), "unreadable").when(
        octet_length(content) == 0, "empty"
    )
    for image_format, signature in SIGNATURES.items():
        detected_format = detected_format.when(
            substring(content, 1, len(signature)) == lit(signature), image_format
        )
    return detected_format.otherwise("other")


def extension_matches_format(
    file_extension: ColumnLike, detected_format: ColumnLike
) -> Column:
    """Check whether the extension is a standard one for the detected image format."""
    expected_format = when(as_column(file_extension) == "jpg", "jpeg").otherwise(
        as_column(file_extension)
    )
    return expected_format.isin(*SIGNATURES) & (
        expected_format == as_column(detected_format)
    )


def aspect_ratio(content: ColumnLike, default: float = 4 / 3) -> Column:
    """Return width / height from a PNG, GIF or JPEG header, or ``default`` if no positive dimensions are found."""

    def decode_big_endian(*byte_cols: Column) -> Column:
        return conv(F.hex(concat(*byte_cols)), 16, 10).try_cast("double")

    def read_bytes(data: ColumnLike, start: int, length: int = 1) -> Column:
        return substring(data, start, length)

    # A JPEG frame header: marker, length, sample precision, then height and width.
    frame = regexp_extract(
        decode(content, "ISO-8859-1"), r"(?s)\xff[\xc0-\xc2]\x00.\x08(....)", 1
    )
    frame = encode(frame, "ISO-8859-1")
    detected_format = detect_format(content)
    dimensions = {
        "png": (
            decode_big_endian(read_bytes(content, 17, 4)),
            decode_big_endian(read_bytes(content, 21, 4)),
        ),
        "gif": (
            decode_big_endian(read_bytes(content, 8), read_bytes(content, 7)),
            decode_big_endian(read_bytes(content, 10), read_bytes(content, 9)),
        ),
        "jpeg": (
            decode_big_endian(read_bytes(frame, 3, 2)),
            decode_big_endian(read_bytes(frame, 1, 2)),
        ),
    }
    ratio = coalesce(
        *[
            when(detected_format == name, try_divide(*dimensions[name]))
            for name in dimensions
        ]
    )
    return when(ratio > 0, ratio).otherwise(default)
