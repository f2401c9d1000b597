"""Column expressions for username-based file names and email address validation."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, trim, when

from quizcrate.functions.scalars import ColumnLike, as_column, ascii_lower

# File names are limited to 255 bytes, four of which are reserved for ".zip".
MAX_USERNAME_BYTES = 251

_UNSAFE_PATH_PATTERN = r"\A\.+\z|[/\\\x00-\x1f]"
_VALID_EMAIL_PATTERN = r"\A[^@\x00-\x20]+@[^@\x00-\x20]+\z"


def username_fault(username: ColumnLike) -> Column:
    """Return the reason a username is not a valid file name (``empty``, ``unsafe``, ``too_long``), or null if valid."""
    name = as_column(username)
    return (
        when(name.isNull() | (name == ""), "empty")
        .when(name.rlike(_UNSAFE_PATH_PATTERN), "unsafe")
        .when(octet_length(name) > MAX_USERNAME_BYTES, "too_long")
    )


def format_path(template: str, name: ColumnLike) -> Column:
    """Substitute ``name`` for the ``{}`` placeholder in ``template``. Return null if ``name`` is null."""
    prefix, suffix = template.split("{}")
    return concat(lit(prefix), name, lit(suffix))


def usable_address(address: ColumnLike) -> Column:
    """Trim and lowercase the address. Return null unless it matches ``text@text`` with no whitespace."""
    normalized = ascii_lower(trim(address))
    return when(normalized.rlike(_VALID_EMAIL_PATTERN), normalized)
