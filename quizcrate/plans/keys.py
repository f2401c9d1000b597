"""Compact binary encoding of ids, for plans that use them as join keys and never output them."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    octet_length,
    substring,
    unhex,
    when,
)

from quizcrate.sources.snapshot import Snapshot

# The 1-based start position and the length of each group of hex digits in a UUID.
_UUID_GROUPS = {1: 8, 10: 4, 15: 4, 20: 4, 25: 12}
_UUID_LENGTH, _UUID_BYTES = 36, 16

# The join keys from a container to its revisions, and from a revision to its tags.
_JOIN_IDS = {
    "pool": ["id"],
    "item": ["id", "poolId"],
    "challenge": ["id"],
    "challenge_item": ["challengeId", "itemRevisionId"],
    "item_revision": ["id"],
    "item_tag": ["id"],
    "item_tag_mapping": ["itemRevisionId", "itemTagId"],
}


def packed_id(column: str) -> Column:
    """Encode an id as collision-free binary. This shrinks hex digits, which shuffle compression cannot do.

    A canonical lowercase UUID becomes its 16 bytes. Any other id is kept in full, padded so it is never 16 bytes long.
    """
    id_str = col(column).cast("string")
    id_bytes = id_str.cast("binary")
    dashes = concat(
        *[substring(id_bytes, start - 1, 1) for start in _UUID_GROUPS if start > 1]
    )
    hex_digits = concat(
        *[substring(id_bytes, start, length) for start, length in _UUID_GROUPS.items()]
    )
    is_uuid_like = (
        (octet_length(id_str) == _UUID_LENGTH)
        & (dashes == lit(b"----"))
        & (id_str == lower(id_str))
    )
    fallback = when(octet_length(id_str) < _UUID_BYTES, id_bytes).otherwise(
        concat(id_bytes, lit(b"\0"))
    )
    return coalesce(when(is_uuid_like, unhex(hex_digits.cast("string"))), fallback)


def with_binary_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Binary-encode ``columns``, dropping rows with a null in any of them, which an inner join could not match."""
    # Make the keys non-nullable, or Spark would encode each one a second time just for the null check.
    encoded_columns = {
        column: coalesce(packed_id(column), lit(b"")) for column in columns
    }
    return df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns)
    ).withColumns(encoded_columns)


def encode_snapshot_ids(snapshot: Snapshot) -> Snapshot:
    """Return the snapshot with binary-encoded join keys for containers, members and tags. Owner ids are unchanged."""

    def encode_table(table: str) -> DataFrame:
        return with_binary_ids(snapshot[table], *_JOIN_IDS[table])

    return snapshot.with_tables(
        **{table: partial(encode_table, table) for table in _JOIN_IDS}
    )
