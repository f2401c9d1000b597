"""64-bit digests for change detection. They are not cryptographic and do not protect against tampering."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, xxhash64

from quizcrate.functions.scalars import ColumnLike


def record_digest(
    head_digest: ColumnLike, body_digest: ColumnLike, end_digest: ColumnLike
) -> Column:
    """Compute a record's digest from the ``xxhash64`` of each of its JSON fragments."""
    return xxhash64(head_digest, body_digest, end_digest)


def asset_digest(name: ColumnLike, content: ColumnLike) -> Column:
    return xxhash64(name, content)


def multiset_digest(digest_sql: str) -> Column:
    """Aggregate a group's non-null digests, including duplicates, into one order-independent digest.

    Return null if there are none. The digests are summed in three 22-bit chunks, so that even a trillion
    rows cannot cause an overflow.
    """
    sums = [
        f"sum(shiftrightunsigned({digest_sql}, {shift}) & {2**22 - 1})"
        for shift in (0, 22, 44)
    ]
    return expr(f"nvl2({sums[0]}, xxhash64({', '.join(sums)}), NULL)")
