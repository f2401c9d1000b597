"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    replace,
    shiftrightunsigned,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quizcrate.functions.scalars import ColumnLike
from quizcrate.llm.arrays import slice_texts
from quizcrate.operators.joins import Keys, as_key_list, skew_join
from quizcrate.runtime import (
    Materializer,
    default_settings,
    scratch_tables,
    ship_package,
    staged_job_settings,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"\S+"
WHITE_SPACE = " \t\n\v\f\r"
BROADCAST_ROWS = 1_000_000

_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results to shared storage until the context exits."""
    with staged_job_settings(spark), default_settings(
        spark, _JOIN_SETTINGS
    ), scratch_tables(spark) as materialize_temp:
        yield materialize_temp


def sanitize_text(text: ColumnLike = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace characters with spaces. Splitting on one character is much faster than matching words."""
    for character in WHITE_SPACE.strip(" "):
        text = replace(text, lit(character), lit(" "))
    return text


def deterministic_uniform(*seeds: ColumnLike) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seeds``, so task retries give the same result."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated once; Catalyst might otherwise recompute it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, replacing any with the same name. Downstream filters do not recompute it."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.drop(*field_names).select("*", inline(array(struct_col)))


def annotate_texts(
    df: DataFrame, annotator: Callable[[pa.Array], tuple], schema: str
) -> DataFrame:
    """Add the columns ``annotator`` computes on size-bounded slices of whole texts. Only the text is sent to Python."""
    ship_package(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def annotate(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.StructArray.from_arrays(annotator(texts[span]), struct_type.names)
            for span in slice_texts(texts)
        ]
        # The worker outlives the task, so release unused memory for the executor's other workers.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return with_struct_fields(df, annotate(sanitize_text()))


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized table with a few fixed-width columns is small enough to broadcast."""
    return stored.count() <= BROADCAST_ROWS


def join_lookup(df: DataFrame, stored: DataFrame, on: Keys) -> DataFrame:
    """Join a materialized lookup table with a few fixed-width columns: broadcast it if small, otherwise shuffle."""
    return (
        df.join(broadcast(stored), as_key_list(on))
        if fits_broadcast(stored)
        else skew_join(df, stored, on)
    )
