"""Mix sources to target weights by upsampling and downsampling whole documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    md5,
    regexp_count,
    struct,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from quizcrate.llm.frames import (
    WORD,
    join_lookup,
    deterministic_uniform,
    sanitize_text,
    with_struct_fields,
    workspace,
)
from quizcrate.operators.groups import with_running_totals
from quizcrate.runtime import materialize
from quizcrate.storage import unique_name

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, defaulting to ``others``."""
    if min(others, *weights.values(), 0) < 0:
        raise ValueError("weights must not be negative")

    def with_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(others))))

    return with_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``cycle`` round-robin to sources in code-point order, nulls last."""

    def with_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(sources, [asc_nulls_last("source")], rank=lit(1))
        index = ((col("rank") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in cycle])[index]
        ).drop("rank")

    return with_weights


def with_word_counts(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in the text (0 for null text)."""
    return documents.withColumn(
        "size", regexp_count(sanitize_text(), lit(WORD)).cast("long")
    )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return ``(source, source_size, weight, target, rate)`` for documents with a ``source`` and a ``size`` in tokens.

    ``budget`` times the total size is allocated to the sources by weight. Each target is capped at ``max_rate`` times
    the source size; the excess is redistributed, or left unused if all sources are capped. Null is treated as a
    regular source, and a null size counts as 0. Sources are never collected to the driver, so there may be any number.
    """
    with workspace(documents.sparkSession) as checkpoint:
        totals = checkpoint(
            documents.groupBy("source").agg(
                zeroifnull(F.sum("size")).alias("source_size")
            )
        )
        sources = checkpoint(
            weight_fn(totals).select("source", "source_size", "weight")
        )
        max_target = col("source_size") * float(max_rate)
        target = least(
            col("weight") * _tokens_per_weight(sources, max_target, budget), max_target
        )
        rate = least(
            zeroifnull(try_divide(target, "source_size")), lit(float(max_rate))
        )
        return materialize(sources.withColumns({"target": target, "rate": rate}))


def _tokens_per_weight(sources: DataFrame, max_target: Column, budget: float) -> float:
    """Compute tokens per unit weight by water-filling: redistribute the excess until no more sources are capped."""
    level, prev_n_capped = 0.0, -1
    while True:
        capped = col("weight") * level >= max_target
        sum_cols = (
            col("source_size"),
            when(capped, max_target),
            when(~capped, col("weight")),
        )
        n_capped, total, capped_tokens, uncapped_weight = sources.agg(
            count_if(capped), *map(F.sum, sum_cols)
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            return level
        level = (budget * total - (capped_tokens or 0)) / uncapped_weight
        prev_n_capped = n_capped


def with_copy_counts(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the ``source_size``, ``target`` and ``rate`` of each document's source, and its number of ``copies``.

    ``copies`` is the rate rounded down, plus one with probability equal to its fractional part. Sampling hashes
    ``seed`` and ``doc_id``, so it is deterministic and rows with the same id, including null, get the same draw.
    Documents whose source is not in the plan are dropped.
    """
    join_key, quota_col = (
        unique_name(label).replace("-", "_") for label in ("key", "quota")
    )
    # Hash the source to keep lookup rows fixed-width, and map null to a non-null join key.
    source_key = coalesce(unhex(md5(col("source").cast("string"))), lit(b""))
    quotas = plan.select(
        source_key.alias(join_key),
        struct("source_size", "target", "rate").alias(quota_col),
    )
    rate = col(quota_col)["rate"]
    copies = floor(rate) + (
        deterministic_uniform(lit(seed), "doc_id") < rate - floor(rate)
    ).cast("long")
    joined = join_lookup(documents.withColumn(join_key, source_key), quotas, join_key)
    return with_struct_fields(joined, col(quota_col).withField("copies", copies)).drop(
        join_key, quota_col
    )


def mix_documents(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of ``documents``, unchanged, the number of times computed by ``with_copy_counts``."""
    counted = with_copy_counts(
        documents.select("doc_id", "source", struct("*").alias("row")), plan, seed
    )
    return counted.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")
