"""Shared steps for exact similarity joins: duplicate grouping, paging, link counts and connected components.

A join assigns each item to a home *cell* (``resident`` is true) and replicates it to other cells, so that any two
similar items are compared exactly once: as two residents, or as a resident and a replica. Large cells are split into
pages of bounded size, and each page pair is compared independently. Tasks emit link counts and a spanning forest,
never the matching pairs themselves.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from quizcrate.functions.scalars import sum_where
from quizcrate.operators.files import Batches, map_batches, spread
from quizcrate.operators.graphs import connected_components
from quizcrate.operators.groups import with_group_totals
from quizcrate.operators.joins import skew_join
from quizcrate.runtime import materialize

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
Matcher = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Pairs]


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Add each ``fingerprint`` group's minimum ``id`` as ``representative`` and its row count as ``copies``.

    ``items`` must be materialized. Both columns are null for a null fingerprint, which marks an unmatchable item.
    """
    return with_group_totals(
        items,
        "fingerprint",
        F.min("id").alias("representative"),
        count("*").alias("copies"),
    )


def assign_page_pairs(
    assignments: DataFrame, cell_keys: Sequence[str], page_load: int
) -> DataFrame:
    """Add ``page`` and replicate each row for every page pair ``low <= high`` that includes its page.

    ``assignments`` must be materialized and have the ``cell_keys`` columns, ``id``, ``resident`` and ``load``. Each
    page's total load is about ``page_load``. Replicas go in the last pages, which are not paired with each other.

    The result has a merge hint to prevent broadcasting it in a join. Spark estimates it to be no larger than
    ``assignments``, but a cell's rows are replicated for each of its pages.
    """
    is_resident = col("resident")
    cell_stats = assignments.groupBy(*cell_keys).agg(
        count("*").alias("n_items"),
        ceil(sum_where(is_resident, "load") / page_load).cast("int").alias("homes"),
        ceil(sum_where(~is_resident, "load") / page_load).cast("int").alias("lodgings"),
    )
    joined = skew_join(
        assignments,
        materialize(cell_stats.filter("n_items > 1 AND homes > 0")),
        cell_keys,
    )
    return (
        joined.withColumn(
            "page",
            expr(
                "if(resident, pmod(hash(id), homes), homes + pmod(hash(id), lodgings))"
            ),
        )
        .withColumn(
            "other", expr("explode(sequence(0, homes + if(resident, lodgings, 0) - 1))")
        )
        .selectExpr(
            *cell_keys,
            "least(page, other) AS low",
            "greatest(page, other) AS high",
            "page",
            "id",
        )
        .hint("merge")
    )


def tally_links(
    page_pairs: DataFrame, cell_keys: Sequence[str], match: Matcher
) -> DataFrame:
    """Return ``(id, n_links, root)``: each linked item's link count and component root within each page pair.

    ``page_pairs`` is the output of ``assign_page_pairs`` plus ``copies`` and any columns ``match`` needs. ``match``
    takes a page pair's rows and each page's row indices, and yields arrays of linked row indices, each pair once.
    """
    pair_keys = [*cell_keys, "low", "high"]
    sorted_pairs = spread(page_pairs, *pair_keys).sortWithinPartitions(
        *pair_keys, "page"
    )
    return map_batches(
        sorted_pairs,
        partial(_compare_page_pairs, pair_keys, match),
        "id long, n_links long, root long",
    )


def _compare_page_pairs(
    meeting: list[str], match: Matcher, batches: Batches
) -> Iterator[tuple]:
    for batch in _group_sorted_batches(batches, meeting):
        pages, ids, copies = (
            batch[name].to_numpy() for name in ("page", "id", "copies")
        )
        build_rows, probe_rows = (
            np.flatnonzero(pages == batch[side][0].as_py()) for side in ("low", "high")
        )
        if len(batch) < 2 or not build_rows.size or not probe_rows.size:
            continue
        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for left, right in match(batch, build_rows, probe_rows):
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = _union_components(roots, left, right)
        linked = np.flatnonzero(n_links)
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        yield from zip(
            ids[linked].tolist(),
            n_links[linked].tolist(),
            min_ids[roots[linked]].tolist(),
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _group_sorted_batches(
    batches: Batches, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per distinct value of the integer columns ``keys``."""
    buffered, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            if (key := key_values[start].tolist()) != current_key and buffered:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch[start:stop])
            current_key = key
    if buffered:
        yield pa.concat_batches(buffered)


def with_link_components(members: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the output of ``group_exact_duplicates``.

    ``n_links`` includes exact duplicates. ``component_id`` is the minimum id in the item's connected component.
    """
    degrees = link_counts.groupBy(col("id").alias("representative")).agg(
        F.sum("n_links").alias("degree")
    )
    roots = connected_components(link_counts.select("id", "root")).toDF(
        "representative", "root"
    )
    return skew_join(
        members, degrees.join(roots, "representative", "left"), "representative", "left"
    ).selectExpr(
        *members.columns,
        "nvl(degree, 0) + nvl(copies, 1) - 1 AS n_links",
        "coalesce(root, representative, id) AS component_id",
    )
