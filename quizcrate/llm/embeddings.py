"""Exact near-duplicate detection for embeddings, using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``. If the coordinates
are split into blocks and this distance budget is divided in proportion to block width, the vectors are within budget
in at least one block. A range join on each block generates candidates, which are verified on the full vectors. A
random rotation first spreads the variance evenly, so that all blocks are about equally selective.

Each block can be partitioned across tasks by its own grid. When grids are too coarse to separate most vectors, it
shuffles less data to send the vectors once and range-join all blocks in the same task. Both give the same links.

The rotated coordinates are quantized to integers, with budgets widened to cover the rounding error. Block distances
are then exact, so all tasks agree on the first block that matches a pair, and only that block counts it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from quizcrate.llm.arrays import pack_bytes, sparse_flatnonzero, unpack_bytes
from quizcrate.llm.cells import (
    Pairs,
    group_exact_duplicates,
    assign_page_pairs,
    tally_links,
    with_link_components,
)
from quizcrate.llm.frames import workspace
from quizcrate.llm.rtree import RTree
from quizcrate.runtime import materialize, ship_package

PAGE_VALUES = 1 << 20
_CELL_KEY = ["width", "block", "cell"]
# Squared distances at this scale are integers that float32 represents exactly.
_QUANTIZATION_SCALE = 1024
_LEAF_SIZE = 256
_ROWS_PER_CHUNK = 1024
_VALUES_PER_CHUNK = 1 << 16
_ALL_BLOCKS = -1
# Each replica in a cell causes about one extra resident row to be shuffled.
_ROWS_SENT_PER_PLACE = 2

Grids = dict[int, list[np.ndarray]]


@dataclass(frozen=True)
class Subspaces:
    """Executor-side join logic on blocks of ``block_width`` coordinates, for cosine similarity >= ``threshold``."""

    threshold: float
    block_width: int

    def blocks(self, width: int) -> list[tuple[slice, int]]:
        """Return each block's slice and squared-distance budget, allowing a rounding error of 1 per coordinate."""
        axis_budget = (
            _QUANTIZATION_SCALE * math.sqrt((2 - 2 * self.threshold) / width) + 1.001
        ) ** 2
        bounds = [
            (start, min(start + self.block_width, width))
            for start in range(0, width, self.block_width)
        ]
        return [
            (slice(start, stop), int((stop - start) * axis_budget))
            for start, stop in bounds
        ]

    def places(
        self, codes: np.ndarray, grid: list[np.ndarray] | None
    ) -> Iterator[tuple]:
        """Yield ``(block, rows, cells, resident)``: each vector's home cell and higher-numbered cells within budget."""
        if grid is None:
            yield _ALL_BLOCKS, np.arange(len(codes)), np.zeros(
                len(codes), np.int64
            ), np.ones(len(codes), bool)
            return
        for block, (axes, budget) in enumerate(self.blocks(codes.shape[1])):
            row_indices, cells, home_cells = _find_cells_in_range(
                codes[:, axes], grid[axes], budget
            )
            mask = cells >= home_cells
            yield block, row_indices[mask], cells[mask], (cells == home_cells)[mask]

    def route(
        self, grids: Grids, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for width, batch in _batch_by_width(batches, _ROWS_PER_CHUNK):
            for block, row_indices, cells, is_resident in self.places(
                _read_quantized_vectors(batch), grids.get(width)
            ):
                columns = {
                    "id": batch["id"].take(row_indices),
                    "cell": cells,
                    "resident": is_resident,
                }
                yield pa.record_batch(
                    columns
                    | {
                        "width": np.full_like(cells, width),
                        "block": np.full_like(cells, block),
                    }
                )

    def links(
        self, batch: pa.RecordBatch, build_rows: np.ndarray, probe_rows: np.ndarray
    ) -> Pairs:
        """Range-join two pages by block and verify the candidates. Only the first matching block emits a link."""
        codes = _read_quantized_vectors(batch)
        vectors = _read_scaled_vectors(batch)
        assigned_block = batch["block"][0].as_py()
        blocks = [
            (np.ascontiguousarray(codes[:, axes]), budget)
            for axes, budget in self.blocks(codes.shape[1])
        ]
        total_budget = sum(budget + 1 for _, budget in blocks)
        sq_norms = _rowwise_dot(vectors, vectors)
        chunk_size = -(-_VALUES_PER_CHUNK // codes.shape[1])
        for block in (
            range(len(blocks)) if assigned_block == _ALL_BLOCKS else [assigned_block]
        ):
            for candidates in _range_join(*blocks[block], build_rows, probe_rows):
                # Prune on the previous block: true matches never exceed the total budget, but most false positives do.
                diffs = np.subtract(*blocks[block - 1][0].take(candidates, axis=0))
                candidates = candidates.compress(
                    _rowwise_dot(diffs, diffs) <= total_budget, axis=1
                )
                for start in range(0, candidates.shape[1], chunk_size):
                    pairs = candidates[:, start : start + chunk_size]
                    cosines = _rowwise_dot(*vectors.take(pairs, axis=0)) / np.sqrt(
                        sq_norms[pairs].prod(axis=0)
                    )
                    pairs = pairs[:, cosines >= self.threshold]
                    for points, budget in blocks[:block]:
                        if pairs.size:
                            diffs = np.subtract(*points.take(pairs, axis=0))
                            pairs = pairs[:, _rowwise_dot(diffs, diffs) > budget]
                    if pairs.size:
                        yield pairs[0], pairs[1]


def _range_join(
    points: np.ndarray, budget: int, build_rows: np.ndarray, probe_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the unique pairs of row indices within a squared distance of ``budget``, as ``(2, n)`` arrays."""

    def is_near_box(
        queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        # Use column-major order: NumPy is much faster along the many rows than along a block's few coordinates.
        diffs = np.array(queries, order="F")
        diffs -= np.minimum(np.maximum(diffs, low), high)
        return _rowwise_dot(diffs, diffs) <= budget

    # Append two coordinates so that a single matrix product gives the squared distances.
    sq_norms = _rowwise_dot(points, points)
    left = np.column_stack([-2 * points, sq_norms, np.ones_like(sq_norms)])
    right = np.column_stack([points, np.ones_like(sq_norms), sq_norms])
    # In a self-join, compare points within the leaf first and skip points from leaves already processed.
    pending = np.ones(len(points), bool)
    is_self_join = build_rows[0] == probe_rows[0]
    for leaf, nearby_rows in RTree(points, build_rows, _LEAF_SIZE).search(
        probe_rows, is_near_box
    ):
        leaf_matrix, pending[leaf] = left[leaf].T.copy(), False
        nearby_rows = nearby_rows[pending[nearby_rows]]
        pairs = (
            [leaf[np.argwhere(np.triu(right[leaf] @ leaf_matrix <= budget, 1)).T]]
            if is_self_join
            else []
        )
        for start in range(0, len(nearby_rows), _ROWS_PER_CHUNK):
            chunk = nearby_rows[start : start + _ROWS_PER_CHUNK]
            row, column = np.divmod(
                sparse_flatnonzero(right.take(chunk, axis=0) @ leaf_matrix <= budget),
                len(leaf),
            )
            pairs.append(np.stack([leaf[column], chunk[row]]))
        if pairs:
            yield np.concatenate(pairs, axis=1)


def _find_cells_in_range(
    points: np.ndarray, splits: list[np.ndarray], budget: int
) -> tuple[np.ndarray, ...]:
    """Return the point's row index, the cell and the point's home cell for every grid cell within budget of a point."""
    row_indices = np.arange(len(points))
    sq_dists = np.zeros(len(points))
    cells = home_cells = np.zeros(len(points), np.int64)
    for values, axis_splits in zip(points.T, splits):
        edges = np.concatenate([[-np.inf], axis_splits, [np.inf]])
        diffs = values[:, None] - np.clip(values[:, None], edges[:-1], edges[1:])
        totals = sq_dists[:, None] + diffs[row_indices] ** 2
        in_range, bucket = np.nonzero(totals <= budget)
        row_indices = row_indices[in_range]
        sq_dists = totals[in_range, bucket]
        cells = cells[in_range] * (len(edges) - 1) + bucket
        home_cells = home_cells * (len(edges) - 1) + np.searchsorted(
            axis_splits, values
        )
    return row_indices, cells, home_cells[row_indices]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _read_scaled_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Read vectors as float64, each scaled by a power of two to keep squares in range without changing cosines."""
    vectors = (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _read_quantized_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return (
        unpack_bytes(batch["code"])[0]
        .view(np.int16)
        .astype(np.float32)
        .reshape(len(batch), -1)
    )


def _batch_by_width(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for width in batch["width"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["width"], width))
            yield from (
                (width, rows[start : start + max_rows])
                for start in range(0, len(rows), max_rows)
            )


@lru_cache(maxsize=4)
def _build_rotation_matrix(width: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def _quantize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for width, batch in _batch_by_width(batches, _ROWS_PER_CHUNK):
        vectors = _read_scaled_vectors(batch)
        rotated = (
            vectors
            @ _build_rotation_matrix(width)
            * (_QUANTIZATION_SCALE / np.sqrt(_rowwise_dot(vectors, vectors)))[:, None]
        )
        codes = np.rint(rotated).astype(np.int16).ravel()
        yield batch.append_column(
            "code", pack_bytes(codes, np.arange(len(batch) + 1) * width)
        )


def _fit_grids(
    quantized: DataFrame, subspaces: Subspaces, page_values: int, sample_size: int
) -> Grids:
    """Split each axis at sample quantiles into enough buckets that a cell's residents fill about one page.

    The grid for a vector width is skipped if it would replicate each vector to more tasks than there are pages.
    """
    sample = (
        quantized.orderBy(xxhash64("id"))
        .select("width", "code")
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
    )
    sample_weight = quantized.count() / max(len(sample), 1)
    grids = {}
    for width, batch in _batch_by_width(sample.to_batches(), sample_size):
        codes, n_buckets, n_pages = (
            _read_quantized_vectors(batch),
            np.ones(width, int),
            len(batch) * sample_weight * width / page_values,
        )
        for axes, _ in subspaces.blocks(width):
            while n_buckets[axes].prod() < n_pages:
                n_buckets[axes.start + n_buckets[axes].argmin()] += 1
        quantiles = (
            np.quantile(axis, np.arange(1, n) / n)
            for axis, n in zip(codes.T, n_buckets)
        )
        grid, probes = [np.unique(np.floor(splits)) for splits in quantiles], codes[
            :_LEAF_SIZE
        ]
        n_assignments = sum(
            len(cells) for _, _, cells, _ in subspaces.places(probes, grid)
        )
        if _ROWS_SENT_PER_PLACE * n_assignments < n_pages * len(probes):
            grids[width] = grid
    return grids


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_width: int = 8,
    page_values: int = PAGE_VALUES,
    grid_sample: int = 10_000,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and return ``(vec_id, n_links, component_id, kept)``.

    Every such pair is found and verified in double precision. ``n_links`` counts directly linked vectors,
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true for that id. An ``embedding``
    that is null, empty or all zeros, or contains a null or non-finite value, has no links; vectors of different
    lengths never link. Rows with a null id are dropped, and duplicate ids keep only the minimum vector.

    Identical vectors are deduplicated before the join. A task holds two pages of about ``page_values`` numbers at a
    time. The grid is fitted on ``grid_sample`` vectors, which affects only how the work is partitioned.
    """
    if block_width < 1 or not -1 <= threshold <= 1:
        raise ValueError("block_width must be positive, and threshold between -1 and 1")
    spark = embeddings.sparkSession
    subspaces = Subspaces(threshold, block_width)
    vector = col("vector")
    ship_package(spark)
    fingerprint = when(
        _is_finite_nonzero(vector),
        struct(*[xxhash64(lit(seed), vector) for seed in (1, 2)]),
    )
    vectors = embeddings.selectExpr("bigint(vec_id) AS id", "embedding").filter(
        "id IS NOT NULL"
    )
    vectors = vectors.groupBy("id").agg(F.min("embedding").alias("vector"))

    with workspace(spark) as materialize_temp:
        items = materialize_temp(vectors.withColumn("fingerprint", fingerprint))
        members = materialize_temp(group_exact_duplicates(items.drop("vector")))
        distinct = items.join(members.filter("id = representative"), "id")
        distinct = distinct.select(
            "id", "copies", "vector", size(vector).cast("long").alias("width")
        )
        quantized = materialize_temp(
            distinct.mapInArrow(
                _quantize_vectors,
                distinct.withColumn("code", lit(None).cast("binary")).schema,
            )
        )

        assign_cells = partial(
            subspaces.route, _fit_grids(quantized, subspaces, page_values, grid_sample)
        )
        schema = "id long, cell long, resident boolean, width long, block long"
        assignments = quantized.select("id", "width", "code").mapInArrow(
            assign_cells, schema
        )
        page_pairs = assign_page_pairs(
            materialize_temp(assignments).withColumn("load", col("width")),
            _CELL_KEY,
            page_values,
        )
        link_counts = materialize_temp(
            tally_links(
                page_pairs.join(quantized.drop("width"), "id"),
                _CELL_KEY,
                subspaces.links,
            )
        )
        linked = with_link_components(members, link_counts)
        return materialize(
            linked.selectExpr(
                "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
            )
        )
