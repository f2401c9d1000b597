"""Best-fit-decreasing bin packing, planned from a size histogram and applied with a join.

Items of equal size are interchangeable, as are bins with equal contents. The plan therefore scales with the number
of distinct sizes, which is below the square root of twice their sum, rather than with the number of items.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from quizcrate.operators.groups import with_running_totals
from quizcrate.runtime import create_literal_table

_RANKS_PER_BLOCK = 1 << 18


@dataclass
class BinGroup:
    """``count`` identical bins, each with ``room`` free space and ``contents`` as ``(size, item count)`` pairs."""

    count: int
    room: int
    contents: list[tuple[int, int]]


@dataclass
class _Node:
    bins: BinGroup
    priority: float
    children: list["_Node | None"]


class FreeSpaceTreap:
    """A treap (a binary search tree balanced by random priorities) of bin groups, keyed by free space."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, group: BinGroup) -> None:
        low, high = _split(self._root, group.room)
        self._root = _merge(
            _merge(low, _Node(group, self._random.random(), [None, None])), high
        )

    def take_tightest(self, size: int) -> BinGroup | None:
        """Remove and return the bin group with the least free space that still fits ``size``."""
        too_full, candidates = _split(self._root, size)
        best_fit, candidates = _pop_end(candidates, 0)
        self._root = _merge(too_full, candidates)
        return best_fit

    def take_roomiest(self) -> BinGroup | None:
        group, self._root = _pop_end(self._root, 1)
        return group


def _split(node: _Node | None, free_space: int) -> tuple[_Node | None, _Node | None]:
    """Split a treap into nodes with a key below ``free_space`` and all remaining nodes."""
    if node is None:
        return None, None
    if node.bins.room < free_space:
        node.children[1], rest = _split(node.children[1], free_space)
        return node, rest
    rest, node.children[0] = _split(node.children[0], free_space)
    return rest, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.children[1] = _merge(low.children[1], high)
        return low
    high.children[0] = _merge(low, high.children[0])
    return high


def _pop_end(node: _Node | None, side: int) -> tuple[BinGroup | None, _Node | None]:
    if node is None:
        return None, None
    if node.children[side] is None:
        return node.bins, node.children[1 - side]
    popped, node.children[side] = _pop_end(node.children[side], side)
    return popped, node


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, max_bins: int | None = None
) -> list[BinGroup]:
    """Pack each item, largest first, into the fullest bin it fits in. Return non-empty bin groups, fullest first.

    ``histogram`` maps each positive size to its item count. If an item fits in no bin, because it exceeds the
    capacity or ``max_bins`` are already in use, it overfills the bin with the most free space.
    """
    tree = FreeSpaceTreap()
    tree.add(BinGroup(max_bins or sum(histogram.values()), capacity, []))
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            group = tree.take_tightest(size) or tree.take_roomiest()
            # A bin remains the best fit as long as it has space for another item of this size.
            items_per_bin = min(max(group.room // size, 1), remaining)
            n_filled = min(group.count, remaining // items_per_bin)
            if n_filled < group.count:
                tree.add(
                    BinGroup(group.count - n_filled, group.room, group.contents.copy())
                )
            group.contents.append((size, items_per_bin))
            tree.add(
                BinGroup(n_filled, group.room - size * items_per_bin, group.contents)
            )
            remaining -= n_filled * items_per_bin
    return [group for group in iter(tree.take_roomiest, None) if group.contents][::-1]


def size_histogram(items: DataFrame, size_col: str) -> dict[int, int]:
    return dict(zip(*items.groupBy(size_col).count().toArrow().to_pydict().values()))


def assign_bins(
    items: DataFrame, size_col: str, order: Sequence[str], plan: Sequence[BinGroup]
) -> DataFrame:
    """Add a zero-based ``bin`` column. ``items`` must be materialized, and ``plan`` built for exactly those items.

    Items are ranked by size, with ``order`` breaking ties. Each plan entry covers the next range of ranks. The join
    key includes the rank block, which spreads the most frequent size across many tasks to avoid skew.
    """
    entries, first_bin = [], 0
    for group in plan:
        entries += [
            (item_size, first_bin, per_bin, group.count * per_bin)
            for item_size, per_bin in group.contents
        ]
        first_bin += group.count
    rank_ranges, n_assigned = [], 0
    for item_size, first_bin, per_bin, n_items in sorted(entries):
        rank_ranges.append(
            (item_size, first_bin, per_bin, n_assigned + 1, n_assigned + n_items)
        )
        n_assigned += n_items
    schema = f"{size_col} long, _first_bin long, _copies long, _first long, _last long"
    blocks = expr(
        f"explode(sequence(_first DIV {_RANKS_PER_BLOCK}, _last DIV {_RANKS_PER_BLOCK}))"
    )
    return (
        with_running_totals(items, [size_col, *order], _rank=lit(1))
        .withColumn("_block", expr(f"_rank DIV {_RANKS_PER_BLOCK}"))
        .join(
            create_literal_table(items.sparkSession, rank_ranges, schema).withColumn(
                "_block", blocks
            ),
            [size_col, "_block"],
        )
        .filter("_rank BETWEEN _first AND _last")
        .select(
            *items.columns,
            expr("_first_bin + (_rank - _first) DIV _copies").alias("bin"),
        )
    )
