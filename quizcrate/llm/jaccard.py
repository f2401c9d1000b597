"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

Shingles are hashed into groups, and each set is represented by its vector of per-group counts. The intersection size
of two sets is at most the sum of their element-wise minima, and a bounding box bounds that sum for all vectors in it.
An R-tree can therefore prune whole subtrees, and only the remaining candidate pairs are verified.

A corpus-wide tree would not fit in one task, so the sets are first partitioned into cells, each with its own tree.
Routing has no false negatives: if there are more groups than shingles in which two similar sets can differ, some
groups are identical in both. Each set is routed by the digests of its rarest groups to avoid skew from boilerplate.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from quizcrate.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from quizcrate.llm.cells import (
    Pairs,
    group_exact_duplicates,
    assign_page_pairs,
    tally_links,
    with_link_components,
)
from quizcrate.llm.frames import annotate_texts, sanitize_text, workspace
from quizcrate.llm.rtree import RTree
from quizcrate.llm.shingles import (
    IntersectionCounter,
    assign_hash_groups,
    build_shingle_sets,
)
from quizcrate.operators.groups import top_per_group, with_group_totals
from quizcrate.operators.joins import skew_join
from quizcrate.runtime import Materializer, materialize

PAGE_BYTES = 2 << 20
_ROW_BYTES = 256
_CELL_KEY = ["size_class", "cell"]
_LEAF_SIZE = 32
_SHINGLES_PER_COORDINATE = 8
# Extra groups, as a fraction of the minimum that routing needs. Each lets a set skip one of its most frequent groups.
_SPARE_GROUPS = 0.25
_PROFILE_SCHEMA = "n_shingles long, fingerprint binary, routes array<struct<size_class int, agreeing int, keys array<long>>>"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Executor-side operations on sets of ``width``-word shingles, which match at a similarity >= ``threshold``.

    A set in size class ``c`` has fewer than ``2 ** c`` shingles. A pair is compared in the class of the larger set,
    so each set is also routed to any higher class that could contain a match.
    """

    width: int
    threshold: Fraction

    def reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def profile(self, texts: pa.Array) -> tuple:
        """Return the size, fingerprint and routes of each text's shingle set.

        A route holds a size class, the set's group digests in that class, and the minimum number a match must share.
        """
        sets, (numerator, denominator) = (
            build_shingle_sets(texts, self.width),
            self.threshold.as_integer_ratio(),
        )
        sizes = np.array([len(shingles) for shingles in sets])
        n_routes = np.where(
            sizes > 0,
            _size_class(sizes * denominator // numerator) - _size_class(sizes) + 1,
            0,
        )
        set_indexes = np.repeat(np.arange(len(sets)), n_routes)
        classes = concat_ranges(_size_class(sizes), n_routes)

        def max_differences(size: np.ndarray) -> np.ndarray:
            max_match_size = np.minimum(size * denominator // numerator, 2**classes - 1)
            return (
                (size + max_match_size)
                * (denominator - numerator)
                // (denominator + numerator)
            )

        n_groups = (max_differences(2**classes - 1) * (1 + _SPARE_GROUPS) + 1).astype(
            np.uint64
        )
        keys, offsets = _group_digests(
            [sets[i] for i in set_indexes], n_groups, classes
        )
        min_shared = np.diff(offsets) - max_differences(sizes[set_indexes])
        # Two sets with too few non-empty groups might share none, so all such sets in a class get a fallback key.
        sparse = min_shared < 1
        keys = np.insert(keys, offsets[1:][sparse], classes[sparse])
        offsets = offsets + lengths_to_offsets(sparse)
        routes = pa.StructArray.from_arrays(
            [
                classes,
                np.maximum(min_shared, 1),
                pa.ListArray.from_arrays(offsets, keys),
            ],
            ["size_class", "agreeing", "keys"],
        )
        fingerprints = [
            xxh3_128_digest(shingles) if shingles.size else None for shingles in sets
        ]
        return (
            sizes,
            fingerprints,
            pa.ListArray.from_arrays(lengths_to_offsets(n_routes), routes),
        )

    def links(
        self, rows: pa.RecordBatch, build_side: np.ndarray, probe_side: np.ndarray
    ) -> Pairs:
        """Build an R-tree on one page's count vectors, probe it with the other's, and yield the verified pairs."""
        sets = build_shingle_sets(rows["text"], self.width)
        size_class = rows["size_class"][0].as_py()
        shingles, sizes = np.concatenate(sets), np.array(
            [len(shingles) for shingles in sets]
        )
        n_dims = max(2**size_class // _SHINGLES_PER_COORDINATE, 16)
        flat_indexes = np.repeat(
            np.arange(len(sets)) * n_dims, sizes
        ) + assign_hash_groups(mix64(shingles), n_dims)
        counts = (
            np.bincount(flat_indexes, minlength=len(sets) * n_dims)
            .astype(np.int32)
            .reshape(-1, n_dims)
        )
        in_class = _size_class(sizes) == size_class
        overlap_counter = IntersectionCounter(shingles, sizes)

        def may_match(
            points: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            return self.reaches(
                np.minimum(points, high).sum(axis=1),
                np.maximum(points, low).sum(axis=1),
            )

        for leaf, probes in RTree(counts, build_side, _LEAF_SIZE).search(
            probe_side, may_match
        ):
            for i in leaf:
                candidates = probes[(probes > i) & (in_class[probes] | in_class[i])]
                max_overlap = np.minimum(counts[candidates], counts[i]).sum(axis=1)
                candidates = candidates[
                    self.reaches(
                        max_overlap, sizes[i] + sizes[candidates] - max_overlap
                    )
                ]
                if candidates.size:
                    overlap = overlap_counter.between(i, candidates)
                    candidates = candidates[
                        self.reaches(overlap, sizes[i] + sizes[candidates] - overlap)
                    ]
                    yield np.full(len(candidates), i), candidates


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _group_digests(
    sets: list[np.ndarray], n_groups: np.ndarray, salts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with the digest of every non-empty group, and each set's offset into it."""
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    offsets = lengths_to_offsets(sizes)
    is_group_start = (
        np.diff(assign_hash_groups(shingles, np.repeat(n_groups, sizes)), prepend=-1)
        != 0
    )
    is_group_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_group_start)
    offsets = np.searchsorted(starts, offsets)
    return (
        np.add.reduceat(mix64(shingles), starts).view(np.int64)
        + np.repeat(salts, np.diff(offsets)),
        offsets,
    )


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Link documents by Jaccard similarity and return ``(doc_id, n_shingles, component_id, n_links)``.

    ``n_links`` counts directly linked documents, and ``component_id`` is the smallest id in the connected component.
    ``threshold`` is inclusive. Null texts and texts without words match nothing. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the text with the smallest hash.

    Shingles are compared by 64-bit hashes. Identical sets are joined once, however many documents share them. Each
    task holds two pages of about ``page_bytes`` of text at a time.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = documents.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    texts = texts.filter("id IS NOT NULL").withColumn("version", xxhash64("text"))

    with workspace(documents.sparkSession) as checkpoint:
        with workspace(documents.sparkSession) as routing_checkpoint:
            sized_texts = texts.withColumn(
                "load", least(octet_length("text") + _ROW_BYTES, lit(page_bytes))
            )
            profiles = routing_checkpoint(
                annotate_texts(sized_texts, similarity.profile, _PROFILE_SCHEMA).drop(
                    "text"
                )
            )
            routes = arrays_zip(col("routes.size_class"), col("routes.agreeing")).alias(
                "routes"
            )
            summary = F.min(
                struct("version", "n_shingles", "fingerprint", "load", routes)
            ).alias("facts")
            members = checkpoint(
                group_exact_duplicates(
                    routing_checkpoint(
                        profiles.groupBy("id").agg(summary).select("id", "facts.*")
                    )
                )
            )
            distinct_sets = members.filter("id = representative")
            assignments = checkpoint(
                _assign_cells(
                    _select_rarest_keys(profiles, distinct_sets, routing_checkpoint),
                    routing_checkpoint,
                )
            )

        page_pairs = assign_page_pairs(assignments, _CELL_KEY, page_bytes)
        candidates = distinct_sets.select("id", "version", "copies").join(
            assignments, "id", "left_semi"
        )
        candidate_texts = (
            skew_join(texts, candidates, ["id", "version"]).drop("version").distinct()
        )
        link_counts = checkpoint(
            tally_links(
                page_pairs.join(candidate_texts, "id"), _CELL_KEY, similarity.links
            )
        )
        components = with_link_components(members, link_counts)
        return materialize(
            components.selectExpr(
                "id AS doc_id", "n_shingles", "component_id", "n_links"
            )
        )


def _select_rarest_keys(
    profiles: DataFrame, distinct_sets: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return ``(id, size_class, load, key)`` such that any two matching sets share a key (prefix filtering).

    A set that shares at least ``n`` groups with every match can drop its ``n - 1`` most frequent keys and still keep
    the rarest shared one. Keys that occur only once are dropped too, which leaves most sets with no keys.
    """
    postings = profiles.select("id", inline("routes")).select(
        "id", "size_class", explode("keys").alias("key")
    )
    shared_keys = checkpoint(postings.groupBy("key").count().filter("count > 1"))
    rarest_first = sort_array(collect_set(struct("count", "key")))["key"]
    keys_per_set = (
        postings.join(shared_keys, "key")
        .groupBy("id", "size_class")
        .agg(rarest_first.alias("keys"))
    )
    return checkpoint(
        keys_per_set.join(
            distinct_sets.select("id", "load", inline("routes")), ["id", "size_class"]
        )
        .filter("size(keys) >= agreeing")
        .selectExpr(
            "id",
            "size_class",
            "load",
            "explode(slice(keys, 1, size(keys) - agreeing + 1)) AS key",
        )
    )


def _assign_cells(postings: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Assign each set to the cell of its most frequent key, and replicate it to its candidates' higher-frequency cells.

    This way near-duplicates are compared only once, even though they share many keys.
    """
    shared = checkpoint(
        with_group_totals(postings, "key", count("*").alias("crowd")).filter(
            "crowd > 1"
        )
    )
    primary_cells = shared.groupBy("id", "size_class").agg(
        F.max(struct("crowd", "key")).alias("home")
    )
    assigned_postings = checkpoint(shared.join(primary_cells, ["id", "size_class"]))
    cells_by_key = assigned_postings.selectExpr("key", "home AS host").distinct()
    return (
        skew_join(assigned_postings, cells_by_key, "key")
        .filter("host >= home")
        .selectExpr(
            "size_class", "host.key AS cell", "id", "host = home AS resident", "load"
        )
        .distinct()
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``documents``, keeping the row with the smallest id in each ``jaccard_join`` component."""
    canonical_ids = (
        jaccard_join(documents, shingle_words, threshold)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = documents.select(
        "doc_id", xxhash64(sanitize_text()).alias("version"), struct("*").alias("row")
    )
    unique_rows = top_per_group(
        rows.filter("doc_id IS NOT NULL"), "doc_id", ["version"], 1
    )
    return unique_rows.join(canonical_ids, "doc_id").select("row.*")
