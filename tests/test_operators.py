"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from quizcrate.operators.graphs import connected_components, page_rank
from quizcrate.operators.groups import with_running_totals
from quizcrate.operators.joins import find_hot_keys, salted_join, skew_join
from quizcrate.operators.pairs import find_frequent_pairs
from quizcrate.plans.sharing import author_influence, image_sharing_groups
from quizcrate.runtime import create_literal_table
from quizcrate.statements import build_statement
from tests.banks import as_multiset
from tests.helpers import LARGE_SCALE_SETTINGS, settings


def rows_per_task(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame of 30,000 rows, half with key 0, in a session with 24 shuffle partitions."""
    with settings(spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "24"}):
        yield spark.range(0, 30_000, 1, 12).selectExpr(
            "if(id % 2 = 0, 0, id % 999) AS key", "md5(string(id)) AS text"
        )


def test_skew_join_splits_hot_key_unlike_plain_join(spark, lopsided):
    key_counts = lopsided.groupBy("key").count()
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, aqe_settings):
        plain_join_counts = rows_per_task(
            lopsided.join(key_counts, "key").filter("length(text) + count > 0")
        )
        skew_join_counts = rows_per_task(
            skew_join(lopsided, key_counts, "key").filter("length(text) + count > 0")
        )
    assert sum(skew_join_counts) == sum(plain_join_counts) == 30_000
    assert max(plain_join_counts) >= 15_000 and max(skew_join_counts) < 3000


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, lopsided):
    duplicates = lopsided.withColumn("text", lit("same"))
    joined = salted_join(
        duplicates,
        spark.range(999).toDF("key"),
        "key",
        find_hot_keys(duplicates, "key"),
        "text",
    )
    row_counts = rows_per_task(joined)
    assert sum(row_counts) == 30_000 and max(row_counts) < 6000


def test_hot_key_is_detected_in_highly_compressed_file(spark, tmp_path):
    spark.range(200_000).selectExpr("'stock' AS key").write.parquet(
        str(tmp_path / "rows")
    )
    assert list(
        find_hot_keys(spark.read.parquet(str(tmp_path / "rows")), "key").lanes.values()
    ) >= [8]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    left = create_literal_table(
        spark,
        [(key, n) for n, key in enumerate(["a", "a", "b", "c", None] * 20)],
        "key string, n int",
    )
    right = create_literal_table(
        spark,
        [("a", 1), ("a", 1), ("b", None), ("d", 4), (None, 5)],
        "key string, load int",
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        hot_keys = find_hot_keys(left, "key")
        assert len(hot_keys.lanes) == 4
        salted = salted_join(left, right, "key", hot_keys, "n", how).collect()
    assert as_multiset(salted) == as_multiset(left.join(right, "key", how).collect())


@pytest.mark.parametrize("by", [(), "owner"])
def test_running_totals_accumulate_across_range_partitions(spark, by):
    rng = random.Random(0)
    rows = [
        (rng.choice("aMMMMMMxyz"), n, rng.choice([None, 0, 3, 10])) for n in range(400)
    ]
    expected, counts, sums = [], Counter(), Counter()
    for owner, n, amount in reversed(rows):
        group = owner if by else None
        counts[group] += 1
        sums[group] += amount or 0
        expected.append((owner, n, amount, counts[group], sums[group]))
    with settings(spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "11"}):
        df = create_literal_table(spark, rows, "owner string, n int, amount int")
        result = with_running_totals(
            df, [desc("n")], by, position=lit(1), so_far="amount"
        ).collect()
    assert as_multiset(result) == as_multiset(expected)


@pytest.mark.parametrize("wide_above", [1000, 36, 12, 2, 1])
def test_frequent_pairs_are_exact_for_any_wide_group_threshold(spark, wide_above):
    rng = random.Random(0)
    groups = [
        rng.sample(range(60), size)
        for size in [40, 35, 30, *[rng.randint(1, 6) for _ in range(60)]]
    ]
    value_counts = Counter(value for group in groups for value in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    df = create_literal_table(
        spark,
        [(n, value) for n, group in enumerate(groups) for value in group],
        "g int, v int",
    )
    expected = [
        (a, b, count, value_counts[a], value_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert as_multiset(find_frequent_pairs(df, wide_above).collect()) == as_multiset(
        expected
    )


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("edges_per_contraction", [1, 1000])
def test_connected_components_of_chains_stars_and_loops(spark, edges_per_contraction):
    nodes = [f"{letter}{n}" for letter in "aZ\uffff🙂" for n in range(50)]
    random.Random(0).shuffle(nodes)
    edges = [
        *zip(nodes[:120], nodes[1:120]),
        *[(nodes[120], leaf) for leaf in nodes[120:180]],
    ]
    edges += [
        (nodes[180], nodes[181]),
        (nodes[181], nodes[180]),
        (nodes[190], nodes[190]),
    ]
    edges_df = create_literal_table(
        spark, [*edges, (None, nodes[0])], "a string, b string"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        result = connected_components(edges_df, edges_per_contraction).collect()
    assert as_multiset(result) == as_multiset(
        [
            pair
            for pair in reference_connected_components(edges).items()
            if pair[0] != pair[1]
        ]
    )


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weight = Counter()
    for source, _, weight in edges:
        out_weight[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_weight.keys()) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * amount
            for node, amount in contributions.items()
        }
    return scores


def test_page_rank_with_salted_high_degree_node(spark):
    edges = [
        *[(0, n, n) for n in range(1, 30)],
        *[(n, n % 7, 2) for n in range(10, 35)],
    ]
    scores = page_rank(
        create_literal_table(spark, edges, "source int, target int, weight int"),
        4,
        edges_per_lane=5,
    )
    assert dict(scores.collect()) == pytest.approx(
        reference_page_rank(edges, 4), rel=1e-12
    )


def test_author_influence(sample_bank):
    borrowed = sample_bank.rows(build_statement("borrowed_content"))
    expected = reference_page_rank(
        [
            (row["borrower_id"], row["author_id"], row["n_revisions"])
            for row in borrowed
        ],
        20,
    )
    borrower_counts = Counter(row["author_id"] for row in borrowed)
    rows = author_influence(sample_bank.snapshot).collect()
    assert {row.user_id: row.score for row in rows} == pytest.approx(
        expected, rel=1e-12
    )
    assert all(row.n_borrowers == borrower_counts[row.user_id] for row in rows)


@pytest.mark.parametrize("bank", ["sample_bank", "dirty_bank", "small_bank"])
def test_image_sharing_groups(request, bank):
    bank = request.getfixturevalue(bank)
    owner_ids = [row["user_id"] for row in bank.rows(build_statement("owner_profiles"))]
    owner_assets = bank.rows(build_statement("resolve_assets"))
    # Owners sort before images, so the minimum node of each component is an owner.
    components = reference_connected_components(
        [((0, row["user_id"]), (1, row["asset_name"])) for row in owner_assets]
    )
    group_by_owner = {
        owner: components.get((0, owner), (0, owner))[1] for owner in owner_ids
    }
    sizes = Counter(group_by_owner.values())
    images = defaultdict(dict)
    for row in owner_assets:
        images[group_by_owner[row["user_id"]]][row["asset_name"]] = row["n_bytes"]
    expected = [
        (owner, group, sizes[group], len(images[group]), sum(images[group].values()))
        for owner, group in group_by_owner.items()
    ]
    assert as_multiset(
        image_sharing_groups(bank.snapshot, bank.assets).collect()
    ) == as_multiset(expected)
