"""Compare operators with brute-force results, using skewed keys and uncoalesced shuffle partitions."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    desc,
    levenshtein,
    spark_partition_id,
)

from playmart.operators.bloom import bloom_prune
from playmart.operators.components import connected_components
from playmart.operators.edit_distance import index_keys, probe_keys
from playmart.operators.itemsets import find_top_pair_candidates, find_frequent_itemsets
from playmart.operators.joins import lookup_join, salted_lookup_join
from playmart.operators.nearest import nearest_join
from playmart.operators.numbering import (
    assign_dense_ids,
    assign_ids_by_range,
    with_rank,
    with_row_positions,
)
from playmart.operators.rows import get_latest_rows, latest_variants, smallest_per_key
from playmart.operators.set_similarity import find_similar_sets
from playmart.storage.scratch import spill
from tests.support import collect_multiset, make_df, measured

pytestmark = pytest.mark.usefixtures("many_tasks")

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
nullable_small_ints = st.none() | st.integers(0, 3)


@pytest.fixture
def rng():
    return random.Random(5)


def generate_skewed_key(rng):
    return 0 if rng.random() < 1 / 3 else rng.randrange(30)


@few_examples
@given(
    rows=st.lists(
        st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
        min_size=12,
        max_size=40,
    )
)
def test_get_latest_rows_keeps_all_ties_and_latest_variants_drops_exact_duplicates(
    spark, rows
):
    valid_rows = [row for row in rows if None not in row[:2]]
    expected = [
        row
        for row in valid_rows
        if row[1] == max(ts for key, ts, _ in valid_rows if key == row[0])
    ]
    df = make_df(spark, rows, "k int, t int, v int")
    assert collect_multiset(get_latest_rows(df, "k", "t")) == Counter(expected)
    assert collect_multiset(latest_variants(df, "k", "t")) == Counter(set(expected))


@few_examples
@given(
    rows=st.lists(
        st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
        min_size=12,
        max_size=40,
    )
)
def test_smallest_per_key_sorts_nulls_last_and_selects_whole_rows(spark, rows):
    expected = {}
    for row in sorted(
        rows, key=lambda row: [(value is None, value) for value in row[1:]]
    ):
        expected.setdefault(row[0], row)
    assert collect_multiset(
        smallest_per_key(make_df(spark, rows, "k int, a int, b int"), ["k"], ["a", "b"])
    ) == Counter(expected.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_equi_join(spark, how):
    keys = list(product([None, 0, 1], [None, "", "a"]))
    df = make_df(spark, keys * 2, "a int, b string")
    lookup_df = make_df(
        spark,
        [(*key, n) for n, key in enumerate(keys[:-1] + keys[3:5])],
        "a int, b string, n int",
    )
    assert collect_multiset(
        lookup_join(df, lookup_df, ["a", "b"], how)
    ) == collect_multiset(df.join(lookup_df, ["a", "b"], how))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE WHEN id % 4 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL WHEN id % 8 = 2 THEN -1 ELSE id % 500 END AS k"
    df = spark.range(0, 20_000, numPartitions=3).selectExpr(key_expr, "id % 70 AS ts")
    lookup_df = spark.range(400).selectExpr("nullif(id % 300, 7) AS k", "id AS v")
    assert collect_multiset(
        salted_lookup_join(df, lookup_df, ["k"], how)
    ) == collect_multiset(df.join(lookup_df, ["k"], how))


def test_salted_join_distributes_exact_duplicates_by_input_partition(spark):
    duplicates_df = spark.range(0, 40_000, numPartitions=40).selectExpr(
        "0L AS k", "0 AS ts"
    )
    joined_df = salted_lookup_join(duplicates_df, spark.range(3).toDF("k"), ["k"])
    assert max(collect_multiset(joined_df, spark_partition_id()).values()) < 40_000 / 3


def test_dense_ids_are_contiguous_across_uneven_and_empty_partitions(spark):
    df = spark.range(0, 1000, numPartitions=10).where("id < 7 OR id > 450").toDF("n")
    numbered_rows = assign_dense_ids(
        spill(with_row_positions(df)), start=2**33 - 5
    ).collect()
    assert sorted(row.id for row in numbered_rows) == list(
        range(2**33 - 5, 2**33 - 5 + 556)
    )


def test_assign_ids_by_range_reuses_shuffle_and_keeps_id_ranges_after_shuffle_loss(
    spark,
):
    df = spark.range(0, 9000, numPartitions=9).selectExpr("if(id % 3 = 0, 0, id) AS n")
    numbered_df, count = assign_ids_by_range(df, ["n"], start=2**33 - 5)
    with_partition_id_df = numbered_df.withColumn("task", spark_partition_id())
    with measured(spark) as metrics:
        original_rows = with_partition_id_df.collect()
    assert (count, metrics["read"]) == (9000, 0) and max(
        Counter(row.task for row in original_rows).values()
    ) < 3000

    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    for shuffle_id in map(int, tracker.shuffleStatuses().keys().mkString(" ").split()):
        if tracker.containsShuffle(shuffle_id):
            tracker.unregisterAllMapAndMergeOutput(shuffle_id)
    with measured(spark) as metrics:
        recomputed_rows = with_partition_id_df.select("*").collect()
    mixed_rows = [row for row in original_rows if row.task % 2] + [
        row for row in recomputed_rows if not row.task % 2
    ]
    assert metrics["read"] == 9000 and Counter(row.n for row in mixed_rows) == Counter(
        row.n for row in original_rows
    )
    assert sorted(row.id for row in mixed_rows) == list(
        range(2**33 - 5, 2**33 - 5 + 9000)
    )


@pytest.mark.parametrize(
    "words, most_passing", [(1 << 20, 1010), (256, 2000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_passing):
    df = spark.range(100_000).selectExpr("id AS k", "string(id % 7) AS label")
    keys_df = df.where("k % 100 = 0").selectExpr("int(k) AS k", "label")
    filtered_df = bloom_prune(df, keys_df, ["k", "label"], words)
    assert (
        filtered_df.where("k % 100 = 0").count() == 1000
        and filtered_df.count() <= most_passing
    )


def test_ranks_and_running_sums_continue_across_range_partitions(spark, rng):
    rows = [(generate_skewed_key(rng) or None, rng.randrange(5), n) for n in range(900)]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(
                zip(group_rows, accumulate(row[1] for row in group_rows)), 1
            )
        ]
    ranked_df = with_rank(
        make_df(spark, rows, "g int, v bigint, n int"),
        [desc("v"), "n"],
        within=["g"],
        running={"total": "v"},
    )
    assert collect_multiset(ranked_df) == Counter(expected)


def test_nearest_join_searches_across_bins_and_breaks_ties_by_payload(spark, rng):
    def generate_point():
        return generate_skewed_key(rng) % 5, Decimal(rng.randrange(-80, 80)) / 2

    probes = [generate_point() for _ in range(300)]
    targets = [(*generate_point(), n) for n in range(80)]
    expected = []
    for key, value in set(probes):
        candidates = [
            (abs(value - target_value), n)
            for target_key, target_value, n in targets
            if target_key == key and abs(value - target_value) <= 2
        ]
        expected += [(key, value, *min(candidates))] if candidates else []
    probes_df = make_df(
        spark, [*probes, (None, Decimal(1)), (1, None)], "k int, v decimal(9,1)"
    )
    assert collect_multiset(
        nearest_join(
            probes_df,
            make_df(spark, targets, "k int, v decimal(9,1), n int"),
            "k",
            "v",
            "n",
            2,
        )
    ) == Counter(expected)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_strings_within_edit_distance_share_blocking_key(spark, max_edits):
    texts_df = make_df(
        spark,
        [
            ("".join(chars),)
            for size in range(6)
            for chars in product("ab🎵", repeat=size)
        ],
        "text string",
    )
    probes_df = texts_df.select(
        col("text").alias("a"), probe_keys("text", max_edits).alias("asks")
    )
    targets_df = texts_df.select(
        col("text").alias("b"), index_keys("text", max_edits).alias("offers")
    )
    pairs_df = probes_df.crossJoin(broadcast(targets_df)).select(
        (levenshtein("a", "b") <= max_edits).alias("close"),
        arrays_overlap("asks", "offers").alias("found"),
    )
    outcomes = {(row.close, row.found) for row in pairs_df.distinct().collect()}
    assert outcomes == {(True, True), (False, True), (False, False)}


def test_connected_components_handles_chain_star_and_cycle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    expected_components = [range(150), range(1000, 1200), range(2000, 2003)]
    edges = (
        [(n, n + 1) for n in range(149)]
        + [(1100, n) for n in expected_components[1]]
        + [
            (2000, 2001),
            (2001, 2002),
            (2002, 2000),
            (5000, 5000),
        ]
    )
    nodes_by_component = defaultdict(list)
    for row in connected_components(make_df(spark, edges, "a int, b int")).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(component) for component in expected_components
    ]


@pytest.mark.parametrize(("min_support", "chunk_size"), [(4, 3), (1, 4), (6, 64)])
def test_frequent_itemsets_have_exact_support_with_oversized_and_chunked_baskets(
    spark, rng, min_support, chunk_size
):
    baskets = [
        rng.sample(range(14), rng.choice([1, 2, 3, 5, 9, 14])) for _ in range(30)
    ]
    baskets_df = make_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket + basket[:1]],
        "basket int, thing int",
    )
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(
            baskets_df, ["basket"], "thing", min_support, 4, chunk_size
        ),
        1,
    ):
        counts = Counter(
            items for basket in baskets for items in combinations(sorted(basket), size)
        )
        assert sorted(
            (tuple(row["items"]), row.support) for row in itemsets_df.collect()
        ) == sorted(item for item in counts.items() if item[1] >= min_support)


def create_baskets_df(spark, baskets):
    return make_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, thing int",
    )


def test_frequent_itemsets_are_exact_when_large_basket_count_exceeds_bitmask_width(
    spark, rng
):
    baskets = [rng.sample(range(16), rng.choice([2, 5, 6, 9])) for _ in range(130)]
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(
            create_baskets_df(spark, baskets), ["basket"], "thing", 5, 3, 3
        ),
        1,
    ):
        counts = Counter(
            items for basket in baskets for items in combinations(sorted(basket), size)
        )
        assert sorted(
            (tuple(row["items"]), row.support) for row in itemsets_df.collect()
        ) == sorted(item for item in counts.items() if item[1] >= 5)


def test_top_pair_candidates_keep_top_k_per_item_and_prune_large_basket_pairs(
    spark, rng
):
    items, k = range(1500), 3
    baskets = [rng.sample(items, 1300) for _ in range(5)] + [
        rng.sample(items[:300], 4) for _ in range(400)
    ]
    baskets_by_item = [set() for _ in items]
    for n, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(n)
    exact_support = {
        (a, b): count
        for a, b in combinations(items, 2)
        if (count := len(baskets_by_item[a] & baskets_by_item[b])) >= 3
    }

    _, pairs_df = find_top_pair_candidates(
        create_baskets_df(spark, baskets), ["basket"], "thing", 3, k
    )
    candidate_support = {tuple(row["items"]): row.support for row in pairs_df.collect()}
    assert candidate_support.items() <= exact_support.items()
    # The five large baskets give 16 possible bitmasks with at least three bits set.
    assert (
        len(candidate_support)
        <= 16 * (k + 1) * len(items) + 6 * 400
        < len(exact_support) / 8
    )

    neighbors = [[] for _ in items]
    for (a, b), count in exact_support.items():
        sort_key = (
            -count / (len(baskets_by_item[a]) + len(baskets_by_item[b]) - count),
            -count,
        )
        neighbors[a].append((sort_key, b))
        neighbors[b].append((sort_key, a))
    assert all(
        (min(a, b), max(a, b)) in candidate_support
        for a in items
        for _, b in sorted(neighbors[a])[:k]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, rng, threshold):
    base_sets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.randrange(2, 60))}
        for _ in range(25)
    ]
    sets = [
        {e for e in rng.choice(base_sets) if rng.random() < 0.8} | {rng.randrange(40)}
        for _ in range(150)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b])) >= 3
        and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    df = make_df(
        spark,
        [(set_id, str(e)) for set_id, elements in enumerate(sets) for e in elements],
        "who int, e string",
    )
    assert len(expected) > 5
    assert collect_multiset(
        find_similar_sets(df, "who", ["e"], threshold, min_size=3)
    ) == Counter(expected)
