"""Test generic operators against brute-force results on inputs with hot keys, ties and nulls."""

import random

import pytest
from pyspark.sql import functions as F

from hearthlake.functions.patterns import contains_pattern
from hearthlake.operators import exclusion, positions
from hearthlake.operators.graphs import find_roots, connected_components
from hearthlake.operators.intervals import min_over_covering_intervals
from hearthlake.operators.joins import join_many_to_many, join_to_one
from hearthlake.operators.ordering import (
    max_before,
    min_before,
    number_rows,
    rank_descending,
    with_running_aggregates,
    sum_before,
)
from hearthlake.operators.substrings import STRIDES, like_join, generate_probes
from tests.one_by_one import address_contains_name
from tests.support import assert_rows, make_df, rows, settings


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("at_scale")


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    groups = [1, 1, 1, 1, None, None, 2, 3]
    return [
        (rng.choice(groups), i, rng.choice([None, 5, 5, 5, -2, 9]))
        for i in range(count)
    ]


def test_rows_are_numbered_across_partitions(spark, at_scale):
    ids = random.Random(0).sample(range(-(2**40), 2**40), 500)
    numbered = number_rows(
        make_df(spark, "id bigint", zip(ids)), [F.desc("id")], "n", 2**50
    )
    assert_rows(
        numbered, [(id, 2**50 + i) for i, id in enumerate(sorted(ids, reverse=True))]
    )


def test_running_aggregates_span_partitions(spark, either_size):
    data = generate_skewed_rows(300)
    result = with_running_aggregates(
        make_df(spark, "g int, i int, v int", data),
        ["g", "i"],
        total=sum_before(F.col("v"), ["g"]),
        latest=max_before(F.when(F.col("v") == 9, F.col("i")), ["g"]),
        lowest=min_before(F.col("v"), ["g"]),
    )
    expected = []
    for g, i, v in data:
        preceding = [(j, w) for h, j, w in data if h == g and j < i and w is not None]
        values = [w for _, w in preceding]
        latest = max((j for j, w in preceding if w == 9), default=None)
        expected.append((g, i, v, sum(values), latest, min(values, default=None)))
    assert_rows(result, expected)


def test_ties_share_rank_across_partitions(spark, at_scale):
    data = generate_skewed_rows(200)
    ranked = rank_descending(
        make_df(spark, "g int, i int, v int", data),
        "v",
        "rank",
        identity="i",
        within=["g"],
    )
    sort_key = {None: 99, 9: 9, 5: 5, -2: -2}
    assert_rows(
        ranked,
        [
            (g, i, v, 1 + sum(h == g and sort_key[w] > sort_key[v] for h, _, w in data))
            for g, i, v in data
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    fact = make_df(spark, "g int, i int, v int", generate_skewed_rows(200) * 2)
    dim = make_df(
        spark, "g int, label string", [(1, "hot"), (2, None), (7, "x"), (None, "null")]
    )
    assert_rows(join_to_one(fact, dim, "g", how), rows(fact.join(dim, "g", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark, at_scale):
    skewed = spark.range(30_000).selectExpr("if(id % 2 = 0, 7, id % 1000) AS key", "id")
    key_counts = skewed.groupBy("key").count()
    joined = join_to_one(skewed, key_counts, "key").groupBy(F.spark_partition_id())
    assert (
        max(size for _, size, _ in rows(joined.agg(F.count("*"), F.sum("count"))))
        < 9_000
    )


def test_many_to_many_join_distributes_hot_key_across_partitions(spark):
    loans = spark.range(602, numPartitions=1).selectExpr(
        "greatest(id, 599) AS key", "id AS loan"
    )
    deals = spark.range(601, numPartitions=1).selectExpr(
        "greatest(id, 599) AS key", "id AS deal"
    )
    joined = join_many_to_many(loans, deals, ["key"], "left")
    sizes = [size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())]
    assert sum(sizes) == 600 * 600 + 2 and max(sizes) < sum(sizes) / 3


def test_small_left_side_prunes_large_table_instead_of_shuffling(spark):
    small = make_df(spark, "id bigint", [(3,), (3,), (None,), (10**9,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        joined = join_to_one(
            small, spark.range(100_000).withColumn("twice", F.col("id") * 2), "id"
        )
        assert_rows(joined, [(3, 6), (3, 6), (None, None), (10**9, None)])


def test_find_roots_returns_roots_depths_and_subtree_totals(spark, either_size):
    rng = random.Random(1)
    parents = {0: None, 1: 1000} | {
        i: rng.choice([0, i - 1, i - 1, i - 2]) for i in range(2, 80)
    }
    forest = make_df(
        spark,
        "node bigint, parent bigint, w bigint",
        [(n, p, n) for n, p in parents.items()],
    )

    def get_path(node):
        return [node] if parents.get(node) is None else [node, *get_path(parents[node])]

    assert_rows(
        find_roots(forest, ["w"]).select("node", "root", "depth", "w"),
        [
            (
                n,
                get_path(n)[-1],
                len(get_path(n)) - 1,
                sum(m for m in parents if n in get_path(m)),
            )
            for n in parents
        ],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    comps = [nodes[:200], nodes[200:202], nodes[202:]]
    edges = [
        *zip(comps[0], comps[0][1:]),
        tuple(comps[1]),
        *((n, comps[2][0]) for n in comps[2]),
    ]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)),
        [(node, min(comp)) for comp in comps for node in comp if node != min(comp)],
    )


def test_like_join_matches_brute_force(spark, either_size):
    rng = random.Random(3)

    def make_string(max_length: int, alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    texts = [None, "", "a" * 3000 + "😀b"] + [
        make_string(30, "aaabbé😀%_\\\n") for _ in range(150)
    ]
    names = {"", "%", "_%_", "a\\", "\\a", "\\%", "\\\\", "a😀b", "(", "a_b%b"}
    names |= {make_string(10, "aaabbé😀") for _ in range(80)} | {
        make_string(6, "ab%_\\") for _ in range(80)
    }
    names_df = make_df(spark, "name string", zip(names))
    patterns = names_df.groupBy(contains_pattern(F.col("name")).alias("pattern")).agg(
        F.collect_list("name").alias("names")
    )
    matches = like_join(
        make_df(spark, "text_id int, text string", enumerate(texts)), patterns
    )
    assert_rows(
        matches.select("text_id", F.explode("names")),
        [
            (i, name)
            for i, text in enumerate(texts)
            for name in names
            if address_contains_name(name, text)
        ],
    )


@pytest.mark.parametrize(
    "fold_limit", [0, 60, 10_000], ids=["chained", "mixed", "folded"]
)
def test_refused_claims_match_sequential_log_replay(spark, fold_limit):
    rng = random.Random(4)
    holders = {slot: set(rng.sample(range(4), slot % 4)) for slot in range(20)}
    events = [
        (slot, member, None, "hold") for slot in holders for member in holders[slot]
    ]
    refused = []
    for seq in range(900):
        slot, member = rng.choice([3, rng.randrange(20)]), rng.randrange(4)
        (action,) = rng.choices(["claim", "probe", "release", "clear"], [10, 2, 9, 1])
        events.append((slot, None if action == "clear" else member, seq, action))
        if action in ("claim", "probe") and holders[slot] - {member}:
            refused.append((seq,))
        elif action == "claim":
            holders[slot].add(member)
        elif action != "probe":
            holders[slot] -= {member} if action == "release" else set(range(4))
    log = make_df(
        spark, "slot bigint, member bigint, seq bigint, action string", events
    )
    assert_rows(exclusion.refused_claims(log, fold_limit), refused)


def test_min_over_covering_intervals_matches_brute_force(spark):
    rng = random.Random(5)
    intervals = [(0, 0, 64, 500)] + [
        (rng.randrange(3), *sorted(rng.sample(range(65), 2)), rng.randrange(999))
        for _ in range(25)
    ]
    points = [(rng.randrange(4), tick) for tick in range(64)]
    covering = {
        t: [v for k, a, b, v in intervals if k == key and a <= t < b]
        for key, t in points
    }
    assert_rows(
        min_over_covering_intervals(
            make_df(spark, "key int, tick bigint", points),
            make_df(spark, "key int, since bigint, until bigint, v int", intervals),
            "key",
            "v",
            levels=6,
        ),
        [(tick, min(values)) for tick, values in covering.items() if values],
    )


def test_free_positions_skip_occupied_range_longer_than_one_block(spark):
    starts = make_df(spark, "owner int, position bigint", [(1, 5), (2, 5)])
    used = (
        spark.range(25_000).filter("id != 7").selectExpr("1 AS owner", "id AS position")
    )
    assert_rows(
        positions.first_free_positions(starts, used, "owner", 2, "pick"),
        [(1, 7, 1), (1, 25_000, 2), (2, 5, 1), (2, 6, 2)],
    )


def test_strided_probes_match_name_at_every_offset(spark, either_size):
    names = [
        "Lower Ridge Crossing"[:length] for length in (1, 2, 3, 4, 7, 8, 14, 15, 16, 20)
    ]
    texts = ["." * offset + name for name in names for offset in range(10)]
    names_df = make_df(spark, "name string", zip(names))
    patterns = names_df.withColumn("pattern", contains_pattern(F.col("name")))
    matches = like_join(
        make_df(spark, "text_id int, text string", enumerate(texts)), patterns
    )
    assert_rows(
        matches.select("text_id", "name"),
        [(i, name) for i, text in enumerate(texts) for name in names if name in text],
    )


def test_names_of_eight_bytes_or_more_probe_at_most_a_third_of_positions(spark):
    texts = make_df(spark, "text string", [("x" * 1200,)])
    assert (
        generate_probes(texts, [length for length in STRIDES if length >= 8]).count()
        <= 400
    )


def count_shuffled_rows(spark, action) -> int:
    """Return the total number of shuffle records written while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()
    first_job = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = range(first_job, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    return sum(
        context.statusStore().lastStageAttempt(s).shuffleWriteRecords() for s in stages
    )


def test_like_join_does_not_shuffle_positions_of_common_substrings(spark, at_scale):
    names = ["anab", "banana hill", "nanaba crossing", "ba_ana vale"]
    texts = ["banana " * 50 + ("hill" if i < 3 else "road") for i in range(100)]
    patterns = make_df(spark, "name string", zip(names)).select(
        contains_pattern(F.col("name")).alias("pattern")
    )

    def check_like_join():
        matches = like_join(
            make_df(spark, "text_id int, text string", enumerate(texts)), patterns
        )
        assert_rows(matches, [(i, "%banana hill%") for i in range(3)])

    assert count_shuffled_rows(spark, check_like_join) < 1000


def test_free_positions_are_not_shuffled_individually(spark, at_scale):
    rng = random.Random(2)
    starts = [(owner, rng.randrange(200)) for owner in range(50)]
    used = {
        (owner, position)
        for owner in range(45)
        for position in rng.sample(range(300), 90)
    }
    expected = [
        (owner, position, rank)
        for owner, start in starts
        for rank, position in enumerate(
            [p for p in range(start, 500) if (owner, p) not in used][:70], 1
        )
    ]

    def check_free_positions():
        dfs = (
            make_df(spark, "owner int, position bigint", sorted(x))
            for x in (starts, used)
        )
        assert_rows(positions.first_free_positions(*dfs, "owner", 70, "pick"), expected)

    assert count_shuffled_rows(spark, check_free_positions) < len(expected) / 2
