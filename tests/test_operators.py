"""Test the distributed operators against plain Python on skewed inputs."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import assert_rows, collect_sorted_rows
from wardflow.operators import distribution, joins, ordering
from wardflow.operators.baskets import find_frequent_pairs

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_and_reduces_skew(spark, skewed, how):
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup(skewed, lookup_df, "key", spread_by="id", how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert (
        max_partition_fraction(joined_df)
        < 0.25
        < max_partition_fraction(skewed.join(lookup_df, "key", how))
    )


def test_small_input_prefilters_large_lookup_table(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    df = spark.range(5).selectExpr("id", "id * 40000 AS key")
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS value")
    assert joins.prefilter_by_keys(lookup_df, df, ["key"]).count() == 3
    assert collect_sorted_rows(
        joins.lookup(df, lookup_df, "key", spread_by="id")
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_skew_join_handles_hot_keys_on_either_or_both_sides(spark):
    left_df = spark.range(900).selectExpr(
        "id AS l", "CASE id % 9 WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE id END AS key"
    )
    right_df = spark.range(900).selectExpr(
        "id AS r", "CASE id % 9 WHEN 0 THEN 1 WHEN 1 THEN 3 ELSE id END AS key"
    )
    joined_df = joins.skew_join(
        left_df, right_df, ["key"], spread_left_by="l", spread_right_by="r"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.25


@pytest.fixture(params=[3, 500])
def events(request):
    """Return (key, time, value) rows, about half of which share one hot key."""
    rng = random.Random(request.param)
    times = rng.sample(range(10**6), request.param)
    return [
        (rng.choice([5, rng.randrange(60)]), time, rng.randrange(9)) for time in times
    ]


def group_by_key(events):
    groups = defaultdict(list)
    for event in sorted(events):
        groups[event[0]].append(event)
    return groups.values()


def test_number_rows(spark, events):
    df = spark.createDataFrame(events, "key long, time long, value long")
    expected = [
        (*event, row_num)
        for group in group_by_key(events)
        for row_num, event in enumerate(reversed(group), start=1)
    ]
    assert_rows(
        ordering.number_rows(df, [desc("time")], "place", within=["key"]), expected
    )


def test_add_exclusive_running_sum(spark, events):
    df = spark.createDataFrame(events, "key long, time long, value long")
    expected = [
        (*event, total)
        for group in group_by_key(events)
        for event, total in zip(
            group, accumulate((value for *_, value in group), initial=0)
        )
    ]
    assert_rows(
        ordering.add_exclusive_running_sum(
            df, ["time"], "value", "total", within=["key"]
        ),
        expected,
    )


def test_consecutive_pairs(spark, events):
    df = spark.createDataFrame(events, "key long, time long, value long")
    expected = [
        (previous[2], current[2])
        for group in group_by_key(events)
        for previous, current in pairwise(group)
    ]
    assert_rows(ordering.consecutive_pairs(df, "key", ["time"], "value"), expected)


def test_quartiles_match_numpy_across_group_sizes(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([7, rng.randint(-9000, 9000)]) for _ in range(size)]
        for size in range(1, 40)
    }
    rows = [
        (size, Decimal(cents) / 100)
        for size, values in groups.items()
        for cents in values
    ]
    df = spark.createDataFrame(rows, "size int, x decimal(10,2)")
    counts_df = distribution.value_counts(df, distribution.to_hundredths("x"), ["size"])
    quartiles_df = distribution.quartiles(counts_df, ["size"], bucket_width=1000)
    assert_rows(
        quartiles_df.selectExpr("size", "q1 / 100", "median / 100", "q3 / 100"),
        [
            (size, *map(float, np.quantile(values, [0.25, 0.5, 0.75]) / 100))
            for size, values in groups.items()
        ],
    )


def test_outliers_are_strictly_outside_iqr_fences(spark):
    def make_df(*values):
        return spark.createDataFrame([(value,) for value in values], "x long")

    assert_rows(
        distribution.high_outlier_summary(make_df(1, 2, 3, 10, None), "x"),
        [(1.75, 4.75, 3.0, 9.25, 4, 1)],
    )
    assert_rows(
        distribution.box_statistics(make_df(-2, 2, 3, 4, 7), "x"),
        [(2.0, 3.0, 4.0, 2.0, 7.0, 1)],
    )
    assert_rows(
        distribution.box_statistics(make_df(0, 100, 100, 100), "x"),
        [(75.0, 100.0, 100.0, 75.0, 100.0, 1)],
    )


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    tenths_df = spark.createDataFrame(
        [(Decimal(tenth) / 10,) for tenth in range(11)], "x decimal(10,2)"
    )
    expected = [
        (bin, bin / 10, (bin + 1) / 10, 2 if bin == 9 else 1) for bin in range(10)
    ]
    assert_rows(distribution.histogram(tenths_df, "x", 10), expected)


@pytest.mark.parametrize("slice_size", [4, 256])
def test_find_frequent_pairs_with_multiple_large_baskets(spark, slice_size):
    rng = random.Random(2)
    baskets = [
        rng.choices(range(60), k=size) for size in [1, 2, 2, 3, 5] * 15 + [40, 40, 90]
    ]
    df = spark.createDataFrame(
        [(idx, item) for idx, items in enumerate(baskets) for item in items],
        "b long, i long",
    )
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (a, b, n, n * len(baskets) / (item_counts[a] * item_counts[b]))
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_rows(find_frequent_pairs(df, "b", "i", slice_size), expected)
