"""Test that shard sizes are proportional to weights, rebalancing is limited to subtrees and slots are contiguous."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    collect_sorted_tuples,
    read_rows,
    with_conflicting_columns,
    with_conflicting_values,
)
from wardflow.llm import queries
from wardflow.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    count_shard_moves,
    placement,
    write_shards,
)

NUM_ROWS = 60_000


@pytest.fixture
def many(spark):
    return spark.range(NUM_ROWS).selectExpr("id AS doc_id", "'text' AS text")


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(many):
    tree = [
        Shard("east", "a", 0, 1),
        Shard("east", "a", 1, 3),
        Shard("east", "b", 2, 2),
        Shard("it's west", "a", 3, 4),
    ]
    sizes = dict(
        many.groupBy(placement([*tree, Shard("drained", "a", 4, 0)])["shard"])
        .count()
        .collect()
    )
    assert sizes == pytest.approx(
        {shard.number: NUM_ROWS * shard.weight / 10 for shard in tree}, rel=0.04
    )


def test_adding_region_moves_only_its_proportion_of_rows(many):
    moves = count_shard_moves(
        many, build_uniform_tree(24), build_uniform_tree(25)
    ).collect()
    assert {move.to_shard for move in moves} == {24}
    assert sum(move.documents for move in moves) == pytest.approx(
        NUM_ROWS / 25, rel=0.08
    )


def test_increasing_shard_weight_moves_rows_only_into_ancestor_subtrees(many):
    tree = build_uniform_tree(24)
    upweighted_shard = tree[5]
    reweighted_tree = [
        replace(shard, weight=3) if shard == upweighted_shard else shard
        for shard in tree
    ]
    for move in count_shard_moves(many, tree, reweighted_tree).collect():
        source = tree[move.from_shard]
        target = tree[move.to_shard]
        assert target.region == upweighted_shard.region
        assert (
            source.region != upweighted_shard.region
            or target.rack == upweighted_shard.rack
        )
        assert source.rack != upweighted_shard.rack or target == upweighted_shard


def test_reweighting_within_rack_moves_rows_only_within_that_rack(many):
    tree = build_uniform_tree(24)
    reweighted_tree = [
        replace(tree[0], weight=0.5),
        replace(tree[1], weight=1.5),
        *reversed(tree[2:]),
    ]
    moves = count_shard_moves(many, tree, reweighted_tree).collect()
    assert moves and all(move.from_shard < 4 and move.to_shard < 4 for move in moves)


def test_edge_case_rows_are_assigned_slots_and_preserve_columns(spark, as_if_large):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(
        input_df.selectExpr("*", "'old' AS shard", "'old' AS SLOT"),
        build_uniform_tree(3),
    )
    assert_contiguous_slots(sharded_df)
    assert_rows_equal(
        sharded_df.drop("region", "rack", "shard", "slot"),
        with_conflicting_values(EDGE_CASE_ROWS),
    )
    assert (
        max(
            Counter(
                doc_id
                for doc_id, _ in set(
                    collect_sorted_tuples(sharded_df.select("doc_id", "shard"))
                )
            ).values()
        )
        == 1
    )
    assert_rows_equal(assign_shards(documents(spark, []), build_uniform_tree(3)), [])


def test_slots_do_not_depend_on_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    id_dfs = [spark.range(0, 2000, 1, 1), other_session.range(0, 2000, 1, 5)]
    input_dfs = [df.selectExpr("id AS doc_id", "'' AS text") for df in id_dfs]
    first, second = (
        collect_sorted_tuples(assign_shards(df, build_uniform_tree(5)))
        for df in input_dfs
    )
    assert first == second


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, EDGE_CASE_ROWS), build_uniform_tree(10))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        collect_sorted_tuples(sharded_df),
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "a", 0, -1)], [Shard("a", "a", 0), Shard("b", "a", 0)]]
)
def test_rejects_invalid_trees(tree):
    with pytest.raises(ValueError):
        placement(tree)


def test_sample_corpus(spark, sample_dir):
    sharded_df = queries.shard_placement(spark, sample_dir)
    encoded_texts = [
        (doc_id, text.encode())
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    checksums = [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_texts
    ]
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), checksums)
    assert_contiguous_slots(sharded_df)
    moves = set(collect_sorted_tuples(sharded_df.select("shard", "grown_shard")))
    assert {shard for shard, _ in moves} == set(range(24))
    assert {new_shard for shard, new_shard in moves if new_shard != shard} == {24}
