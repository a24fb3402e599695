"""Test set sketches against their theoretical properties and near-duplicate groups against all-pairs comparison."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    generate_text,
    read_rows,
    replace_random_words,
    with_conflicting_columns,
    with_conflicting_values,
)
from wardflow.llm import near_duplicates, queries, set_sketch
from wardflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def build_sketch(hashes):
    return set_sketch.sketch(hashes, np.array([0, len(hashes)]))


def random_hashes(seed, size):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    hashes = random_hashes(0, 200_000)
    merged = set_sketch.merge(
        build_sketch(hashes[:150_000]), build_sketch(hashes[90_000:])
    )
    assert (merged == build_sketch(hashes)).all()


@pytest.mark.parametrize(
    ("only_first", "common", "only_second"),
    [(15, 170, 15), (0, 170, 30), (400, 200, 400)],
)
def test_jaccard_estimate_is_unbiased_and_as_precise_as_minhash(
    only_first, common, only_second
):
    union_size = only_first + common + only_second
    estimates = []
    for seed in range(300):
        hashes = random_hashes(seed, union_size)
        first = hashes[: only_first + common]
        second = hashes[only_first:]
        estimates += [
            *set_sketch.estimate_jaccard(
                build_sketch(first)[0], len(first), build_sketch(second), len(second)
            )
        ]
    similarity = common / union_size
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.006)
    assert np.std(estimates) <= 1.15 * np.sqrt(
        similarity * (1 - similarity) / set_sketch.REGISTERS
    )


def test_edge_case_rows(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        (9, replace_random_words(LONG_TEXT, 300, 1)),
        (10, "WORD"),
        (11, "two words"),
        (12, "Two\nwords"),
    ]
    rows += [
        (13, "ha ha ha"),
        (14, "É É"),
        (15, "é é"),
        (0, generate_text("two texts", 70)),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), width=3, threshold=0.85
    )
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(rows, 3, 0.85))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        (3 * seed + n, generate_text(seed, n_words))
        for seed in range(150)
        for n, n_words in enumerate([200, 170, 144])
    ]
    rows += [
        (1000 - step, " ".join(generate_text("chain", 400).split()[5 * step :][:100]))
        for step in range(40)
    ]
    expected = brute_force.near_duplicate_groups(rows, 1, 0.85)
    assert sum(not is_kept for *_, is_kept in expected) > 150
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), width=1, threshold=0.85),
        expected,
    )


def test_tiling_large_cluster_near_threshold_preserves_groups(
    spark, as_if_large, monkeypatch
):
    original = generate_text("crowd", 150)
    rows = [(i, replace_random_words(original, 1 + i % 5, i)) for i in range(240)]
    rows += [
        (1000 + i, replace_random_words(rows[5 * i + 4][1], 3, -i)) for i in range(40)
    ]
    rows += [(2000 + i, rows[3][1]) for i in range(300)]

    tile_sizes = []
    original_compare = near_duplicates._TiledMatcher._compare

    def compare_spy(matcher, tiled_df):
        tile_sizes.extend(
            row["count"] for row in tiled_df.groupBy("leader", "tile").count().collect()
        )
        return original_compare(matcher, tiled_df)

    monkeypatch.setattr(near_duplicates._TiledMatcher, "_compare", compare_spy)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), width=3, threshold=0.85, tile_size=16
    )
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(rows, 3, 0.85))
    assert max(tile_sizes) < 64


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        (30, replace_random_words(LONG_TEXT, 300, 1)),
        (31, generate_text("twice", 70).upper()),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    )
    assert_rows_equal(deduplicated_df, with_conflicting_values(set(EDGE_CASE_ROWS)))


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


def test_sample_corpus(spark, sample_dir):
    expected = brute_force.near_duplicate_groups(
        read_rows(sample_dir, "documents", "doc_id", "text"), 3, 0.85
    )
    assert_rows_equal(queries.near_duplicate_components(spark, sample_dir), expected)
