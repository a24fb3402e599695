"""Test suffix arrays against naive sorting and repeated-passage removal against brute-force window counts."""

import hashlib
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from wardflow.llm import anchors, queries
from wardflow.llm.arrays import as_bytes
from wardflow.llm.repeated_passages import (
    remove_repeated_passages,
    find_repeated_passages,
)
from wardflow.llm.suffix_arrays import lcp_array, merge_runs, suffix_array

PIECES = [b"\0", b"a", b"\xff", b"\n", b"ab" * 9, b"\0" * 7]
REPETITIVE_BYTES = st.lists(st.sampled_from(PIECES), min_size=1).map(b"".join)


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    order, ranks = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected = [
        min(len(commonprefix([text[i:], text[j:]])), limit)
        for i, j in zip(order, order[1:])
    ]
    assert lcp_array(data, order, ranks, limit).tolist() == [0, *expected]


@given(
    st.lists(
        st.sets(
            st.sampled_from([b"\0\0", b"\0a", b"a\0", b"a ", b"aa", b"\xffa"]),
            min_size=1,
        ),
        min_size=1,
    )
)
def test_merge_runs_deduplicates_and_flags_duplicates(runs):
    merged, is_duplicate = merge_runs(
        [np.array(sorted(strings), "S2") for strings in runs]
    )
    counts = sorted(Counter(string for strings in runs for string in strings).items())
    assert merged.tobytes() == b"".join(string for string, _ in counts)
    assert is_duplicate.tolist() == [count > 1 for _, count in counts]


@settings(deadline=None, max_examples=200)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=60), min_size=1, max_size=5))
def test_each_window_has_one_anchor_and_duplicates_share_a_repeated_anchor(texts):
    segments = anchors.find_segments(*as_bytes(pa.array(texts)), 16)
    anchor_counts, windows = Counter(), []
    for text_index, start, size, anchor, occurrences in zip(*segments):
        anchor_counts[anchor] += occurrences
        windows += [
            (text_index, offset, anchor) for offset in range(start, start + size)
        ]
    expected_windows = [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 15)
    ]
    assert [window[:2] for window in windows] == expected_windows
    window_counts = Counter(
        (texts[text_index][offset : offset + 16], anchor)
        for text_index, offset, anchor in windows
    )
    assert len(window_counts) == len({content for content, _ in window_counts})
    assert all(
        anchor_counts[anchor] > 1
        for (_, anchor), count in window_counts.items()
        if count > 1
    )


def test_edge_case_rows(spark, as_if_large):
    passage = generate_text("passage", 80)
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"<{passage[:200]}>"),
        (21, f"[{passage[:200]}]{passage[201:400]}]"),
        (22, f"({passage[201:400]})"),
        (23, generate_text("halves", 80)[:120]),
        (24, generate_text("halves", 80)[120:240]),
        (
            25,
            generate_text("halves", 80)[:120]
            + "\n"
            + generate_text("halves", 80)[120:240],
        ),
        (26, "a" * 200),
        (27, "b" * 201),
        (28, "c" * 100_000),
        (29, f"{generate_text('own', 50)} | {generate_text('own', 50)}"),
        (30, replace_random_words(LONG_TEXT[:150_000], 200, 1)),
    ]
    assert_rows_equal(
        find_repeated_passages(with_conflicting_columns(documents(spark, rows))),
        brute_force.repeated_passages(rows),
    )


@pytest.mark.parametrize(("length", "shard_bytes"), [(200, 1), (200, 3000), (17, 2000)])
def test_small_shards_and_partitioned_merges_match_brute_force(
    spark, as_if_large, length, shard_bytes
):
    boilerplate = generate_text("boilerplate", 27)
    rows = [
        (i, f"{generate_text(i % 40, 20)} {boilerplate} {generate_text(-i // 3, 20)}")
        for i in range(60)
    ]
    rows += [
        (100 + i, replace_random_words(generate_text("copied", 300), i % 6, i))
        for i in range(30)
    ]
    result_df = find_repeated_passages(
        documents(spark, rows), length, shard_bytes, windows_per_merge=500
    )
    assert_rows_equal(result_df, brute_force.repeated_passages(rows, length))


def test_removal_produces_valid_utf8(spark):
    passage = generate_text("passage", 50)
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ©{passage}è fin"),
        (3, None),
        (4, "untouched �"),
    ]
    expected = [(1, "one  end"), (2, "two  fin"), (3, None), (4, "untouched �")]
    assert_rows_equal(
        remove_repeated_passages(with_conflicting_columns(documents(spark, rows))),
        with_conflicting_values(expected),
    )


def test_removal_drops_split_multibyte_characters_and_keeps_intact_ones(spark):
    passage = generate_text(7, 80)
    rows = [
        (1, f"�1{passage}1�"),
        (2, f"a�2{passage}2�b"),
        (3, f"c😀{passage}😀d"),
        (4, f"e☀{passage}😁f"),
    ]
    expected = [(1, "�11�"), (2, "a�22�b"), (3, "cd"), (4, "ef"), (5, "")]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, [*rows, (5, passage)])), expected
    )


def test_empty_input(spark):
    assert_rows_equal(find_repeated_passages(documents(spark, [])), [])


def test_sample_corpus(spark, sample_dir):
    reference_rows = brute_force.repeated_passages(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, n_removed, retained_bytes in reference_rows
    ]
    assert_rows_equal(queries.repeated_bytes(spark, sample_dir), expected)
