"""Test line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    assert_rows_equal,
    documents,
    read_rows,
    with_conflicting_columns,
    with_conflicting_values,
)
from wardflow.llm import line_dedup, queries
from wardflow.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines

LETTERS = "abé𠮷"


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *LETTERS]) + line[pos + rng.randint(0, 1) :]
    return line


@given(st.text(LETTERS, max_size=7), st.text(LETTERS, max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_reference(left, right, limit):
    actual = line_dedup.edit_distance(left, right, limit)
    expected = brute_force.edit_distance(left, right)
    assert actual == expected or min(actual, expected) > limit


@settings(deadline=None)
@given(
    st.lists(st.text(LETTERS, min_size=3, max_size=6), min_size=2, max_size=2),
    st.integers(0, 2),
)
def test_lines_share_one_hash_per_common_deletion_variant(lines, max_edits):
    hashes = [set(), set()]
    for line_indices, variant_hashes, _ in line_dedup._hash_deletion_variants(
        pa.array(lines), max_edits
    ):
        for line_index, variant_hash in zip(line_indices, variant_hashes):
            hashes[line_index].add(variant_hash)
    variants = [
        {
            chars
            for n in range(max_edits + 1)
            for chars in combinations(line, len(line) - n)
        }
        for line in lines
    ]
    assert [*map(len, hashes), len(hashes[0] & hashes[1])] == [
        *map(len, variants),
        len(variants[0] & variants[1]),
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_finds_earliest_match_for_each_duplicate_line(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices(LETTERS, k=size)) for size in (3, 6, 7, 8, 11, 16, 25)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
                for _ in range(6)
            ),
        )
        for doc_id in [*rng.sample(range(-500, 500), 70), None]
    ]
    assert_rows_equal(
        find_duplicate_lines(documents(spark, rows), max_edits, 6),
        brute_force.duplicate_lines(rows, max_edits, 6),
    )


def test_single_edit_match_requires_at_least_ten_characters(spark):
    # The lines and their typos are synthetic.
    rows = [
        (1, "Read the rest.\nNext page.\nChapter 1"),
        (2, "Read, the rest.\nNext page!\nChapter 2"),
    ]
    assert_rows_equal(
        find_duplicate_lines(documents(spark, rows)), [(2, 0, 1, 0, 1), (2, 1, 1, 1, 1)]
    )


def test_handles_edge_case_rows(spark):
    line = "All rights reserved, 2024."
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, f"\n{line}\n \n \nok\n{line}\n", f"\n{line}\n \n \nok\n", 1),
        (3, f"\n{line}\n \n \nok\n{line}\n", f"\n{line}\n \n \nok\n", 1),
        (4, line.replace("4", "5"), "", 1),
        (
            5,
            f"ok\nOk\n{line.replace('2024', '1999')}",
            f"Ok\n{line.replace('2024', '1999')}",
            1,
        ),
        (None, LONG_TEXT, LONG_TEXT, 0),
        (6, f"kept\n{LONG_TEXT[:200_000]}{LONG_TEXT[200_001:]}", "kept", 1),
    ]
    actual = drop_duplicate_lines(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    )
    expected = with_conflicting_values((doc_id, text) for doc_id, _, text, _ in cases)
    assert_rows_equal(actual, [(*row, case[-1]) for row, case in zip(expected, cases)])


def test_shared_variant_does_not_generate_all_candidate_pairs(spark, monkeypatch):
    captured, settle = {}, line_dedup.settle
    monkeypatch.setattr(
        line_dedup,
        "settle",
        lambda df, purpose: captured.setdefault(purpose, settle(df, purpose)),
    )
    rows = [
        (doc_id, f"The very same line but for {chr(0x4E00 + doc_id)} here.")
        for doc_id in range(3000)
    ]
    assert_rows_equal(
        find_duplicate_lines(documents(spark, rows)),
        [(doc_id, 0, 0, 0, 1) for doc_id in range(1, 3000)],
    )
    assert captured["line-pairs"].count() == 2999


def test_empty_table(spark):
    assert_rows_equal(drop_duplicate_lines(documents(spark, [])), [])


def test_sample_corpus_matches_reference(spark, sample_dir):
    """An edit is an insertion, a deletion or a substitution (detected by deleting the same position in both lines)."""
    seen, expected = set(), []
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        lines, deduped_lines = text.split("\n"), []
        for line in lines:
            variants = (
                [line[:pos] + line[pos + 1 :] for pos in range(len(line))]
                if len(line) >= 10
                else []
            )
            substitution_hashes = {hash(pair) for pair in enumerate(variants)}
            eligible_variants = [variant for variant in variants if len(variant) >= 10]
            lookup_hashes = {
                hash(line),
                hash(("cut", line)),
                *map(hash, eligible_variants),
                *substitution_hashes,
            }
            if not line.strip() or seen.isdisjoint(lookup_hashes):
                deduped_lines.append(line)
            seen |= {
                hash(line),
                *(hash(("cut", variant)) for variant in eligible_variants),
                *substitution_hashes,
            }
        expected.append(
            (doc_id, "\n".join(deduped_lines), len(lines) - len(deduped_lines))
        )
    assert_rows_equal(
        queries.texts_without_duplicate_lines(spark, sample_dir), expected
    )
