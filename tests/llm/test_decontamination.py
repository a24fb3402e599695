"""Test benchmark n-gram decontamination against a brute-force search."""

import hashlib
import re

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    with_conflicting_values,
)
from wardflow.llm import decontamination, queries
from wardflow.llm.decontamination import (
    find_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)

QUESTION = generate_text("question", 25)
ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[5:16])),
    (3, "Éclair 42"),
    (4, "word"),
    (5, None),
    (6, "?!"),
    (None, "ha ha ha"),
    (7, LONG_TEXT[-200:]),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, f"Before: {QUESTION.upper().replace(' ', ',_')}. After"),
    (21, " ".join(QUESTION.split()[:9])),
    (22, f"{' '.join(QUESTION.split()[:10])} gap {' '.join(QUESTION.split()[-10:])}"),
    (23, "éclair 42, then ÉCLAIR-42"),
    (24, "Éclair"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("max_broadcast", [1000, 20])
def test_edge_cases_with_single_or_multiple_broadcasts(
    spark, benchmark, as_if_large, max_broadcast
):
    actual = find_contamination(
        with_conflicting_columns(documents(spark, ROWS)),
        benchmark,
        max_broadcast=max_broadcast,
    )
    assert_rows_equal(actual, brute_force.contamination(ROWS, ITEMS))


def test_hash_collision_is_not_a_match(spark, benchmark, monkeypatch):
    original = decontamination._item_windows
    colliding_hash = xxhash64(array(lit("innocent")))
    monkeypatch.setattr(
        decontamination,
        "_item_windows",
        lambda *args: original(*args).withColumn("hash", colliding_hash),
    )
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "innocent")]), benchmark),
        [(1, 1, 0, [], [])],
    )


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    clean_rows = [
        row
        for row, (_, _, n_hit, *_) in zip(ROWS, brute_force.contamination(ROWS, ITEMS))
        if not n_hit
    ]
    actual = drop_contaminated(
        with_conflicting_columns(documents(spark, ROWS)), benchmark
    )
    assert_rows_equal(actual, with_conflicting_values(clean_rows))


def test_span_removal_preserves_surrounding_text(spark, benchmark):
    cases = {
        None: None,
        "": "",
        "  Clean, Text!": "  Clean, Text!",
        f"(Before: {QUESTION.upper()}. After)": "(Before: After)",
        "Word, one WORD word two; word.": "one two; ",
        "-- word": "-- ",
    }
    actual = remove_contaminated_spans(
        with_conflicting_columns(documents(spark, list(enumerate(cases)))), benchmark
    )
    assert_rows_equal(actual, with_conflicting_values(enumerate(cases.values())))


def test_empty_tables(spark, benchmark):
    assert_rows_equal(find_contamination(documents(spark, []), benchmark), [])
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "a word")]), benchmark.limit(0)),
        [(1, 2, 0, [], [])],
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, n_words, n_hit, len(ids), hash_ids(ids), n_hit > 0)
        for doc_id, n_words, n_hit, _, ids in brute_force.contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)


def test_scan_uses_broadcast_join_without_shuffle_or_python_udfs(
    spark, benchmark, settled_plans
):
    find_contamination(documents(spark, ROWS), benchmark)
    probe_side = settled_plans["benchmark-scan"].partition("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in probe_side and not re.search(
        "Exchange|Python|Arrow", probe_side
    )
