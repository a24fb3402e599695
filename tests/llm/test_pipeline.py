"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    collect_sorted_tuples,
    read_rows,
    with_conflicting_columns,
    with_conflicting_values,
)
from wardflow.llm import frames, queries

PLACEMENT_COLUMNS = ["region", "rack", "shard", "slot"]


@pytest.fixture(scope="module")
def kept(spark, sample_dir):
    """Return the pipeline's input rows and each stage's output rows, keyed by stage name."""
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = frames.settle(stage(spark, docs_df, sample_dir), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def texts(rows):
    return [(row.doc_id, row.text) for row in rows]


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(kept, sample_dir):
    retained_ids = {row.doc_id for row in kept["toxicity"]}
    outcomes = Counter(
        (toxic, doc_id in retained_ids)
        for doc_id, toxic in read_rows(sample_dir, "labels", "doc_id", "toxic")
    )
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 30 * outcomes[0, False]
    )
    assert set(kept["toxicity"]) < set(kept["input"])


def test_near_dedup_stage_keeps_one_document_per_group(kept):
    groups = brute_force.near_duplicate_groups(texts(kept["toxicity"]), 5, 0.8)
    assert sorted(kept["near_dedup"]) == sorted(
        row for row, (*_, is_kept) in zip(kept["toxicity"], groups) if is_kept
    )
    assert len(kept["near_dedup"]) < len(kept["toxicity"])


def test_decontamination_stage_drops_exactly_the_contaminated_documents(
    kept, sample_dir
):
    overlaps = brute_force.contamination(
        texts(kept["near_dedup"]), read_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert sorted(kept["decontamination"]) == sorted(
        row for row, overlap in zip(kept["near_dedup"], overlaps) if not overlap[2]
    )
    assert len(kept["decontamination"]) < len(kept["near_dedup"])


def test_mixing_stage_matches_language_weights(kept):
    assert len(set(kept["mixing"])) == len(kept["mixing"]) and set(
        kept["mixing"]
    ) < set(kept["decontamination"])
    word_counts = Counter()
    for row in kept["mixing"]:
        word_counts[row.lang] += len(row.text.split())
    proportions = {
        lang: count / word_counts.total() for lang, count in word_counts.items()
    }
    assert proportions == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.05)


def test_full_run_matches_stage_by_stage_output(spark, kept, sample_dir):
    assert sorted(row[: -len(PLACEMENT_COLUMNS)] for row in kept["sharding"]) == sorted(
        kept["mixing"]
    )
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(
        kept["sharding"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_empty_input_and_task_retries(
    spark, sample_dir, name, stage, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VERDICTS", -1)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise OSError("lost for the sake of the test")

    docs_df = documents(spark, EDGE_CASE_ROWS)
    input_df = with_conflicting_columns(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    )
    result_df = stage(spark, input_df, sample_dir)
    assert result_df.columns == input_df.columns + PLACEMENT_COLUMNS * (
        name == "sharding"
    )
    row_counts = Counter(collect_sorted_tuples(result_df.drop(*PLACEMENT_COLUMNS)))
    assert (
        Counter(with_conflicting_values(EDGE_CASE_ROWS[:4]))
        <= row_counts
        <= Counter(with_conflicting_values(EDGE_CASE_ROWS))
    )
    assert_rows_equal(stage(spark, documents(spark, []), sample_dir), [])
