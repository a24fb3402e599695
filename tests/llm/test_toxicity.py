"""Test marginals against exhaustive enumeration and taggers on held-out texts. The insults are made-up words."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    collect_sorted_tuples,
    generate_text,
    with_conflicting_columns,
    with_conflicting_values,
)
from wardflow.llm import queries, toxicity
from wardflow.llm.chain import marginals

INSULTS = ["zorgface", "zorgbrain", "blatwit", "Grümpf"]
INSULT = re.compile("|".join(INSULTS))


def training_rows():
    rng = random.Random(1)
    vocabulary = generate_text("vocabulary", 400).split()
    for doc_id in range(300):
        words = rng.choices(vocabulary, k=rng.randint(20, 120)) + rng.choices(
            INSULTS, k=4 * (doc_id % 5 == 0)
        )
        yield doc_id, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module", params=["document labels", "spans"])
def tagger(request, spark):
    rows = [(doc_id, f"Ça {text}") for doc_id, text in training_rows()]
    docs_df = documents(spark, [*rows, (300, None), (None, "no id"), rows[0]])
    if request.param == "spans":
        spans = [
            (doc_id, [match.span() for match in INSULT.finditer(text)])
            for doc_id, text in rows
        ] + [(300, None)]
        schema = "doc_id bigint, spans array<struct<start: int, end: int>>"
        return toxicity.fit_from_spans(docs_df, spark.createDataFrame(spans, schema))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (0, 0),
        (1, None),
        (300, 0),
        (999, 1),
        (None, 1),
    ]
    return toxicity.fit_from_document_labels(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.floats(-12, 12), max_size=7), max_size=4), st.floats(-5, 5))
def test_marginals_match_exhaustive_enumeration(score_sequences, coupling):
    unary_marginals, pairwise_marginals = [], []
    for scores in filter(None, score_sequences):
        tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
        adjacent_pairs = np.pad(
            tag_sequences[:, 1:] * tag_sequences[:, :-1], ((0, 0), (1, 0))
        )
        weights = np.exp(tag_sequences @ scores + coupling * adjacent_pairs.sum(axis=1))
        unary_marginals += [*weights @ tag_sequences / weights.sum()]
        pairwise_marginals += [*weights @ adjacent_pairs / weights.sum()]
    actual = marginals(
        np.array(sum(score_sequences, [])),
        coupling,
        np.cumsum([0, *map(len, score_sequences)]),
    )
    assert np.allclose(actual, [unary_marginals, pairwise_marginals], rtol=1e-9, atol=0)


def test_spans_give_character_offsets_of_toxic_text(spark, tagger):
    texts = [
        "𠮷é «Zorgface», you BLATWIT grümpf!",
        "blatwit and again zorgbrain",
        f"{LONG_TEXT} blatwit",
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, list(enumerate(texts)), parts=1), tagger
    ).orderBy("doc_id")
    span_texts = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(texts, scored_df.collect())
    ]
    assert span_texts[:2] == [
        ["«Zorgface»", "BLATWIT grümpf"],
        ["blatwit", "zorgbrain"],
    ]
    assert span_texts[2][-1] == "blatwit"


def test_score_increases_with_insult_count(spark, tagger):
    clean_text = next(text for doc_id, text in training_rows() if doc_id == 1)
    rows = [(count, clean_text + " and zorgface" * count) for count in range(5)]
    scores = [
        row.score
        for row in toxicity.score_toxicity(documents(spark, rows), tagger)
        .orderBy("doc_id")
        .collect()
    ]
    assert all(lower < higher for lower, higher in pairwise(scores))
    assert 0 <= scores[0] < toxicity.THRESHOLD < scores[-1] <= 1


def test_edge_case_rows_are_scored_and_retained(spark, tagger):
    input_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (4, "you zorgface blatwit")])
    )
    assert (
        toxicity.score_toxicity(input_df, tagger).where("score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_ROWS) + 1
    )
    assert_rows_equal(
        toxicity.drop_toxic(input_df, tagger), with_conflicting_values(EDGE_CASE_ROWS)
    )
    assert_rows_equal(toxicity.score_toxicity(documents(spark, []), tagger), [])


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(4, 0), (5, 0)], [(1, 1), (2, 0)]], ids=str
)
def test_degenerate_training_data_flags_no_documents(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    tagger = toxicity.fit_from_document_labels(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert_rows_equal(toxicity.drop_toxic(docs_df, tagger), EDGE_CASE_ROWS)


def test_crf_averaged_across_partitions_classifies_correctly(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARE_BYTES", 30_000)
    docs_df = documents(spark, list(training_rows()))
    labels_df = docs_df.where("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id % 5 = 0) AS toxic"
    )
    clean_df = toxicity.drop_toxic(
        docs_df, toxicity.fit_from_document_labels(docs_df, labels_df)
    )
    assert_rows_equal(clean_df, [row for row in training_rows() if row[0] % 5])


def test_training_sample_respects_document_and_byte_limits(spark):
    docs_df = documents(spark, [*training_rows(), (500, LONG_TEXT)])
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 5 = 0 AS label")
    assert (
        toxicity._sample_training_documents(docs_df, labels_df, 20, 10**9).count() == 20
    )
    sample = toxicity._sample_training_documents(
        docs_df, labels_df, 1000, 10_000
    ).collect()
    assert 8000 < sum(len(row.text.encode()) for row in sample) <= 10_000


def test_held_out_auc_and_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, sample_dir)
    held_out = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.95
    assert (held_out.predicted == held_out.toxic).mean() >= 0.93

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)), collect_sorted_tuples(scored_df)
    )
