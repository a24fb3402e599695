"""Tests for domain posteriors, sampling rates and resampling, using synthetic domains with disjoint alphabets."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    collect_sorted_tuples,
    generate_text,
    with_conflicting_columns,
    with_conflicting_values,
)
from wardflow.llm import mixing, queries
from wardflow.llm.domains import domain_posteriors, fit_domain_classifier
from wardflow.llm.mixing import fit_mixture

ALPHABETS = {"code": "ab", "news": "cd", "web": "ef"}
DOCUMENT_DOMAINS = ["web"] * 240 + ["news"] * 90 + ["code"] * 30
ROWS = [
    (doc_id, generate_text(doc_id, 20 + doc_id % 50, ALPHABETS[domain]))
    for doc_id, domain in enumerate(DOCUMENT_DOMAINS)
]
ROWS += [
    (1000 + n, f"{generate_text(n, n, 'ab')} {generate_text(n, 40 - n, 'ef')}")
    for n in range(1, 40)
]
UNIFORM_WEIGHTS = dict.fromkeys(ALPHABETS, 1)


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        (doc_id, DOCUMENT_DOMAINS[doc_id])
        for doc_id in [*range(25), *range(240, 265), *range(330, 355)]
    ]
    labels += [(1000 + 20, None), (9999, "absent"), (None, "web")]
    return fit_domain_classifier(
        documents(spark, ROWS),
        spark.createDataFrame(labels, "doc_id bigint, domain string"),
    )


def collect_tokens_and_rates(rates_df):
    """Return each row's per-domain token counts and sampling rate as NumPy arrays."""
    rows = rates_df.collect()
    tokens = [
        [row.n_tokens * row.posteriors[domain] for domain in sorted(row.posteriors)]
        for row in rows
    ]
    return np.array(tokens), np.array([row.rate for row in rows])


def test_posteriors_are_confident_for_single_domain_texts_and_soft_for_mixed_texts(
    spark, classifier
):
    assert classifier.domains == list(ALPHABETS)
    actual = {
        row.doc_id: row.posteriors
        for row in domain_posteriors(documents(spark, ROWS), classifier).collect()
    }
    assert all(
        actual[doc_id][classifier.domains.index(domain)] > 0.9
        for doc_id, domain in enumerate(DOCUMENT_DOMAINS)
    )
    assert (
        0.2 < actual[1020][0] < 0.8
        and actual[1005][0] < actual[1020][0] < actual[1035][0]
    )
    assert all(sum(posteriors) == pytest.approx(1) for posteriors in actual.values())


def test_expected_tokens_match_targets_with_minimal_rate_change(
    spark, classifier, as_if_large
):
    mixture = fit_mixture(
        documents(spark, ROWS),
        classifier,
        {"code": 1, "news": 1, "web": 2},
        tolerance=1e-7,
    )
    tokens, rates = collect_tokens_and_rates(mixture.rates())
    targets = tokens.sum() * np.array([0.25, 0.25, 0.5])
    assert rates @ tokens == pytest.approx(targets, rel=1e-5)
    assert list(mixture.expected.values()) == pytest.approx(rates @ tokens)
    posteriors = tokens / tokens.sum(axis=1, keepdims=True)
    min_change_rates = 1 + posteriors @ np.linalg.solve(
        tokens.T @ posteriors, targets - tokens.sum(axis=0)
    )
    assert rates == pytest.approx(min_change_rates, abs=1e-4)


def test_infeasible_targets_converge_to_bounded_optimum(spark, classifier, caplog):
    mixture = fit_mixture(
        documents(spark, ROWS),
        classifier,
        {"code": 1, "unheard of": 5},
        tokens=9000,
        max_rate=2,
    )
    tokens, rates = collect_tokens_and_rates(mixture.rates())
    assert rates.min() == 0 and rates.max() == 2 and "instead of" in caplog.text

    def loss(rates):
        return ((rates @ tokens - [9000, 0, 0]) ** 2 / tokens.sum(axis=0)).sum()

    code_fraction = tokens[:, 0] / tokens.sum(axis=1)
    assert loss(rates) <= 1.001 * min(
        loss(2.0 * (code_fraction >= threshold)) for threshold in code_fraction
    )


def test_downsampling_matches_weights_without_duplicates(spark, classifier):
    docs_df = documents(
        spark,
        [
            (
                doc_id,
                generate_text(doc_id, 10, ALPHABETS[DOCUMENT_DOMAINS[doc_id % 360]]),
            )
            for doc_id in range(7200)
        ],
    )
    sampled_ids = [
        row.doc_id
        for row in fit_mixture(docs_df, classifier, UNIFORM_WEIGHTS, max_rate=1)
        .resample(docs_df)
        .collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids))
    assert dict(
        Counter(DOCUMENT_DOMAINS[doc_id % 360] for doc_id in sampled_ids)
    ) == pytest.approx(dict.fromkeys(ALPHABETS, 600), rel=0.12)


def test_downsampling_retains_all_tokens_of_smallest_domain(spark, classifier, caplog):
    mixture = fit_mixture(
        documents(spark, ROWS), classifier, UNIFORM_WEIGHTS, max_rate=1
    )
    tokens, rates = collect_tokens_and_rates(mixture.rates())
    assert rates @ tokens == pytest.approx([tokens.sum(axis=0).min()] * 3, rel=0.005)
    assert "instead of" not in caplog.text


def test_token_budget_is_reduced_to_largest_feasible_value(
    spark, classifier, monkeypatch, caplog
):
    """30 of the 130 code tokens share a document with 270 web tokens. Sampling it at 5 / 12 gives 112.5 of each."""
    rows = [
        (1, 100, [1.0, 0.0, 0.0]),
        (2, 500, [0.0, 1.0, 0.0]),
        (3, 300, [0.1, 0.0, 0.9]),
    ]
    posteriors_df = spark.createDataFrame(
        rows, "doc_id bigint, n_tokens bigint, posteriors array<double>"
    ).coalesce(1)
    monkeypatch.setattr(
        mixing,
        "domain_posteriors",
        lambda *_: posteriors_df.selectExpr("*", "0L AS text_key", "1L AS n_rows"),
    )
    tokens, rates = collect_tokens_and_rates(
        fit_mixture(posteriors_df, classifier, UNIFORM_WEIGHTS, max_rate=1).rates()
    )
    assert rates @ tokens == pytest.approx([112.5] * 3, rel=0.005)
    assert "instead of" not in caplog.text


@pytest.mark.parametrize("seed", range(3))
def test_systematic_sampling_is_within_one_document_of_expected_tokens(
    spark, as_if_large, seed
):
    rates_df = spark.range(2000).selectExpr(
        *(
            "id AS doc_id",
            "'' AS text",
            "xxhash64('') AS text_key",
            "1 + id % 97 AS n_tokens",
        ),
        *(
            "array(double(id % 2), double(1 - id % 2)) AS posteriors",
            "0.2D + id % 7 / 5 AS rate",
        ),
    )
    sampled_df = mixing.Mixture(rates_df, {}, {}, {}).resample(
        rates_df, seed, systematic=True
    )
    tokens = dict(sampled_df.groupBy(sampled_df.doc_id % 2).sum("n_tokens").collect())
    expected_df = (
        rates_df.selectExpr("doc_id % 2 AS domain", "n_tokens * rate AS tokens")
        .groupBy("domain")
        .sum("tokens")
    )
    assert tokens == pytest.approx(dict(expected_df.collect()), abs=97)


def test_edge_case_rows(spark, classifier):
    rows = [*EDGE_CASE_ROWS, *((100 + doc_id, text) for doc_id, text in ROWS[::6])]
    input_df = with_conflicting_columns(documents(spark, rows))
    mixture = fit_mixture(input_df, classifier, UNIFORM_WEIGHTS)
    rates = mixture.rates().collect()
    assert Counter(row.doc_id for row in rates) == Counter(doc_id for doc_id, _ in rows)
    assert all(
        abs(row.copies - row.rate) < 1 and (row.n_tokens or row.rate == 1)
        for row in rates
    )
    assert [row.n_tokens for row in rates if row.doc_id == 4] == [70, 70]

    sampled_rows = collect_sorted_tuples(mixture.resample(input_df))
    assert set(sampled_rows) <= set(with_conflicting_values(rows))
    assert Counter(row[0] for row in sampled_rows) == Counter(
        row.doc_id for row in rates for _ in range(row.copies)
    )


def test_empty_input_and_empty_labels(spark, classifier):
    empty_df = documents(spark, [])
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert_rows_equal(fit_mixture(empty_df, classifier, UNIFORM_WEIGHTS).rates(), [])
    unlabeled_mixture = fit_mixture(
        docs_df,
        fit_domain_classifier(docs_df, empty_df.toDF("doc_id", "domain")),
        UNIFORM_WEIGHTS,
    )
    assert_rows_equal(unlabeled_mixture.resample(docs_df), EDGE_CASE_ROWS)
    assert {row.rate for row in unlabeled_mixture.rates().collect()} == {1}


def test_sample_corpus_matches_weights_without_python_udfs(
    spark, sample_dir, settled_plans
):
    tokens, rates = collect_tokens_and_rates(queries.mixing_rates(spark, sample_dir))
    weights = [
        queries.LANGUAGE_WEIGHTS[language]
        for language in sorted(queries.LANGUAGE_WEIGHTS)
    ]
    assert rates @ tokens / tokens.sum() == pytest.approx(weights, abs=2e-3)
    assert not re.search("Python|Pandas|Arrow", "".join(settled_plans.values()))


def test_downsampling_works_with_few_labels_per_language(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    mixture = fit_mixture(
        docs_df,
        queries.language_classifier(spark, data_dir),
        queries.LANGUAGE_WEIGHTS,
        max_rate=1,
    )
    rates = mixture.rates().join(docs_df, "doc_id").collect()
    assert np.mean([row.posteriors[row.lang] > 0.5 for row in rates]) > 0.9
    assert np.mean([row.copies for row in rates]) > 0.25
    assert mixture.expected == pytest.approx(mixture.targets, rel=0.01)
