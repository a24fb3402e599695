"""Test quality metrics against a pure Python reference, and policies and ablations against direct counts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    with_conflicting_values,
)
from wardflow.llm import quality, queries
from wardflow.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# For each rule, a synthetic text that fails only that rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 26)} {generate_text(3, 48)} {generate_text(2, 26)}",
    "symbol_heavy": generate_text(4, 80) + "#" * 21,
    "odd_word_length": " ".join(word * 9 for word in generate_text(5, 60).split()),
    "few_letters": f"{generate_text(6, 40)} {' '.join(map(str, range(100, 140)))}",
    "one_word_spam": " buy ".join(generate_text(7, 60).split()),
    "repeated_lines": "\n".join(
        f"{generate_text(line, 5)}\nshare this" for line in range(20)
    ),
    "bullet_list": "\n".join(f"• {generate_text(line, 9)}" for line in range(10)),
    "trailing_off": "\n".join(f"{generate_text(line, 9)}…" for line in range(10)),
    "too_many_words": generate_text(8, 100_001),
}
ROWS = list(enumerate([*FAILING_TEXT_BY_RULE.values(), generate_text(9, 50), "$ $ $"]))


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return quality.write_quality_metrics(
        documents(spark, ROWS), str(tmp_path_factory.mktemp("ledger") / "rules")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"ab#é𠮷 \n\r\x1c ", "a b a "])).map("".join),
        min_size=1,
    )
)
def test_batch_metrics_match_brute_force(texts):
    metrics = quality._compute_metrics(pa.array(texts, pa.string()))
    assert list(zip(*(metrics[name] for name in BASE_METRICS))) == list(
        map(brute_force.base_measurements, texts)
    )


def test_edge_case_rows(spark, tmp_path):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    metrics_df = quality.write_quality_metrics(input_df, str(tmp_path / "ledger"))
    assert_rows_equal(
        metrics_df.select("doc_id", *BASE_METRICS),
        [
            (doc_id, *brute_force.base_measurements(text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert_rows_equal(
        metrics_df.filter("n_words = 0").select("failure_bits"), [(1,)] * 4
    )
    passing_rows = [
        row
        for row in EDGE_CASE_ROWS
        if len(set(brute_force.split_on_whitespace(row[1]))) >= 50
    ]
    assert_rows_equal(
        quality.drop_failing(input_df, metrics_df, STANDARD_POLICY),
        with_conflicting_values(passing_rows),
    )


def test_empty_input(spark, tmp_path):
    metrics_df = quality.write_quality_metrics(
        documents(spark, []), str(tmp_path / "ledger")
    )
    assert (
        quality.apply_policy(metrics_df, BASE_POLICY).isEmpty()
        and quality.compute_ablations(metrics_df, [BASE_POLICY]).isEmpty()
    )


def test_each_rule_sets_a_distinct_failure_bit(ledger):
    single_failure_df = ledger.filter(f"doc_id < {len(RULES)}").select(
        "doc_id", "failure_bits"
    )
    assert_rows_equal(single_failure_df, [(n, 1 << n) for n in range(len(RULES))])


@pytest.mark.parametrize(
    "policy", [Policy(0, ()), BASE_POLICY, STANDARD_POLICY, STRICT_POLICY], ids=str
)
def test_policy_applies_only_its_own_rules(ledger, policy):
    result_df = quality.apply_policy(ledger.filter(f"doc_id <= {len(RULES)}"), policy)
    failed_rules = [
        [name] if name in policy.rules else [] for name in [*FAILING_TEXT_BY_RULE, None]
    ]
    expected = [
        (doc_id, policy.version, names, not names)
        for doc_id, names in enumerate(failed_rules)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "policy_version", "failed_rules", "kept"), expected
    )


def test_ablations_match_toggling_each_rule(ledger):
    rows = ledger.select("failure_bits", "n_words").collect()

    def count_retained(rules):
        word_counts = [
            n_words
            for bits, n_words in rows
            if not bits & Policy(0, tuple(rules)).mask()
        ]
        return len(word_counts), sum(word_counts)

    policies = [BASE_POLICY, STRICT_POLICY]
    expected = [
        (
            *(
                policy.version,
                name,
                name in policy.rules,
                sum(bits >> bit & 1 for bits, _ in rows),
                1 << bit,
            ),
            *count_retained(policy.rules),
            *count_retained(set(policy.rules) ^ {name}),
        )
        for policy in policies
        for bit, name in enumerate(RULES)
    ]
    assert_rows_equal(quality.compute_ablations(ledger, policies), expected)


def test_custom_thresholds_reuse_stored_metrics(ledger):
    rules = {"short": "n_words < 4"}
    result_df = quality.apply_policy(
        quality.with_failure_bits(ledger, rules), Policy(7, ("short",)), rules
    )
    assert_rows_equal(result_df.filter("NOT kept").select("doc_id"), [(len(ROWS) - 1,)])
    with pytest.raises(ValueError, match="short"):
        Policy(7, ("short",)).mask()


def test_sample_corpus(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    metrics = [(doc_id, *brute_force.base_measurements(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 50 or 2 * row[-1] > row[1]) for row in metrics]
    assert_rows_equal(
        result_df.select("doc_id", *BASE_METRICS, "base_failed"), expected
    )
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    assert (
        result_df.join(labels_df, "doc_id")
        .filter("kept != (quality = 1 AND NOT base_failed)")
        .isEmpty()
    )
