"""Rule-based quality filtering, backed by a table of per-document metrics and failure bitmasks.

Scanning the text is expensive, so it is done once: the metrics table stores each document's metrics and one bit
per failed rule. A policy is a mask over those bits, so applying policies, comparing them and running rule
ablations never require recomputing metrics from the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    make_valid_utf8,
    when,
)

from wardflow.llm.arrays import (
    as_bytes,
    sizes_to_offsets,
    is_first_occurrence,
    factorize_rows,
    parent_indices,
    reduce_per_list,
)
from wardflow.llm.frames import (
    DOCUMENT_KEY,
    join_as_struct,
    materialize_for_join,
    make_text_udf,
    select_keyed_texts,
)
from wardflow.llm.words import TokenizedTexts, split_words

METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_dup_line_words": "words on those lines",
    "n_repeat_words": "words inside a three-word window that the text has more than once",
    "n_letter_words": "words with a letter",
    "n_top_word": "uses of the most frequent word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Failure condition for each rule. Position determines a rule's bit in stored tables, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "one_word_spam": "100 * n_top_word > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * n_dup_line_words > 20 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def mask(self, rules: Mapping[str, str] = RULES) -> int:
        """Return this policy's bitmask for a metrics table built with ``rules``."""
        unknown = set(self.rules) - set(rules)
        if unknown:
            raise ValueError(f"Unknown rules: {sorted(unknown)}")
        return sum(1 << bit for bit, name in enumerate(rules) if name in self.rules)


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "odd_word_length",
        "few_letters",
        "one_word_spam",
    ),
)
STRICT_POLICY = Policy(
    3,
    (
        *STANDARD_POLICY.rules,
        "repeated_lines",
        "bullet_list",
        "trailing_off",
        "too_many_words",
    ),
)


def write_quality_metrics(
    documents: DataFrame, path: str, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Write each document's :data:`METRICS` and ``failure_bits`` to a new Parquet directory and read them back.

    Runs in one pass without a shuffle and writes one row per input row, including duplicates and null ids. Null or
    empty text has 0 for every metric, so it fails only ``too_few_words``.
    """
    metrics_udf = make_text_udf(
        _compute_metrics, ", ".join(f"{name} bigint" for name in METRICS)
    )
    with_metrics = select_keyed_texts(documents).select(
        *DOCUMENT_KEY, metrics_udf(make_valid_utf8("text")).alias("measured")
    )
    metrics = with_failure_bits(with_metrics.select(*DOCUMENT_KEY, "measured.*"), rules)
    metrics.write.parquet(path)
    return documents.sparkSession.read.schema(metrics.schema).parquet(path)


def with_failure_bits(
    metrics: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Compute ``failure_bits`` from the metrics. Can be rerun on a stored table to evaluate other thresholds."""
    if len(rules) > 63:
        raise ValueError("A ledger holds at most 63 rules.")
    bit_exprs = (
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(rules.values())
    )
    return metrics.withColumn("failure_bits", expr(" | ".join(["0L", *bit_exprs])))


def fails(policy: Policy, rules: Mapping[str, str] = RULES) -> Column:
    """Return a predicate that is true for metrics rows that fail any rule in the policy."""
    return col("failure_bits").bitwiseAND(policy.mask(rules)) != 0


def apply_policy(
    metrics: DataFrame, policy: Policy, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add ``policy_version``, ``failed_rules`` and ``kept`` columns for the given policy."""
    failed_rules = (
        when(fails(Policy(policy.version, (name,)), rules), name)
        for name in policy.rules
    )
    return metrics.withColumns(
        {
            "policy_version": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules)).cast("array<string>"),
            "kept": ~fails(policy, rules),
        }
    )


def drop_failing(
    documents: DataFrame,
    metrics: DataFrame,
    policy: Policy,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Drop documents that fail the policy according to ``metrics``, leaving the rest unchanged."""
    failing_keys = materialize_for_join(
        metrics.filter(fails(policy, rules)).select(*DOCUMENT_KEY).distinct(), "failing"
    )
    return join_as_struct(documents, failing_keys, "left_anti")[0]


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy], rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Compute the effect of toggling each rule, with one row per ``policy_version`` and ``rule``.

    ``failed`` counts the documents that fail the rule, and ``fails_with`` is the bitwise AND of their failure bits.
    ``kept`` and ``kept_words`` count what the policy keeps; the ``_if_switched`` columns give the same counts with
    the rule disabled if it is ``enforced``, or enabled if not. Metrics are pre-aggregated by ``failure_bits``, so
    the cost of additional policies does not grow with the corpus. An empty input returns no rows.
    """
    ablations_sql = ", ".join(
        f"struct({policy.version}, {policy.mask(rules)}L, {bit})"
        for policy in policies
        for bit in range(len(rules))
    )
    rule_fails = "bit_get(failure_bits, bit) = 1"
    passes = "failure_bits & mask = 0"
    passes_if_toggled = "failure_bits & (mask ^ shiftleft(1L, bit)) = 0"
    return (
        metrics.groupBy("failure_bits")
        .agg(expr("count(*) AS documents"), expr("sum(n_words) AS words"))
        .selectExpr(
            "*", f"inline(array({ablations_sql})) AS (policy_version, mask, bit)"
        )
        .groupBy(
            "policy_version",
            lit(list(rules))[col("bit")].alias("rule"),
            expr("bit_get(mask, bit) = 1 AS enforced"),
        )
        .agg(
            expr(f"sum(if({rule_fails}, documents, 0)) AS failed"),
            expr(f"bit_and(failure_bits) FILTER (WHERE {rule_fails}) AS fails_with"),
            expr(f"sum(if({passes}, documents, 0)) AS kept"),
            expr(f"sum(if({passes}, words, 0)) AS kept_words"),
            expr(f"sum(if({passes_if_toggled}, documents, 0)) AS kept_if_switched"),
            expr(f"sum(if({passes_if_toggled}, words, 0)) AS kept_words_if_switched"),
        )
    )


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = as_bytes(texts)
    words = split_words(data, offsets)
    lines = split_words(data, offsets, b"\n")

    def sum_per_text(tokens: TokenizedTexts, vocab_values: pa.Array) -> np.ndarray:
        return reduce_per_list(
            np.add,
            vocab_values.to_numpy(zero_copy_only=False)[tokens.codes],
            tokens.bounds,
        )

    word_vocab, line_vocab = (
        tokens.vocabulary.view(pa.large_string()) for tokens in (words, lines)
    )
    words_per_line = np.searchsorted(words.starts, lines.ends) - np.searchsorted(
        words.starts, lines.starts
    )
    dup_line_words = words_per_line * ~is_first_occurrence(
        factorize_rows(parent_indices(lines.bounds), lines.codes)
    )
    doc_word_codes = factorize_rows(parent_indices(words.bounds), words.codes)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(words, pc.utf8_length(word_vocab)),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(np.isin(data, list(b"#*$%&|<>"), kind="sort")), offsets
            )
        ),
        "n_lines": reduce_per_list(np.add, words_per_line > 0, lines.bounds),
        "n_dup_lines": reduce_per_list(np.add, dup_line_words > 0, lines.bounds),
        "n_dup_line_words": reduce_per_list(np.add, dup_line_words, lines.bounds),
        "n_repeat_words": np.diff(
            sizes_to_offsets(_in_repeated_window(doc_word_codes, words.bounds))[
                words.bounds
            ]
        ),
        "n_letter_words": sum_per_text(
            words, pc.match_substring_regex(word_vocab, r"\pL")
        ),
        "n_top_word": reduce_per_list(
            np.maximum, np.bincount(doc_word_codes)[doc_word_codes], words.bounds
        ),
        "n_bullet_lines": sum_per_text(
            lines, pc.match_substring_regex(line_vocab, r"^\s*[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": sum_per_text(
            lines, pc.match_substring_regex(line_vocab, r"(\.\.\.|…)\s*$")
        ),
    }


def _in_repeated_window(doc_word_codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag words in a trigram that repeats within its document. Documents must not share ``doc_word_codes``."""
    doc_idx = parent_indices(offsets)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    trigrams = factorize_rows(*(doc_word_codes[starts + i] for i in range(3)))
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(doc_word_codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated
