"""Field comparisons and match weights that separate true duplicates from similar non-matches.

Relatives share a phone, city and family name, and twins also a birth date, so agreement alone is weak evidence.
Each candidate pair gets a comparison level per field, and each level has a weight estimated by
expectation-maximisation from clerical review labels, where available, and from the co-occurrence of levels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardflow.sources.store import BatchMetadata

# Prior (m, u) percentages: how often each level occurs among true matches and among similar non-matches.
_COMPARISON_PRIORS = {
    "name": {
        "same": (50, 4),
        "near": (25, 8),
        "initial": (5, 2),
        "given": (15, 3),
        "family": (2, 70),
        "other": (3, 13),
    },
    "dob": {
        "same": (70, 15),
        "swapped": (10, 0.2),
        "near": (10, 3),
        "decade": (8, 22),
        "other": (2, 60),
    },
    "phone": {"same": (60, 85), "near": (8, 1), "other": (32, 14)},
    "gender": {"same": (93, 50), "other": (7, 50)},
    "city": {"same": (85, 85), "other": (15, 15)},
}
# The prior counts as this many reviewed pairs. This also caps the total sample weight of unreviewed pairs.
_PRIOR_PAIRS = 200
_EM_ITERATIONS = 30


def _comparison_levels_sql() -> dict[str, str]:
    """Return SQL for each field's comparison level between ``one`` and ``other``; null if either value is missing."""

    def within_edit_distance(template: str, max_edits: str) -> str:
        return f"levenshtein({template.format('one')}, {template.format('other')}) <= {max_edits}"

    given_name = "get({}.words, 0)"
    family_name = "try_element_at({}.words, -1)"
    min_given_length = f"least(length({given_name.format('one')}), length({given_name.format('other')}))"
    shared_words = "size(array_intersect(one.words, other.words))"
    equal_date_parts = " + ".join(
        f"int({part}(one.born) = {part}(other.born))"
        for part in ("year", "month", "day")
    )
    return {
        "name": f"""CASE WHEN one.sorted_name = other.sorted_name OR one.name = other.name THEN 'same'
            WHEN {min_given_length} = 1 AND left(one.name, 1) = left(other.name, 1) AND {shared_words} > 0 THEN 'initial'
            WHEN {within_edit_distance("{}.name", "2")} OR {within_edit_distance("{}.sorted_name", "2")} THEN 'near'
            WHEN {within_edit_distance(given_name, "1")} THEN 'given'
            WHEN {within_edit_distance(family_name, "1")} OR {shared_words} > 0 THEN 'family'
            WHEN one.name != other.name THEN 'other' END""",
        "dob": f"""CASE WHEN one.born = other.born THEN 'same'
            WHEN one.dob = other.dob THEN 'swapped'
            WHEN {equal_date_parts} = 2 THEN 'near'
            WHEN abs(year(one.born) - year(other.born)) <= 10 THEN 'decade'
            WHEN one.born != other.born THEN 'other' END""",
        "phone": f"""CASE WHEN one.phone = other.phone THEN 'same'
            WHEN {within_edit_distance("{}.phone", "2")} THEN 'near'
            WHEN one.phone != other.phone THEN 'other' END""",
        **{
            field: f"CASE one.{field} = other.{field} WHEN true THEN 'same' WHEN false THEN 'other' END"
            for field in ("gender", "city")
        },
    }


def comparison_levels() -> list[Column]:
    """Return a comparison level column per field, for rows with normalized record structs ``one`` and ``other``."""
    return [expr(sql).alias(field) for field, sql in _comparison_levels_sql().items()]


def estimate_match_weights(comparisons: DataFrame) -> BatchMetadata:
    """Estimate the base log-odds of a match and the weight that each comparison level of each field adds.

    ``comparisons`` holds each pair's levels and a ``verdict``, which is null unless set by clerical review. It is
    aggregated to a count per comparison pattern, of which there are at most a few thousand.
    """
    patterns = sorted(
        comparisons.groupBy(*_COMPARISON_PRIORS, "verdict").count().collect(), key=repr
    )
    counts = np.array([row["count"] for row in patterns], float)
    labels = np.array([row.verdict for row in patterns], float)
    is_unlabelled = np.isnan(labels)
    sample_weights = np.where(
        is_unlabelled,
        counts * _PRIOR_PAIRS / (counts[is_unlabelled].sum() + _PRIOR_PAIRS),
        counts,
    )
    has_level = {
        field: np.array(
            [[row[field] == level for row in patterns] for level in priors], float
        )
        for field, priors in _COMPARISON_PRIORS.items()
    }

    base_log_odds = 0.0
    posteriors = np.zeros((len(patterns), 2))
    for _ in range(_EM_ITERATIONS):
        weights = {}
        for field, priors in _COMPARISON_PRIORS.items():
            level_counts = (
                has_level[field] @ (posteriors * sample_weights[:, None])
                + np.array(list(priors.values())) * _PRIOR_PAIRS / 200
            )
            m_probs, u_probs = (level_counts / level_counts.sum(axis=0)).T
            weights[field] = np.log(m_probs / u_probs)
        match_probs = 1 / (
            1
            + np.exp(
                -base_log_odds
                - sum(weights[field] @ has_level[field] for field in weights)
            )
        )
        match_probs = np.where(is_unlabelled, match_probs, labels)
        posteriors = np.stack([match_probs, 1 - match_probs], axis=1)
        base_log_odds = float(
            np.log(np.divide(*(sample_weights @ posteriors + _PRIOR_PAIRS / 2)))
        )
    return {
        "base": base_log_odds,
        **{
            field: dict(zip(_COMPARISON_PRIORS[field], weights[field].tolist()))
            for field in weights
        },
    }


def match_log_odds(weights: BatchMetadata) -> Column:
    """Return the log-odds that a compared pair is a true match rather than a similar non-match."""
    terms = (
        f"CASE {field} {' '.join(f'WHEN {level!r} THEN {weight}D' for level, weight in weights[field].items())} END"
        for field in _COMPARISON_PRIORS
    )
    return expr(" + ".join(f"coalesce({term}, 0)" for term in terms)) + weights["base"]
