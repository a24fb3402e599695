"""Probabilistic patient record linkage that tolerates misspelt names, transposed dates and changed fields.

Each field is reduced to keys that are invariant to its common errors, and records *match* when they share keys
from two different fields. All records in a match group are paired, unless its keys are so common that no pair
could be linked. Following Fellegi and Sunter (1969), each pair is then scored against two alternative
hypotheses: unrelated people who share just these keys by chance, estimated from key frequencies, and relatives
or other similar non-matches, estimated from all fields together (:mod:`wardflow.models.resemblance`).
"""

from __future__ import annotations

import logging
import math
import unicodedata
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, xxhash64

from wardflow.functions.text import sql_text, stripped_sql
from wardflow.models import resemblance
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import skew_join, lookup
from wardflow.operators.key_sets import should_use_bitmap, build_key_set
from wardflow.operators.sizes import estimate_sort_tasks, repartition_if_small
from wardflow.plans.entities import (
    OTHER_GENDER,
    PLACEHOLDER_BIRTH_DATE,
    PLACEHOLDER_NAME,
)
from wardflow.plans.networks import PHONE_DIGITS
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.sources.scratch import stage, stage_measured
from wardflow.sources.store import BatchMetadata

log = logging.getLogger(__name__)

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.decomposition(letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFKD", letter)[0] for letter in _ACCENTED)

_EM_ITERATIONS = 50

# Maximum size of a birth date or phone block handled by one task. Larger blocks are spread across tasks.
LARGEST_BLOCK = 20_000
_TYPICAL_NAME_VARIANTS = 18
# The top 25 bits of a hashed key. A bitmap of these takes at most 4 MB, regardless of the record count.
_SLOT = "shiftright(other, 39) AS slot"

# Name variants: the original, its words sorted, and every single-character deletion. Two names that differ by one
# substitution, deletion, insertion or adjacent transposition share a deletion variant. Deleting either character
# of a double letter yields the same variant, which must be counted only once.
_NAME_VARIANT_SQL = """CASE WHEN name = '' THEN NULL
                    WHEN place = -1 THEN nullif(sorted_name, name)
                    WHEN place = 0 THEN name
                    WHEN substr(name, place, 1) != substr(name, place + 1, 1) THEN overlay(name, '', place, 1) END"""


def link_patients(
    warehouse: Warehouse,
    patients: DataFrame,
    run: Run,
    reviews: DataFrame | None = None,
    min_probability: float = 0.7,
) -> DataFrame:
    """Store and return each patient record's ``person_id``: the lowest id in its cluster of linked records.

    ``record_count`` is the cluster size, and ``match_probability`` is the probability of the record's best
    match, accepted or not; it is null if nothing matched. ``reviews`` holds clerical review labels
    (``same_person``) for pairs of ``patient_id`` and ``other_patient_id``. The labels train the weights but,
    being noisy, do not override a pair's score. The estimated rates and weights are stored as the model.

    Keys too common to produce a link, such as a front desk's name and phone, pair each record only with the
    group's anchor (lowest id). This changes no links, and can only understate a ``match_probability`` that is
    below ``min_probability``.
    """
    records, counts = stage_measured(
        _normalize_match_fields(repartition_if_small(patients, "patient_id")),
        "linkage-records",
    )
    record_count = counts["rows"]
    matches = stage(_find_match_groups(records, record_count), "linkage-matches")
    # Train on pairs with each group's anchor record, so a large group contributes linearly rather than quadratically.
    anchor_pairs = matches.filter("patient_id != first_id").selectExpr(
        "first_id AS a", "patient_id AS b", "rule", "strangers"
    )
    comparisons = stage(
        _compare_candidate_pairs(records, anchor_pairs, reviews), "linkage-grades"
    )

    def fit_model(_: str) -> BatchMetadata:
        return {
            "rates": estimate_duplicate_rates(matches, record_count),
            "weights": resemblance.estimate_match_weights(comparisons),
        }

    model = (
        warehouse.folder("models/patient_linkage")
        .replace_all(run.run_id, fit_model)
        .facts
    )
    log.info("Linkage model: %s", model)

    rate_cases = "".join(
        f"WHEN rule = '{rule}' THEN {rate}D "
        for rule, rate in model["rates"].items()
        if rate > 0
    )
    chance_match_odds = col("strangers") / expr(
        f"CASE {rate_cases} END" if rate_cases else "double(NULL)"
    )
    # The chance-match odds alone put an upper bound on a pair's probability, however similar the records are.
    non_anchor_pairs = _pair_non_anchor_records(
        matches.filter(1 / (1 + chance_match_odds) >= min_probability)
    )
    comparisons = comparisons.union(
        _compare_candidate_pairs(
            records, non_anchor_pairs.join(comparisons, ["a", "b"], "left_anti"), None
        )
    )
    scored_pairs = (
        anchor_pairs.union(non_anchor_pairs)
        .groupBy("a", "b")
        .agg(F.min(chance_match_odds).alias("by_chance"))
        .join(comparisons, ["a", "b"])
        .withColumn(
            "probability",
            1
            / (
                1
                + col("by_chance")
                + exp(-resemblance.match_log_odds(model["weights"]))
            ),
        )
    )
    scored_pairs = stage(scored_pairs.select("a", "b", "probability"), "linkage-pairs")
    links = scored_pairs.filter(col("probability") >= min_probability)
    clusters = connected_components(links).withColumnRenamed("node", "patient_id")
    best_scores = (
        scored_pairs.selectExpr("explode(array(a, b)) AS patient_id", "probability")
        .groupBy("patient_id")
        .agg(expr("round(max(probability), 6) AS match_probability"))
    )
    linked = (
        records.join(clusters, "patient_id", "left")
        .join(best_scores, "patient_id", "left")
        .selectExpr(
            "patient_id",
            "coalesce(component, patient_id) AS person_id",
            "coalesce(size, 1) AS record_count",
            "match_probability",
        )
    )
    return warehouse.store("scores/patient_linkage", linked, run)


def _pair_non_anchor_records(matches: DataFrame) -> DataFrame:
    """Return all pairs (``a``, ``b``) of non-anchor records in a match group, with minimum ``strangers`` per ``rule``."""
    non_anchors = stage(
        matches.filter("patient_id != first_id AND sharers > 2"),
        "linkage-later-records",
    )
    left = non_anchors.selectExpr(
        "one", "other", "patient_id AS a", "rule", "strangers"
    )
    right = non_anchors.selectExpr("one", "other", "patient_id AS b")
    pairs = skew_join(
        left, right, ["one", "other"], spread_left_by="a", spread_right_by="b"
    ).filter("a < b")
    return stage(
        pairs.groupBy("a", "b", "rule").agg(expr("min(strangers) AS strangers")),
        "linkage-later-pairs",
    )


def _compare_candidate_pairs(
    records: DataFrame, pairs: DataFrame, reviews: DataFrame | None
) -> DataFrame:
    """Return each distinct candidate or reviewed pair with its comparison levels and unanimous ``verdict``, if any."""
    pairs = pairs.selectExpr("a", "b", "boolean(NULL) AS same_person")
    if reviews is not None:
        id_columns = "patient_id, other_patient_id"
        pairs = pairs.union(
            reviews.selectExpr(
                f"least({id_columns})", f"greatest({id_columns})", "same_person"
            )
        )
    verdict = expr(
        "if(min(same_person) = max(same_person), min(same_person), NULL) AS verdict"
    )
    enriched = candidates = stage(
        pairs.groupBy("a", "b").agg(verdict), "linkage-candidates"
    )
    if should_use_bitmap(records, "patient_id"):
        records = build_key_set(
            candidates.selectExpr("explode(array(a, b)) AS patient_id"), "patient_id"
        ).narrow(records)
    for join_key, other_key, alias in (("a", "b", "one"), ("b", "a", "other")):
        fields = records.selectExpr(
            f"patient_id AS {join_key}", f"struct(*) AS {alias}"
        )
        enriched = lookup(
            enriched,
            fields,
            join_key,
            spread_by=other_key,
            how="inner",
            skew_of=candidates,
        )
    return enriched.select("a", "b", "verdict", *resemblance.comparison_levels())


def _normalize_match_fields(patients: DataFrame) -> DataFrame:
    """Normalize match fields by removing placeholders, case, accents and punctuation; ``dob`` ignores day-month order."""
    unaccented = (
        f"translate(lower(name), {sql_text(_ACCENTED)}, {sql_text(_UNACCENTED)})"
    )
    unaccented = (
        rf"regexp_replace({unaccented}, r'\p{{InCombiningDiacriticalMarks}}', '')"
    )
    words = rf"regexp_extract_all({unaccented}, r'[\p{{L}}\p{{M}}]+', 0)"
    day_and_month = "least(day(dob), month(dob)), greatest(day(dob), month(dob))"
    return patients.selectExpr(
        "*", f"nullif({words}, array('{PLACEHOLDER_NAME}')) AS words"
    ).selectExpr(
        "patient_id",
        "words",
        f"nullif(dob, DATE '{PLACEHOLDER_BIRTH_DATE}') AS born",
        f"nullif(gender, '{OTHER_GENDER}') AS gender",
        f"nullif(lower({stripped_sql('city')}), '') AS city",
        "array_join(words, '') AS name",
        "array_join(sort_array(words), '') AS sorted_name",
        f"if(dob != DATE '{PLACEHOLDER_BIRTH_DATE}', concat_ws('-', year(dob), {day_and_month}), NULL) AS dob",
        f"nullif(ltrim('0', {PHONE_DIGITS}), '') AS phone",
    )


def _find_match_groups(records: DataFrame, record_count: int) -> DataFrame:
    """Return a row for each pair of hashed keys (``one``, ``other``) that a record shares with other records.

    Each row has the ``rule`` (which fields agree), the group size (``sharers``), the group's lowest id, and the
    number of unrelated records expected to share both keys by chance (``strangers``).

    ``one`` is the blocking key: a birth date or a phone. Each record is shuffled once to each of its two blocks, and
    its name variants are generated only afterwards, so the many combinations that match nothing are never shuffled.
    """
    tasks = estimate_sort_tasks(
        records.sparkSession, 2 * _TYPICAL_NAME_VARIANTS * record_count
    )
    blocks, counts = stage_measured(
        _assign_blocks(records)
        .groupBy("one")
        .agg(expr("count(*) - 1 AS neighbours"))
        .filter("neighbours > 0"),
        "linkage-blocks",
        crowds=expr(f"count_if(neighbours >= {LARGEST_BLOCK})"),
    )
    oversized_blocks = broadcast(blocks.filter(f"neighbours >= {LARGEST_BLOCK}"))
    members = _assign_blocks(_collect_fields_by_id(records, record_count))

    aggregates = {"first_id": F.min("patient_id"), "sharers": F.count("*")}
    match_window = Window.partitionBy("other", "one")
    matches = (
        _generate_match_keys(
            members.join(oversized_blocks, "one", "left_anti")
            .repartition(tasks, "one")
            .join(blocks, "one")
        )
        .withColumns(
            {
                name: aggregate.over(match_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("sharers > 1")
    )
    if counts["crowds"]:
        keys = stage(
            _generate_match_keys(members.join(oversized_blocks, "one")), "linkage-keys"
        )
        group_stats = keys.groupBy("one", "other").agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        oversized_matches = lookup(
            keys,
            group_stats.filter("sharers > 1"),
            ["one", "other"],
            spread_by="patient_id",
            how="inner",
        )
        matches = matches.unionByName(oversized_matches)
    matches, counts = stage_measured(matches, "linkage-found")

    key_counts = stage(
        _count_shared_name_variants(records, matches, tasks).union(blocks),
        "linkage-shared",
    )
    tasks = estimate_sort_tasks(
        records.sparkSession, counts["rows"] + key_counts.count()
    )
    return lookup(
        matches, key_counts, "other", spread_by="patient_id", how="inner", tasks=tasks
    ).selectExpr(
        *("one", "other", "patient_id", "rule", *aggregates),
        f"double(neighbours) * others / {max(record_count - 1, 1)} AS strangers",
    )


def _collect_fields_by_id(records: DataFrame, record_count: int) -> DataFrame:
    """Return each id's ``dob`` and ``phone`` with its names and ``other_phone``, cross-joined for duplicate ids."""
    blocking_columns = ["patient_id", "dob", "phone"]
    match_columns = ["name", "sorted_name", "phone AS other_phone"]
    if records.select("patient_id").distinct().count() == record_count:
        return records.selectExpr(*blocking_columns, *match_columns)
    return records.select(*blocking_columns).join(
        records.selectExpr("patient_id AS id", *match_columns),
        expr("patient_id <=> id"),
    )


def _assign_blocks(records: DataFrame) -> DataFrame:
    """Emit a row per blocking field (birth date, phone), with its name in ``detail`` and its hash in ``one``."""
    exploded = records.selectExpr(
        "*", "explode(map('dob', dob, 'phone', phone)) AS (detail, text)"
    )
    return (
        exploded.filter("text IS NOT NULL")
        .withColumn("one", xxhash64("detail", "text"))
        .drop("text")
    )


def _generate_match_keys(members: DataFrame) -> DataFrame:
    """Emit each block member's secondary keys (``other``): its name variants and, in a date block, its phone."""
    positions = "sequence(if(detail = 'dob', -2, -1), coalesce(length(name), 0))"
    return (
        members.selectExpr("*", f"explode({positions}) AS place")
        .selectExpr(
            "*",
            "if(place = -2, 'phone', 'name') AS other_detail",
            f"if(place = -2, other_phone, {_NAME_VARIANT_SQL}) AS text",
        )
        .filter("text IS NOT NULL")
        .selectExpr(
            *("patient_id", "one", "neighbours"),
            "xxhash64(other_detail, text) AS other",
            "detail || '+' || other_detail AS rule",
        )
    )


def _count_shared_name_variants(
    records: DataFrame, matches: DataFrame, tasks: int
) -> DataFrame:
    """Return each shared name variant's hash (``other``) and its record count minus one (``others``).

    Only variants that occur in ``matches`` are needed. The rest are filtered out before the shuffle, unless their
    slot collides with a needed one. The filter keeps either all or none of a variant's records, so counts are exact.
    """
    variants = (
        records.groupBy("name", "sorted_name")
        .count()
        .selectExpr("*", "explode(sequence(-1, length(name))) AS place")
        .selectExpr("count", f"{_NAME_VARIANT_SQL} AS text")
        .filter("text IS NOT NULL")
        .selectExpr("xxhash64('name', text) AS other", "count")
    )
    return (
        build_key_set(
            matches.filter("patient_id <=> first_id").selectExpr(_SLOT), "slot"
        )
        .narrow(variants.selectExpr("*", _SLOT))
        .drop("slot")
        .repartition(tasks, "other")
        .groupBy("other")
        .agg(expr("sum(count) - 1 AS others"))
        .filter("others > 0")
    )


def estimate_duplicate_rates(matches: DataFrame, record_count: int) -> dict[str, float]:
    """Estimate, by expectation-maximisation, the fraction of all records with a true duplicate under each rule.

    The fit uses a histogram of log expected chance matches with a bin width of 0.1, which has a few hundred
    rows per rule regardless of the record count.
    """
    histogram = (
        matches.groupBy("rule", "patient_id")
        .agg(expr("round(ln(min(strangers)), 1) AS log_strangers"))
        .groupBy("rule", "log_strangers")
        .count()
    )
    bins_by_rule = defaultdict(list)
    for rule, log_chance_matches, count in sorted(histogram.collect()):
        bins_by_rule[rule].append((math.exp(log_chance_matches), count))

    rates = {}
    for rule, bins in bins_by_rule.items():
        rate = sum(count for _, count in bins) / record_count
        for _ in range(_EM_ITERATIONS):
            rate = (
                sum(
                    count * rate / (rate + chance_matches)
                    for chance_matches, count in bins
                )
                / record_count
            )
        rates[rule] = rate
    return rates
