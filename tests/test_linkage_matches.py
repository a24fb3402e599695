"""Tests for matching records on two shared fields without materializing every name variant."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from string import ascii_lowercase

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows, write_dataset
from tests.test_models import generate_duplicate_patients
from wardflow import schemas
from wardflow.models import linkage
from wardflow.plans.warehouse import Run
from wardflow.queries import learning
from wardflow.sources.scratch import stage

QUERIES = [
    learning.branch_patient_linkage,
    learning.fuzzy_patient_linkage,
]


def matches_by_brute_force(records):
    values_by_patient = defaultdict(list)
    for row in records:
        name = row.name or ""
        name_variants = (
            {
                name,
                row.sorted_name,
                *(name[:i] + name[i + 1 :] for i in range(len(name))),
            }
            if name
            else ()
        )
        field_values = [
            ("dob", row.dob),
            ("phone", row.phone),
            *(("name", variant) for variant in name_variants),
        ]
        values_by_patient[row.patient_id] += [
            value for value in field_values if value[1] is not None
        ]
    counts = Counter(
        value
        for patient_values in values_by_patient.values()
        for value in patient_values
    )
    match_groups = defaultdict(list)
    for patient_id, patient_values in values_by_patient.items():
        shared_values = [value for value in patient_values if counts[value] > 1]
        for left in shared_values:
            for right in shared_values:
                if (rule := f"{left[0]}+{right[0]}") in (
                    "dob+name",
                    "phone+name",
                    "dob+phone",
                ):
                    match_groups[rule, left, right].append(patient_id)
    return [
        (
            patient_id,
            rule,
            min(patient_ids),
            len(patient_ids),
            (counts[left] - 1) * (counts[right] - 1),
        )
        for (rule, left, right), patient_ids in match_groups.items()
        if len(patient_ids) > 1
        for patient_id in patient_ids
    ]


@pytest.mark.parametrize("largest_block", [2, 1000])
def test_blocking_finds_all_matches_in_normal_and_oversized_blocks(
    spark, as_if_large, monkeypatch, largest_block
):
    monkeypatch.setattr(linkage, "LARGEST_BLOCK", largest_block)
    patient_rows = generate_duplicate_patients(random.Random(5), 150)
    # Synthetic edge cases: an ID shared by two patients, a duplicate row, and names without letters.
    patient_rows += [
        (1, *patient_rows[5][1:]),
        patient_rows[7],
        (900, None, *patient_rows[1][2:]),
        (901, "-", *patient_rows[1][2:]),
    ]
    records_df = stage(
        linkage._normalize_match_fields(
            spark.createDataFrame(patient_rows, schemas.SILVER["patients"])
        ),
        "records",
    )
    matches_df = linkage._find_match_groups(records_df, len(patient_rows))
    frequency_product_expr = f"bigint(round(strangers * {len(patient_rows) - 1}))"
    expected = matches_by_brute_force(records_df.collect())
    assert_rows(
        matches_df.selectExpr(
            "patient_id", "rule", "first_id", "sharers", frequency_product_expr
        ),
        expected,
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_unmatched_name_variants_are_not_materialized(
    spark, tmp_path, monkeypatch, query
):
    # Synthetic data: distinct patients, with each birth date shared by ten of them.
    rng = random.Random(1)
    base_dob = date(1980, 1, 13)
    names = ["".join(rng.choices(ascii_lowercase, k=16)) for _ in range(100)]
    patient_rows = [
        (key, name, "F", base_dob + timedelta(key % 10), None, None)
        for key, name in enumerate(names)
    ]
    written_paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path) or original_write(writer, path),
    )
    linked_df = query(spark, write_dataset(tmp_path, patients=patient_rows))
    assert_rows(linked_df, [(key, key, 1, None) for key in range(100)])
    assert max(spark.read.parquet(path).count() for path in written_paths) == 100


def test_only_matched_records_and_name_variants_are_joined(
    spark, warehouse, as_if_large, monkeypatch
):
    # Synthetic data: pairs of patients who match only on name, plus duplicate records for twenty patients.
    rng = random.Random(2)
    names = ["".join(rng.sample(ascii_lowercase, 16)) for _ in range(500)]
    patient_rows = [
        (
            key,
            names[key % 500],
            "F",
            date(1901 + key // 12, key % 12 + 1, 13),
            None,
            None,
        )
        for key in range(1000)
    ]
    patient_rows += [(1000 + key, *patient_rows[key][1:]) for key in range(20)]
    patients = stage(
        spark.createDataFrame(patient_rows, schemas.SILVER["patients"]), "patients"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "15000")
    lookups_by_join_key = defaultdict(list)
    original_lookup = linkage.lookup

    def lookup_spy(df, table, on, **options):
        lookups_by_join_key[on].append(table.collect())
        return original_lookup(df, table, on, **options)

    monkeypatch.setattr(linkage, "lookup", lookup_spy)
    linked_df = linkage.link_patients(warehouse, patients, Run())
    duplicate_ids = [*range(20), *range(1000, 1020)]
    assert_rows(
        linked_df.filter("record_count > 1").select("patient_id", "person_id"),
        zip(duplicate_ids, [*range(20)] * 2),
    )
    assert Counter(row.others for row in lookups_by_join_key["other"][0]) == {
        1: 20,
        2: 17 * 20,
    }
    assert sorted(row.a for row in lookups_by_join_key["a"][0]) == duplicate_ids
