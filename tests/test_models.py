"""Tests for model holdout accuracy, data leakage and scoring coverage."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    read_records,
    collect_sorted_rows,
    write_dataset,
)
from wardflow import schemas
from wardflow.models import demand, linkage, outcomes
from wardflow.models.metrics import get_latest_metrics
from wardflow.plans.warehouse import Run
from wardflow.queries import learning, learning_sql
from wardflow.queries.learning import CUTOFF_DATE
from wardflow.sources.dataset import read_table


def area_under_roc(scores_df):
    labeled = scores_df.toDF("id", "outcome", "risk").dropna().toPandas()
    n_pos = labeled.outcome.sum()
    n_neg = (~labeled.outcome).sum()
    return (labeled.risk.rank()[labeled.outcome].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize(
    ("job", "model", "least"),
    [
        (outcomes.cancellation_risk, "cancellation_risk", 0.62),
        (outcomes.pending_payment_risk, "pending_payment", 0.72),
    ],
)
def test_risk_models_meet_minimum_holdout_auc(warehouse, sample_dir, job, model, least):
    auc = area_under_roc(job(warehouse.adopt_silver(sample_dir), CUTOFF_DATE, Run()))
    assert auc >= least
    assert get_latest_metrics(warehouse, model)["area_under_roc"] == pytest.approx(
        auc, abs=1e-12
    )


def test_bill_amount_model_beats_median_baseline(warehouse, sample_dir):
    scores = collect_sorted_rows(
        outcomes.predict_bill_amount(
            warehouse.adopt_silver(sample_dir), CUTOFF_DATE, Run()
        )
    )
    with connect_duckdb(sample_dir) as connection:
        [(median,)] = connection.sql(learning_sql.TRAINING_MEDIAN_AMOUNT).fetchall()
    mae = statistics.fmean(
        abs(float(amount) - predicted) for _, amount, predicted in scores
    )
    assert mae <= 0.75 * statistics.fmean(
        abs(amount - median) for _, amount, _ in scores
    )
    assert get_latest_metrics(warehouse, "bill_amount")[
        "mean_absolute_error"
    ] == pytest.approx(mae)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_flat_baseline(warehouse, data_root, scale):
    data_dir = str(data_root / scale)
    forecast = collect_sorted_rows(
        demand.forecast_demand(
            warehouse.adopt_silver(data_dir), date(2023, 12, 1), Run()
        )
    )
    with connect_duckdb(data_dir) as connection:
        [(baseline_mae,)] = connection.sql(
            learning_sql.BASELINE_FORECAST_MAE
        ).fetchall()
    assert (
        statistics.fmean(abs(actual - predicted) for *_, actual, predicted in forecast)
        <= 0.9 * baseline_mae
    )
    assert get_latest_metrics(warehouse, "appointment_demand")[
        "flat_forecast_error"
    ] == pytest.approx(baseline_mae)


def test_forecast_is_robust_to_single_date_bulk_import(spark, tmp_path):
    weekdays = [
        day
        for days_ago in range(1, 500)
        if (day := date(2023, 12, 1) - timedelta(days_ago)).weekday() < 5
    ]
    dates = weekdays * 10 + [date(2022, 12, 12)] * 2000
    data_dir = write_dataset(
        tmp_path,
        doctors=[(1, "Dr. Bo", "Heart", None, None, None)],
        appointments=[(key, 1, 1, day, None) for key, day in enumerate(dates)],
    )
    forecast = collect_sorted_rows(
        learning.appointment_demand_forecast(spark, data_dir)
    )
    assert len(forecast) == 28
    assert all(
        abs(predicted - (10 if day.weekday() < 5 else 0)) <= 1
        for _, day, _, predicted in forecast
    )


def test_forecast_adapts_to_level_shift(spark, tmp_path):
    days = [
        (offset, date(2023, 12, 1) + timedelta(offset)) for offset in range(-700, 28)
    ]
    dates = [
        day
        for offset, day in days
        if day.weekday() < 5
        for _ in range(60 if offset >= -60 else 10)
    ]
    data_dir = write_dataset(
        tmp_path,
        doctors=[(1, "Dr. Bo", "Heart", None, None, None)],
        appointments=[(key, 1, 1, day, None) for key, day in enumerate(dates)],
    )
    forecast = collect_sorted_rows(
        learning.appointment_demand_forecast(spark, data_dir)
    )
    assert all(abs(actual - predicted) <= 1 for *_, actual, predicted in forecast)


SCORED_ROWS = {
    learning.cancellation_risk_model: learning_sql.HOLDOUT_CANCELLATIONS,
    learning.pending_payment_model: learning_sql.HOLDOUT_PENDING_BILLS,
    learning.bill_amount_model: learning_sql.HOLDOUT_AMOUNTS,
    learning.appointment_demand_forecast: learning_sql.ACTUAL_DEMAND,
}


@pytest.mark.parametrize("query", SCORED_ROWS, ids=lambda query: query.__name__)
def test_every_holdout_row_has_valid_score(spark, data_dir, query):
    scores_df = query(spark, data_dir)
    score_col = scores_df.columns[-1]
    assert_matches_sql(scores_df.drop(score_col), SCORED_ROWS[query], data_dir)
    max_score = 1 if score_col == "risk" else math.inf
    assert all(
        math.isfinite(row[-1]) and 0 <= row[-1] <= max_score
        for row in collect_sorted_rows(scores_df)
    )


@pytest.mark.parametrize(
    ("query", "table", "column", "value", "held_out_from"),
    [
        (
            learning.cancellation_risk_model,
            "appointments",
            "status",
            "Cancelled",
            CUTOFF_DATE,
        ),
        (
            learning.pending_payment_model,
            "billing",
            "payment_status",
            "Pending",
            CUTOFF_DATE,
        ),
        (learning.bill_amount_model, "billing", "amount", Decimal(1), CUTOFF_DATE),
        (
            learning.appointment_demand_forecast,
            "appointments",
            "doctor_id",
            1,
            date(2023, 12, 1),
        ),
    ],
)
def test_holdout_labels_do_not_leak(
    spark, awkward_dir, tmp_path, query, table, column, value, held_out_from
):
    tables = {name: read_records(awkward_dir, name) for name in schemas.TABLE_NAMES}
    holdout_ids = {
        row["appointment_id"]
        for row in tables["appointments"]
        if row["appointment_date"] >= held_out_from
    }
    for row in tables[table]:
        if row["appointment_id"] in holdout_ids:
            row[column] = value
    modified_dir = write_dataset(
        tmp_path,
        **{
            name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
        },
    )
    original_df = query(spark, awkward_dir)
    rescored_df = query(spark, modified_dir)
    label_col = original_df.columns[-2]
    assert_rows(
        rescored_df.drop(label_col), collect_sorted_rows(original_df.drop(label_col))
    )


def test_cancellation_model_handles_single_class_training_data(spark, tmp_path):
    visits = [
        (key, key, 1, date(2023, 6, 25) + timedelta(key), "Completed")
        for key in range(10)
    ]
    risks_df = learning.cancellation_risk_model(
        spark, write_dataset(tmp_path, appointments=visits)
    )
    assert collect_sorted_rows(risks_df.select("risk")) == [(0.0,)] * 4


def generate_duplicate_patients(rng, num_people):
    """Generate synthetic patients where record ``n + num_people``, if present, is a noisy duplicate of record ``n``.

    Every third patient is a relative sharing a family phone number, including some twins and near-identical names.
    """

    def random_name():
        return "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8))
        ).capitalize()

    def random_phone():
        return str(rng.randrange(10**9, 10**10))

    def add_typo(name):
        pos = rng.randrange(1, len(name) - 2)
        return (
            name[:pos]
            + rng.choice(
                ["x" + name[pos + 1], name[pos + 1], name[pos + 1] + name[pos]]
            )
            + name[pos + 2 :]
        )

    corruptions = [
        lambda name, dob, phone: (add_typo(name), dob, random_phone()),
        lambda name, dob, phone: (
            name.upper().replace("E", "É"),
            date(dob.year, dob.day, dob.month),
            None,
        ),
        lambda name, dob, phone: (
            ", ".join(reversed(name.split())),
            dob + timedelta(400),
            f"(0) {phone}",
        ),
        lambda name, dob, phone: (f"{name.split()[0]} {random_name()}", dob, phone),
    ]
    records, genders = {}, {}
    for key in range(num_people):
        dob = date(rng.randint(1940, 2020), rng.randint(1, 12), rng.randint(1, 12))
        if key % 3 == 0:
            records[key] = (rng.choice(["Walk In", "Unknown"]), dob, "5550100")
        elif key % 3 == 1:
            records[key] = (f"{random_name()} {random_name()}", dob, random_phone())
            if rng.random() < 0.4:
                records[key + num_people] = rng.choice(corruptions)(*records[key])
        else:
            relative_name, relative_dob, family_phone = records[key - 1]
            first_name, last_name = relative_name.split()
            twin = (random_name(), relative_dob)
            namesake = (
                f"{first_name}o",
                relative_dob - timedelta(rng.randint(7000, 14000)),
            )
            first_name, dob = rng.choice(
                [
                    (random_name(), dob),
                    (random_name(), dob),
                    (random_name(), dob),
                    twin,
                    namesake,
                ]
            )
            records[key], genders[key] = (
                f"{first_name} {last_name}",
                dob,
                family_phone,
            ), rng.choice("FM")
    return [
        (key, name, genders.get(key, "F"), dob, None, phone)
        for key, (name, dob, phone) in records.items()
    ]


def test_linkage_matches_noisy_duplicates_with_high_precision_and_recall(
    spark, warehouse
):
    num_people = 3000
    records = generate_duplicate_patients(random.Random(5), num_people)
    linked_df = linkage.link_patients(
        warehouse, spark.createDataFrame(records, schemas.SILVER["patients"]), Run()
    )
    clusters = linked_df.toPandas().groupby("person_id").patient_id
    predicted_pairs = {
        pair for _, members in clusters for pair in combinations(sorted(members), 2)
    }
    true_pairs = {(key - num_people, key) for key, *_ in records if key >= num_people}
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)


def test_linkage_matches_duplicates_despite_similar_record_with_lower_id(
    spark, warehouse, as_if_large
):
    # Synthetic triplets; the last has a duplicate record with an initial instead of a first name.
    family = [("Wisbert", "M"), ("Ottokar", "M"), ("Marigold", "F"), ("M.", "F")]
    records = generate_duplicate_patients(random.Random(5), 600) + [
        (key, f"{first_name} Quellhorn", gender, date(1980, 3, 17), None, "5550142")
        for key, (first_name, gender) in enumerate(family, 9000)
    ]
    linked_df = linkage.link_patients(
        warehouse, spark.createDataFrame(records, schemas.SILVER["patients"]), Run()
    )
    family_df = linked_df.where("patient_id >= 9000").select("patient_id", "person_id")
    assert_rows(family_df, [(9000, 9000), (9001, 9001), (9002, 9002), (9003, 9002)])


def test_linkage_assigns_one_person_id_per_patient(spark, data_dir):
    linked_pdf = learning.fuzzy_patient_linkage(spark, data_dir).toPandas()
    assert linked_pdf.patient_id.is_unique
    assert set(linked_pdf.patient_id) >= {
        row["patient_id"] for row in read_records(data_dir, "patients")
    }
    clusters = linked_pdf.groupby("person_id").patient_id
    assert (linked_pdf.person_id == clusters.transform("min")).all()
    assert (linked_pdf.record_count == clusters.transform("size")).all()


def test_linkage_agrees_with_holdout_reviews(spark, warehouse, sample_dir):
    reviews_df = read_table(spark, sample_dir, "patient_reviews")
    patients_df = read_table(spark, sample_dir, "patients").union(
        read_table(spark, sample_dir, "branch_patients")
    )
    is_holdout = "xxhash64(least(patient_id, other_patient_id), greatest(patient_id, other_patient_id)) < 0"
    linked_df = linkage.link_patients(
        warehouse, patients_df, Run(), reviews_df.where(f"NOT {is_holdout}")
    )
    person_ids = dict(collect_sorted_rows(linked_df.select("patient_id", "person_id")))
    holdout = collect_sorted_rows(
        reviews_df.where(is_holdout).select(
            "patient_id", "other_patient_id", "same_person"
        )
    )
    labeled_pairs = [
        (left, right, label)
        for left, right, label in holdout
        if {left, right} <= person_ids.keys()
    ]
    confusion_matrix = Counter(
        (person_ids[left] == person_ids[right], label)
        for left, right, label in labeled_pairs
    )
    assert confusion_matrix[True, True] >= 0.9 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[True, True] >= 0.8 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )


def test_branch_linkage_covers_both_patient_tables(spark, data_dir):
    records = read_records(data_dir, "patients") + read_records(
        data_dir, "branch_patients"
    )
    expected = [(row["patient_id"],) for row in records]
    assert_rows(
        learning.branch_patient_linkage(spark, data_dir).select("patient_id"), expected
    )
