"""Test that loads shuffle only the necessary rows and restarts skip completed work."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows, collect_sorted_rows, write_dataset
from tests.test_key_sets import make_keys_df
from wardflow.operators import key_sets, keys
from wardflow.plans import gold
from wardflow.plans.warehouse import Run
from wardflow.sources.scratch import stage

MART_NAMES = ["total_revenue", "total_patients", "outstanding_revenue"]


def test_packed_key_sets_flag_all_duplicates_and_count_exactly(spark):
    rng = random.Random(7)
    values = [
        *range(-200, 200),
        *rng.choices(range(-200, 2000), k=500),
        -(2**63),
        *[2**63 - 1] * 3,
        None,
        None,
    ]
    df = make_keys_df(spark, values)
    key_counts = Counter(value for value in values if value is not None)
    candidates = {
        row.key
        for row in key_sets.find_candidate_duplicate_keys(df, "key")
        .mark(df, "found")
        .filter("found")
        .collect()
    }
    assert (
        {key for key, count in key_counts.items() if count > 1}
        <= candidates
        < set(key_counts)
    )
    assert_rows(key_sets.count_keys(df, "key"), [(len(values), len(key_counts))])
    assert_rows(key_sets.count_keys(df.limit(0), "key"), [(0, 0)])


def test_insert_if_absent_skips_deduplication_for_unique_keys(
    spark, as_if_large, monkeypatch
):
    source_df = make_keys_df(spark, [*range(-5000, 5000), -1, 63, 4000, None, None])
    source_df = stage(
        source_df.union(spark.sql("SELECT bigint(NULL), 9000L")).coalesce(1), "incoming"
    )
    target_df = stage(make_keys_df(spark, range(3000, 8000)).coalesce(1), "target")
    expected = collect_sorted_rows(
        keys.dedupe_first(source_df, "key", "id").join(target_df, "key", "left_anti")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    input_counts = []
    original_dedupe = keys.dedupe_first
    monkeypatch.setattr(
        keys,
        "dedupe_first",
        lambda df, *args: input_counts.append(df.count()) or original_dedupe(df, *args),
    )
    assert (
        collect_sorted_rows(keys.insert_if_absent(target_df, source_df, "key", "id"))
        == expected
    )
    assert input_counts == [9]


@pytest.fixture
def stopped(warehouse, tmp_path, monkeypatch):
    """Fail a refresh during its second mart; return the run and a list tracking directory names written afterwards."""
    patients = [(1, "Ann Example", "F", date(1990, 1, 1), None, None)]
    bills = [
        (1, 1, 1, Decimal(5), "Paid", "Cash"),
        (2, 1, 1, Decimal(7), "Pending", None),
    ]
    warehouse.adopt_silver(
        write_dataset(tmp_path / "data", patients=patients, billing=bills)
    )
    run = Run(date(2025, 1, 1))
    written_dirs = []
    original_write = gold.write_parquet

    def record_and_write(df, path):
        written_dirs.append(path.rsplit("/", 1)[1].split("-")[0])
        if inject_failure and path.endswith("total_patients"):
            original_write(df.limit(0), path)
            raise OSError("disk full")
        return original_write(df, path)

    monkeypatch.setattr(gold, "write_parquet", record_and_write)
    inject_failure = True
    with pytest.raises(OSError, match="disk full"):
        gold.refresh_marts(warehouse, run, MART_NAMES, for_updates=True)
    inject_failure = False
    written_dirs.clear()
    return run, written_dirs


def test_restart_writes_only_incomplete_marts(warehouse, stopped):
    run, written_dirs = stopped
    assert not warehouse.gold.batches()
    marts = gold.refresh_marts(warehouse, run, MART_NAMES, for_updates=True)
    assert written_dirs == ["total_patients"]
    assert [collect_sorted_rows(marts[name]) for name in MART_NAMES] == [
        [(5,)],
        [(1,)],
        [(1, "Ann Example", 7)],
    ]
    assert warehouse.superseded() == [f"{warehouse.gold.latest().path}/total_patients"]


def test_restart_rebuilds_marts_when_silver_changes(spark, warehouse, stopped):
    billing_table = warehouse.silver_table("billing")
    billing_table.append(
        spark.createDataFrame(
            [(3, 1, 1, Decimal(4), "Paid", "Card", 1)], billing_table.schema
        ),
        "later",
    )
    assert_rows(
        gold.refresh_marts(warehouse, stopped[0], MART_NAMES, for_updates=True)[
            "total_revenue"
        ],
        [(9,)],
    )


def test_restart_rebuilds_marts_when_run_date_changes(warehouse, stopped):
    run, written_dirs = stopped
    gold.refresh_marts(warehouse, replace(run, today=date(2026, 1, 1)), MART_NAMES)
    assert sorted(written_dirs) == sorted(MART_NAMES)
