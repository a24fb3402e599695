"""Comparing keys without moving rows, on its own and as the loads use it."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows, collect_sorted_rows, write_dataset
from tests.test_plans import get_query_plan
from wardflow.operators.key_sets import compare_keys
from wardflow.operators.keys import insert_if_absent
from wardflow.operators.validation import mark_known_keys
from wardflow.plans import silver
from wardflow.queries import etl, loading, publishing

LOAD_QUERIES = [
    loading.silver_incremental_runs,
    etl.etl_restart_after_stop,
    etl.etl_full_run,
    publishing.dashboard_feed_refresh,
]


def make_keys_df(spark, keys):
    return spark.createDataFrame(list(enumerate(keys)), "id long, key long")


def test_keys_are_compared_exactly_over_their_whole_range(spark):
    rng = random.Random(3)
    keys = [*range(-130, 130), *(rng.randrange(-(2**63), 2**63) for _ in range(100))]
    wanted = [-(2**63), 2**63 - 1, *rng.choices(keys, k=400)]
    held = [-(2**63), *rng.sample(keys, 200)]
    overlap = compare_keys(
        make_keys_df(spark, [*wanted, None]), make_keys_df(spark, [*held, None]), "key"
    )
    assert overlap.is_unique
    assert_rows(overlap.present(), zip(set(wanted) & set(held)))
    assert_rows(overlap.absent(), zip(set(wanted) - set(held)))


@pytest.mark.parametrize("held", [[1, 64, None], [1, 1, 64], []])
def test_large_tables_give_what_a_join_gives(spark, as_if_large, held):
    rows = make_keys_df(spark, [1, 2, 2, 64, 65, None])
    table = make_keys_df(spark, held)
    joined = rows.join(table.selectExpr("key", "true AS key_known"), "key", "left")
    assert collect_sorted_rows(
        mark_known_keys(rows, {"key": table}, spread_by="id")
    ) == collect_sorted_rows(joined)
    unseen = rows.filter("id != 2").join(table, "key", "left_anti")
    assert collect_sorted_rows(
        insert_if_absent(table, rows, "key", "id")
    ) == collect_sorted_rows(unseen)


@pytest.fixture(scope="module")
def few_orphans_dir(tmp_path_factory):
    """Made-up patients with a visit and a raw bill each, and three bills of unknown ones."""
    keys = range(6000)
    day = date(2020, 1, 1)
    received = datetime.fromisoformat("2024-02-01")
    return write_dataset(
        tmp_path_factory.mktemp("few-orphans"),
        patients=[(key, "Ann Example", "F", day, None, None) for key in keys],
        doctors=[(1, "Dr. Example", "Surgery", None, None, None)],
        appointments=[(key, key, 1, day, "Completed") for key in keys],
        billing=[(0, 0, 0, Decimal(5), "Paid", "Cash")],
        raw_billing=[
            (key, *[str(key)] * 3, "5", "Paid", "Cash", received) for key in range(6003)
        ],
    )


@pytest.mark.parametrize("load", LOAD_QUERIES, ids=lambda load: load.__name__)
def test_raw_rows_are_not_shuffled_to_meet_large_parents(
    spark, few_orphans_dir, as_if_large, monkeypatch, load
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3000")
    judged, write = [], silver.write_parquet

    def note_and_write(rows, path, **metrics):
        facts = write(rows, path, **metrics)
        if "verdicts/billing" in path:
            judged.append(
                (
                    facts["rows"],
                    facts["rejected"],
                    "hashpartitioning" in get_query_plan(rows),
                )
            )
        return facts

    monkeypatch.setattr(silver, "write_parquet", note_and_write)
    load(spark, few_orphans_dir)
    assert set(judged) == {(6003, 3, False)}
