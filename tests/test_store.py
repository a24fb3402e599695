"""Tests for batch folders and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.support import collect_sorted_rows
from wardflow.schemas import LONG, schema
from wardflow.session import run_concurrently
from wardflow.sources import scratch
from wardflow.sources.store import BatchFolder, Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), schema(id=LONG))


def test_new_table_is_empty(table):
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        table.latest()


def test_append_is_idempotent_per_label(spark, table):
    table.append(spark.range(2), "first")
    assert table.append(spark.range(5), "first").facts == {"rows": 2}
    table.append(spark.range(7, 8), "second")
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (7,)]


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    table.append(spark.range(2), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"), "second")
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(spark.range(1), "first")
    bad_df = spark.range(50).select(
        when(col("id") < 49, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(bad_df, "second")
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.replace(spark.range(3, 4), "second")
    assert collect_sorted_rows(table.read()) == [(3,)]


def test_concurrent_writes_commit_all_batches(spark, tmp_path):
    labels = [f"batch{batch_no}" for batch_no in range(40)]
    run_concurrently(
        spark,
        lambda label: BatchFolder(spark, str(tmp_path)).add(label, lambda path: {}),
        labels,
    )
    assert sorted(
        batch.label for batch in BatchFolder(spark, str(tmp_path)).batches()
    ) == sorted(labels)


def test_staged_data_is_written_to_checkpoint_dir(spark):
    staged_df, metrics = scratch.stage_measured(
        spark.range(3), "example", highest=F.max("id")
    )
    assert metrics == {"rows": 3, "highest": 2}
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir)
        for file in staged_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)
