"""Test that bronze ingestion repartitions a landing table only when its part files would leave cores idle."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows
from tests.test_plans import get_query_plan
from wardflow.plans import bronze
from wardflow.plans.warehouse import Run


@pytest.mark.parametrize(
    "sizes, is_shuffled", [([6000] * 4, False), ([12000, 10, 10, 10], True)]
)
def test_repartitions_only_skewed_part_files(
    spark, warehouse, tmp_path, monkeypatch, sizes, is_shuffled
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    table_dir = tmp_path / "landing" / "patients.csv"
    name = "x" * 90
    table_dir.mkdir(parents=True)
    parts = [
        range(100_000 * part_index + 1, 100_000 * part_index + 1 + size)
        for part_index, size in enumerate(sizes)
    ]
    for part_index, row_numbers in enumerate(parts):
        (table_dir / f"part-{part_index}.csv").write_text(
            "row_no,name\n" + "".join(f"{row_no},{name}\n" for row_no in row_numbers)
        )
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path.rsplit("/", 1)[1]] = get_query_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    bronze.load_folder(warehouse, str(table_dir.parent), Run())
    assert ("Exchange" in plans["section=patients"]) == is_shuffled
    bronze_df = bronze.read_bronze_table(warehouse, "patients").select(
        "record_no", "name"
    )
    assert_rows(
        bronze_df, [(row_no, name) for row_numbers in parts for row_no in row_numbers]
    )
