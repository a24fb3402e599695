"""Compare corpus queries that can be expressed in SQL with their DuckDB reference results."""

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import assert_rows
from wardflow.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
}


def assert_matches_corpus_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, zip(*expected.to_pydict().values()))


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_corpus_sql(
        query(spark, sample_dir), REFERENCE_SQL[query], sample_dir
    )
