"""Check that corpus queries with a SQL equivalent return the same results as that SQL in DuckDB."""

import duckdb
import pytest

from milepost.catalog import get_equivalent_sql
from milepost.llm.queries import deduplicated_lines, exact_copy_groups
from tests.support import assert_rows_equal


@pytest.mark.parametrize("query", [exact_copy_groups, deduplicated_lines])
def test_query_matches_equivalent_sql_on_sample_corpus(spark, large_sample_dir, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{large_sample_dir}/documents.parquet'"
        )
        expected = conn.sql(get_equivalent_sql(query))
        result = query(spark, large_sample_dir)

        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
