"""Compare Spark query results with equivalent brute-force SQL run in DuckDB."""

import duckdb
import pytest

from tests.support import assert_same_rows, rows_of
from tierline.llm import queries
from tierline.llm.statements import load_statement


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.near_duplicate_documents, "near_duplicate_documents"),
        (queries.url_verdicts, "url_verdicts"),
        (queries.quality_verdicts, "quality_measures"),
    ],
)
def test_query_matches_duckdb_reference(spark, data_dir, query, name):
    sample_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(str(sample_dir / f"{table}.parquet")).create_view(table)
        result = conn.sql(load_statement(name))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(
        rows_of(query(spark, str(sample_dir)).select(*expected[0])), expected
    )
