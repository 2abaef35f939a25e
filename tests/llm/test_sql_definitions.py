"""Tests that corpus queries with a SQL definition return exactly the same results as that SQL in DuckDB."""

import duckdb
import pytest

from playmart.definitions import get_sql_definition
from playmart.llm import queries


@pytest.mark.parametrize(
    "query", [queries.top_collocations, queries.top_inner_products]
)
def test_query_matches_sql_definition(spark, data_root, query):
    data_dir = data_root / "sf0.1"
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    actual = query(spark, str(data_dir))
    expected = connection.sql(get_sql_definition(query))
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
