"""Compare every query that has a SQL equivalent against its DuckDB reference result."""

from importlib import import_module

import pytest

from tests.support import assert_tables_equal, run_sql

PACKAGES = ("cleaning", "quality", "warehouse", "analytics", "retrieval", "plans")


def discover_query_sql_pairs():
    for package in PACKAGES:
        query_module, sql_module = (
            import_module(f"carelake.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


QUERY_SQL_PAIRS = list(discover_query_sql_pairs())


@pytest.mark.parametrize("folder", ["sf0.001", "empty"])
@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, data_dirs, folder, query, statement):
    assert_tables_equal(
        query(spark, data_dirs[folder]), run_sql(data_dirs[folder], statement)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS)
def test_query_matches_reference_sql_on_edge_cases_without_broadcasts(
    spark, data_dirs, query, statement
):
    expected = run_sql(data_dirs["awkward"], statement)
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, data_dirs["awkward"]), expected)
