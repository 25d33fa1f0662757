"""Compare every query that has an exact result against its reference SQL, run in DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_same_table, run_sql

MODULES = "analytics climate documents monitoring readings revisions runs stages streams tables".split()


def _iter_queries_with_sql():
    for module_name in MODULES:
        query_module, sql_module = (
            import_module(f"isohyet.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for attr_name, statement in vars(sql_module).items():
            if attr_name.isupper() and callable(
                query := getattr(query_module, attr_name.lower(), None)
            ):
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize(("query", "statement"), list(_iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dirs, query, statement, tables):
    actual = query(spark, data_dirs[tables])
    expected = run_sql(data_dirs[tables], statement)
    assert_same_table(actual.toArrow(), expected)
    assert expected.num_rows > 0 or tables == "empty"
