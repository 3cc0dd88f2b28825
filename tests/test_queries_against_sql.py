"""Check that every query with reference SQL returns the same rows as that SQL run in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from radiocov import queries
from tests.compare import assert_matches_sql, database


def queries_with_reference_sql():
    for name, query in queries.get_query_registry().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), database(data_dir), sql)
