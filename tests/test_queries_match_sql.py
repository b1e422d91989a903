"""Every query with a reference SQL statement must match it on typical, edge-case and empty tables."""

from importlib import import_module

import pytest

from basketloom.plans.catalog import QUERIES
from tests.support import assert_matches_sql, get_physical_plan, run_checks_concurrently

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(
    name, spark, unbroadcast, small_dir, odd_dir, empty_dir
):
    def check(session, data_dir):
        result_df = QUERIES[name](session, data_dir)
        plan = get_physical_plan(result_df)
        assert not [
            node
            for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
            if node in plan
        ]
        assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)

    cases = {
        "ordinary": (spark, small_dir),
        "awkward": (spark, odd_dir),
        "awkward, without broadcasts": (unbroadcast, odd_dir),
        "empty": (spark, empty_dir),
    }
    run_checks_concurrently(check, cases)
