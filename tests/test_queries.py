"""Test every built-in query against sample, edge-case and empty tables."""

import inspect

import pytest

from gridtally.plans import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]
WITHOUT_SQL = [name for name, statement in SQL_STATEMENTS.items() if not statement]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "adaptive_grid_cells",
        "box_point_counts",
        "dense_cell_regions",
        "grid_hotspots",
        "txn_customer_profile",
        "txn_feed_upsert",
        "txn_rare_high_purchases",
        "txn_repeated_ids",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, awkward_tables, without_broadcasts, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), SQL_STATEMENTS[name], awkward_tables
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_tables, name):
    expected_rows = 400 if name == "grid_density_sampled" else 0
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_rows
