"""Test each exact query against its plain SQL equivalent on typical, edge-case and empty tables."""

import pytest

from ordermill.cli import QUERIES
from ordermill.plain_sql import has_plain_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST,
    assert_matches_plain_sql,
    get_data_dir,
    settings,
    write_dataset,
)

QUERIES_WITH_PLAIN_SQL = [
    name for name, query in QUERIES.items() if has_plain_sql(query)
]
# These return a row per column or foreign key even for empty tables, which their own tests cover.
SCHEMA_LEVEL_QUERIES = {"reconcile_column_profiles", "reference_audit"}


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_PLAIN_SQL)
def test_matches_plain_sql_on_typical_tables(spark, name):
    assert_matches_plain_sql(spark, QUERIES[name], get_data_dir("sf0.01"))


@pytest.mark.parametrize("name", QUERIES_WITH_PLAIN_SQL)
def test_matches_plain_sql_on_edge_case_tables_without_broadcast(
    spark, awkward_folder, name
):
    with settings(spark, NO_BROADCAST):
        assert_matches_plain_sql(spark, QUERIES[name], awkward_folder)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES_WITH_PLAIN_SQL) - SCHEMA_LEVEL_QUERIES)
)
def test_matches_plain_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_plain_sql(spark, QUERIES[name], empty_folder)
