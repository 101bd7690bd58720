"""Tests that each query with reference SQL matches DuckDB's result on the same tables."""

from importlib import import_module

import pytest

from gatekit import registry
from gatekit.settings import MAX_GROUP_ROWS
from tests.support import assert_matches_sql

ORDERED_QUERIES = (
    "warehouse_change_log",
    "watermark_missed_changes",
    "price_correction_history",
    "snapshot_integrity_check",
    "status_transitions",
    "pending_to_shipped_time",
    "status_at_load_time",
    "run_quality_trend",
    "run_failure_streaks",
    "stream_status_changes",
)


def get_queries_with_sql():
    """Map query names to (query, SQL) pairs, using the same-named SQL constant in each package."""
    queries = {}
    for package in registry.PACKAGES:
        statements = vars(import_module(f"gatekit.{package}.expected_sql"))
        for name, query in registry.get_package_queries(package).items():
            if name.upper() in statements:
                queries[name] = (query, statements[name.upper()])
    return queries


QUERIES_WITH_SQL = get_queries_with_sql()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sf0.01", "awkward", "empty"])
def test_query_matches_sql(spark, datasets, dataset, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, datasets[dataset]), datasets[dataset], sql)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_splitting_skewed_keys_preserves_results(spark, datasets, configure, name):
    configure(
        {
            MAX_GROUP_ROWS.key: "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, datasets["awkward"]), datasets["awkward"], sql)
