"""Test the model layer: full builds, incremental updates, data tests and teardown."""

import pytest

from gatekit.errors import DataTestError
from gatekit.models import definitions
from gatekit.models.data_tests import require_passing
from gatekit.models.incremental import update_core_incrementally, store_totals
from gatekit.models.layer import COMMENTS, CORE
from gatekit.schema import FEED_SCHEMA
from tests.support import with_task_failure, create_df, order, collect_tuples, values


@pytest.fixture
def layer(store, schema):
    return store.models(schema)


def test_each_build_is_published_to_catalog_with_comments(spark, layer, schema):
    layer.build(create_df(spark, [order(1)]))
    tables = [
        table for table in spark.catalog.listTables(schema) if not table.isTemporary
    ]
    assert {table.name: table.description for table in tables} == COMMENTS
    assert collect_tuples(spark.table(f"{schema}.tax_calc")) == [("1", "25.00", 2.5)]

    layer.advance(create_df(spark, [order(2)]))
    layer.build_dependants()
    core_df = spark.table(f"{schema}.{CORE}")
    assert collect_tuples(core_df, "order_id", "added_by_batch") == [
        ("1", None),
        ("2", None),
    ]
    assert collect_tuples(spark.table(f"{schema}.status")) == [("Pending", 2)]


def test_schema_only_build_copies_no_orders(spark, layer):
    layer.build(create_df(spark, [order(1)]), schema_only=True)
    row_counts = dict(collect_tuples(layer.describe(), "model", "row_count"))
    assert row_counts == {**dict.fromkeys(COMMENTS, 0), "date_spine": 1825}


def test_model_failure_skips_downstream_models(spark, layer):
    with pytest.raises(Exception, match="lost task"):
        layer.build(with_task_failure(create_df(spark, [order(1)])))
    assert not any(layer.table(model).exists() for model in COMMENTS)


def test_schema_is_dropped_only_if_it_has_no_managed_tables(spark, layer, schema):
    layer.build(create_df(spark, [order(1)]))
    spark.range(1).write.saveAsTable(f"{schema}.notes")
    with pytest.raises(ValueError, match="owns files"):
        layer.drop()
    spark.sql(f"DROP TABLE {schema}.notes")
    layer.drop()
    assert not spark.catalog.databaseExists(schema)
    assert not layer.table(CORE).exists()


def test_incremental_update_loads_only_ids_above_numeric_watermark(spark, table):
    update_core_incrementally(table, create_df(spark, [order(99), order("A500")]))
    staged_df = create_df(
        spark, [order(99, status="Shipped"), order(98), order(100), order("B1")]
    )
    for _ in range(2):
        update_core_incrementally(table, staged_df)
        assert values(table.read(), "order_id") == ["100", "99", "A500"]
    assert set(values(table.read(), "status")) == {"Pending"}


def test_model_without_watermark_loads_all_numeric_ids(spark, table):
    update_core_incrementally(table, create_df(spark, []))
    update_core_incrementally(
        table, create_df(spark, [order(-3), order("A1"), order(None)])
    )
    assert values(table.read(), "order_id") == ["-3"]


def test_only_first_batch_is_a_full_load(spark, table):
    ids_by_batch = {1: [5, "A1", None], 2: [4, 6, "A2", None], 3: [6, 7]}
    rows = [
        order(n, batch_id=batch_id)
        for batch_id, ids in ids_by_batch.items()
        for n in ids
    ]
    update_core_incrementally(table, create_df(spark, rows, FEED_SCHEMA))
    inserted_rows = collect_tuples(table.read(), "added_by_batch", "order_id")
    assert inserted_rows == [(1, None), (1, "5"), (1, "A1"), (2, "6"), (3, "7")]


def test_totals_are_appended_until_full_refresh(spark, table):
    totals_df = definitions.total_by_status(create_df(spark, [order(1)]))
    store_totals(table, totals_df)
    store_totals(table, totals_df)
    assert collect_tuples(table.read()) == [("Pending", 1)] * 2
    store_totals(table, totals_df, full_refresh=True)
    assert collect_tuples(table.read()) == [("Pending", 1)]


def test_error_lists_all_failed_data_tests(spark):
    require_passing(create_df(spark, [order(1)]))
    with pytest.raises(
        DataTestError, match=r"not_null:status \(1 rows\), is_positive:order_id"
    ):
        require_passing(create_df(spark, [order(0), order(1, status=None)]))
