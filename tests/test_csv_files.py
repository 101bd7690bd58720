"""Tests for reading and writing CSV files on disk, using synthetic valid and malformed data."""

import csv
import gzip
import os
import random

import pytest

from gatekit.errors import SchemaError
from gatekit.ingest.columns import require_columns
from gatekit.ingest.landing import LandingZone
from gatekit.ingest.lines import read_orders, read_records
from gatekit.loads.export import check_export, read_bulk_csv, write_bulk_csv
from gatekit.schema import HEADERS, ORDER_COLUMNS, REQUIRED_HEADERS, STORED_SCHEMA
from gatekit.settings import MAX_GROUP_ROWS
from gatekit.sources.formats import CSV, read_csv
from tests.awkward_data import EDGE_CASE_TEXTS, csv_record
from tests.support import (
    create_df,
    loaded,
    order,
    collect_tuples,
    write_landing,
    write_orders_csv,
)

EDGE_CASE_ORDERS = [
    order(n, product_name=text, discount=text) for n, text in enumerate(EDGE_CASE_TEXTS)
]


def read_landing_feed(spark, source):
    landing = LandingZone(spark, str(source))
    return landing.feed(landing.batches())


@pytest.fixture(params=["one task per file", "many tasks per file"])
def any_split(request, configure):
    if request.param == "many tasks per file":
        configure({"spark.sql.files.maxPartitionBytes": 1000})


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_across_input_splits(spark, tmp_path, configure, line_end):
    rng = random.Random(1)
    texts = ["plain", "", "a,b", '"', "\n", '",\n"', 'x\n"y"\n\nz', "a\r\nb", '\n""']
    records = [csv_record([n, *rng.choices(texts, k=3)]) for n in range(600)]
    path = tmp_path / "large.csv"
    path.write_bytes(line_end.join(records).encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            MAX_GROUP_ROWS.key: 100,
        }
    )
    actual = collect_tuples(
        read_records(spark, [str(path)]), "record_no", "record_text"
    )
    assert [text for _, text in actual] == records


def test_malformed_record_does_not_affect_others(spark, tmp_path):
    lines = [
        "OrderID,Status",
        '1,a"b',
        "2,ok",
        '3,"open',
        "4,ok",
        "5",
        "",
        '6,"ok",extra',
        '7,"',
    ]
    (tmp_path / "damaged.csv").write_text("\n".join(lines))
    assert collect_tuples(
        read_orders(spark, str(tmp_path)), "record_no", "order_id", "damage"
    ) == [
        (1, None, "quoting"),
        (2, "2", None),
        (3, None, "quoting"),
        (4, "4", None),
        (5, "5", "short"),
        (7, "6", "long"),
        (8, None, "quoting"),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a b.csv").write_bytes(
        "\N{BYTE ORDER MARK}OrderID,Status\r\n1,New\r\n".encode()
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b'Note,"Status",OrderID\nx,Old,2\n')
    )
    df = read_orders(spark, str(tmp_path))
    assert collect_tuples(df, "file_id", "order_id", "status") == [
        (1, "1", "New"),
        (2, "2", "Old"),
    ]


@pytest.mark.parametrize("read", [read_orders, read_csv, LandingZone])
def test_missing_source_fails_fast(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))


def test_type_inference_is_opt_in(spark, tmp_path):
    path = write_orders_csv(tmp_path / "orders.csv", [order(1)])
    assert {data_type for _, data_type in read_csv(spark, path).dtypes} == {"string"}
    types = dict(read_csv(spark, path, infer_types=True).dtypes)
    assert (types["OrderID"], types["UnitPrice"], types["OrderDate"]) == (
        "int",
        "double",
        "date",
    )


def test_values_round_trip_through_landing_zone(spark, tmp_path, any_split):
    orders_df = create_df(spark, EDGE_CASE_ORDERS)
    CSV.writer(orders_df.toDF(*HEADERS.values()).coalesce(1)).save(
        str(tmp_path / "export")
    )
    assert collect_tuples(
        read_landing_feed(spark, tmp_path / "export"), *ORDER_COLUMNS
    ) == collect_tuples(orders_df)


def test_row_ids_follow_file_and_line_order(spark, tmp_path, any_split):
    ids = [str(n) for n in random.Random(2).sample(range(100), 100)]
    landing = write_landing(tmp_path, {1: list(map(order, ids[:50])), 2: []})
    write_orders_csv(tmp_path / "batch_id=1" / "orders2.csv", map(order, ids[50:]))
    rows = collect_tuples(
        read_landing_feed(spark, landing), "row_id", "batch_id", "order_id"
    )
    assert [(batch_id, order_id) for _, batch_id, order_id in rows] == [
        (1, n) for n in ids
    ]


def test_handles_schema_drift_between_batches(spark, tmp_path, any_split):
    landing = write_landing(tmp_path, {1: [order(1)], 2: []})
    reordered_headers = {
        name: HEADERS[name] for name in reversed(HEADERS) if name != "quantity"
    }
    write_orders_csv(
        tmp_path / "batch_id=2" / "orders.csv", [order(2)], reordered_headers
    )
    df = read_landing_feed(spark, landing)
    assert collect_tuples(df, "batch_id", "order_id", "quantity") == [
        (1, "1", "2"),
        (2, "2", None),
    ]


def test_reads_batch_with_byte_order_mark(spark, tmp_path, any_split):
    path = tmp_path / "orders.csv"
    write_orders_csv(path, [order(1)])
    path.write_bytes(
        "\N{BYTE ORDER MARK}".encode() + path.read_bytes().replace(b"\n", b"\r\n")
    )
    assert collect_tuples(read_landing_feed(spark, path), "order_id", "discount") == [
        ("1", "0")
    ]


def test_single_file_batch_is_identified_by_path_and_mtime(spark, tmp_path):
    def write_and_get_ids(file_name, mtime):
        path = write_orders_csv(tmp_path / file_name, [order(1)])
        os.utime(path, (mtime, mtime))
        return collect_tuples(LandingZone(spark, path).batches(), "batch_id", "run_id")[
            0
        ]

    assert (
        write_and_get_ids("a.csv", 100)
        == write_and_get_ids("a.csv", 100)
        < write_and_get_ids("a.csv", 101)
    )
    assert set(write_and_get_ids("a.csv", 100)).isdisjoint(
        write_and_get_ids("b.csv", 100)
    )


def test_schema_error_lists_all_missing_required_columns(spark, tmp_path):
    headers = {
        name: HEADERS[name] for name in HEADERS if name not in ("email", "status")
    }
    with pytest.raises(SchemaError, match="Email, Status"):
        read_landing_feed(
            spark, write_orders_csv(tmp_path / "orders.csv", [order(1)], headers)
        )


def test_schema_validation_allows_extra_columns_and_rejects_none(spark):
    df = create_df(
        spark, [], ", ".join(f"{name} string" for name in (*REQUIRED_HEADERS, "Note"))
    )
    assert require_columns(df) is df
    with pytest.raises(SchemaError):
        require_columns(None)


def test_bulk_export_round_trips_exactly(spark, tmp_path):
    df = create_df(
        spark, [*EDGE_CASE_ORDERS, loaded(1, 2), loaded(1, 2), {}], STORED_SCHEMA
    )
    write_bulk_csv(df, str(tmp_path / "export"))
    assert collect_tuples(
        read_bulk_csv(spark, str(tmp_path / "export"), df.schema)
    ) == collect_tuples(df)


def test_bulk_read_fails_on_wrong_field_count(spark, tmp_path):
    (tmp_path / "export.csv").write_text("1,2\n")
    with pytest.raises(Exception, match="Expected 11 fields in 1,2"):
        read_bulk_csv(spark, str(tmp_path), create_df(spark, []).schema).collect()


def test_export_check_counts_missing_and_modified_rows(spark, tmp_path):
    write_bulk_csv(
        create_df(spark, [order(1), order(2, status="")]), str(tmp_path / "export")
    )
    source_df = create_df(spark, [order(1), order(1), order(2, status=None)])
    assert collect_tuples(check_export(source_df, str(tmp_path / "export"))) == [
        (3, 2, 3)
    ]


def test_quoted_export_is_readable_with_backslash_escaping(spark, tmp_path):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    df = create_df(spark, [(text, "end") for text in texts], "text string, last string")
    write_bulk_csv(df.coalesce(1), str(tmp_path / "export"), quote_all=True)
    with next(tmp_path.glob("export/part-*")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [
            text for text, _ in csv.reader(file, escapechar="\\", doublequote=False)
        ] == texts
