"""Test parsing and record accounting on synthetic CSVs against a character-by-character parser."""

import csv
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest

from gatekit.ingest.lines import parse_chunks, read_folder, renumber_records
from gatekit.ingest.queries import csv_file_records
from gatekit.plans.accounting import run_accounting
from gatekit.plans.queries import delivery_record_ledger, extra_columns_load
from gatekit.quality.rules import with_reasons
from gatekit.schema import (
    CHUNK_SCHEMA,
    HEADERS,
    ORDER_SCHEMA,
    REQUIRED_HEADERS,
    STORED_COLUMNS,
)
from gatekit.settings import MAX_GROUP_ROWS
from tests.support import (
    read_dataset_rows,
    create_df,
    order,
    collect_tuples,
    values,
    write_orders_csv,
)

BOM = "\N{BYTE ORDER MARK}"
# Maps each parser state to its next state on a quote, a comma and any other character.
STATE_TRANSITIONS = {
    "start": ("quoted", "start", "plain"),
    "plain": ("broken", "start", "plain"),
    "quoted": ("closed", "quoted", "quoted"),
    "closed": ("quoted", "start", "broken"),
    "broken": ("broken",) * 3,
}


def state_after(text, state="start"):
    for char in text:
        state = STATE_TRANSITIONS[state]['",'.find(char)]
    return state


def reference_records(file_id, text):
    lines = re.findall(r"[^\r\n]*(?:\r\n?|\n)|.+", text.removeprefix(BOM))
    records = []
    first = 0
    while first < len(lines):
        last = first
        state = state_after(lines[first].rstrip("\r\n"))
        while state == "quoted" and last + 1 < len(lines):
            last += 1
            state = state_after(lines[last].rstrip("\r\n"), state)
        is_malformed = state in ("quoted", "broken")
        last = first if is_malformed else last
        record = "".join(lines[first : last + 1]).rstrip("\r\n")
        records.append(
            (file_id, len(records), first + 1, last + 1, record, is_malformed)
        )
        first = last + 1
    return records


def read_file_texts(data_dir):
    texts = defaultdict(str)
    for chunk in sorted(
        read_dataset_rows(data_dir, "raw_file_chunks"), key=lambda row: row["chunk_no"]
    ):
        texts[chunk["file_id"]] += chunk["chunk_text"]
    return sorted(texts.items())


def parse_fields(record):
    return (
        []
        if state_after(record) in ("quoted", "broken")
        else next(csv.reader([record]))
    )


def parse_fields_by_name(header, record):
    fields = parse_fields(record) + [""] * len(header)
    return {name: fields[header.index(name)] or None for name in header}


def get_failure_reasons(spark, rows_by_key):
    """Return the validation failure reasons by key. Each row maps header names to values."""
    orders = [
        (n, *map(fields.get, HEADERS.values()))
        for n, fields in enumerate(rows_by_key.values())
    ]
    results = collect_tuples(
        with_reasons(create_df(spark, orders, f"n int, {ORDER_SCHEMA}")), "n", "reasons"
    )
    return {key: reasons for key, (_, reasons) in zip(rows_by_key, results)}


@pytest.mark.parametrize("group_rows", [40, MAX_GROUP_ROWS.default])
def test_parsing_is_independent_of_chunk_and_block_boundaries(
    spark, tmp_path, configure, group_rows
):
    configure(
        {MAX_GROUP_ROWS.key: group_rows, "spark.sql.files.maxPartitionBytes": 900}
    )
    rng, chunks, expected = random.Random(4), [], []
    tokens = ['"', '"', '""', ',"', '",', ",", "é", "\n", "\n", "\r", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=size)) for size in (3000, 3000, 40, 9, 5, 2)]
    texts += ['"\n' * 201, BOM, BOM * 2 + "a", BOM + '"a\rb"\r\r', "\n", "a\r"]
    for file_id, text in enumerate(texts, 1):
        (tmp_path / f"{file_id:02}.csv").write_bytes(text.encode())
        offsets = [
            0,
            *sorted(rng.choices(range(len(text)), k=len(text) // 3 + 1)),
            len(text),
        ]
        chunks += [
            (file_id, n, text[start:end])
            for n, (start, end) in enumerate(pairwise(offsets))
        ]
        expected += reference_records(file_id, text)
    rng.shuffle(chunks)
    assert (
        collect_tuples(
            renumber_records(parse_chunks(create_df(spark, chunks, CHUNK_SCHEMA)))
        )
        == expected
    )
    assert (
        collect_tuples(renumber_records(read_folder(spark, str(tmp_path)))) == expected
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "empty"])
def test_parsed_records_and_ledger_match_reference(spark, datasets, dataset):
    files = [reference_records(*file) for file in read_file_texts(datasets[dataset])]
    records = [record for file in files for record in file]
    outcomes = {}
    rows_by_key = {}
    assert collect_tuples(csv_file_records(spark, datasets[dataset])) == records

    for file_id, record_no, _, _, text, is_malformed in records:
        if record_no == 0:
            header = parse_fields(text.removeprefix(BOM))
        has_missing_columns = not set(REQUIRED_HEADERS) <= set(header)
        if any(
            skip_conditions := [
                not record_no,
                not text,
                has_missing_columns,
                is_malformed,
            ]
        ):
            outcome = ("header", "empty", "schema_failed", "damaged")[
                skip_conditions.index(True)
            ]
            outcomes[file_id, record_no] = outcome, None, None, None
        else:
            rows_by_key[file_id, record_no] = parse_fields_by_name(header, text)
    first_seen, gate_margin = {}, defaultdict(int)
    for (file_id, record_no), reasons in get_failure_reasons(
        spark, rows_by_key
    ).items():
        order_id = rows_by_key[file_id, record_no]["OrderID"]
        first_no = first_seen.setdefault((file_id, order_id), record_no)
        result = "invalid" if reasons else "accepted", order_id, None, reasons
        outcomes[file_id, record_no] = (
            result if first_no == record_no else ("duplicate", order_id, first_no, None)
        )
    for (file_id, _), (outcome, *_) in outcomes.items():
        gate_margin[file_id] += {"accepted": 1, "invalid": -4, "damaged": -4}.get(
            outcome, 0
        )
    for key, (outcome, *rest) in outcomes.items():
        if outcome == "accepted" and gate_margin[key[0]] < 0:
            outcomes[key] = "gate_failed", *rest
    expected = [(*record[:4], *outcomes[record[:2]]) for record in records]
    assert collect_tuples(delivery_record_ledger(spark, datasets[dataset])) == expected


def test_accounting_writes_ledger_tables_for_folder(tmp_path, store):
    folder = tmp_path / "export"
    write_orders_csv(folder / "a.csv", [order(1), order(1), order(2, email="none")])
    with (folder / "a.csv").open("a") as file:
        file.write('3,"open')
    (folder / "b.csv").write_text(",".join(REQUIRED_HEADERS[2:]) + "\n1")
    ledger = collect_tuples(
        run_accounting(store, str(folder)), "file_id", "record_no", "fate"
    )
    assert [outcome for *_, outcome in ledger] == [
        *("header", "gate_failed", "duplicate", "invalid", "damaged"),
        *("header", "schema_failed"),
    ]
    quarantine_df = store.table("ledger_quarantine").read()
    reasons = collect_tuples(quarantine_df, "first_line", "quarantine_reason")
    assert reasons == [(4, "bad_email"), (5, "broken_quoting")]
    assert '3,"open' in values(quarantine_df, "record_text")
    missing_columns = values(store.table("ledger_files").read(), "missing_columns")
    assert missing_columns == [None, "OrderID, CustomerName"]


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward", "empty"])
def test_loaded_rows_retain_extra_columns(spark, datasets, dataset):
    run_ids = {
        row["file_id"]: row["run_id"]
        for row in read_dataset_rows(datasets[dataset], "csv_files")
    }
    records = sorted(
        tuple(row.values())
        for row in read_dataset_rows(datasets[dataset], "csv_records")
    )
    headers = {
        n: parse_fields(text.removeprefix(BOM))
        for n, record_no, text in records
        if not record_no
    }
    reserved_names = {"", *map(str.lower, HEADERS.values()), *STORED_COLUMNS}
    rows_by_key = {}
    extras = {}
    for file_id, record_no, text in records:
        header = headers.get(file_id, [])
        if (
            record_no
            and text
            and file_id in run_ids
            and set(REQUIRED_HEADERS) <= set(header)
        ):
            fields = parse_fields_by_name(header, text)
            normalized = parse_fields_by_name(
                [name.encode().lower().decode() for name in header], text
            )
            rows_by_key.setdefault(key := (file_id, fields["OrderID"]), fields)
            cells = [
                (name, value)
                for name, value in normalized.items()
                if value and name not in reserved_names
            ]
            extras.setdefault(key, cells)
    reasons = get_failure_reasons(spark, rows_by_key)
    gate_margin = defaultdict(int)
    for (file_id, _), row_reasons in reasons.items():
        gate_margin[file_id] += -4 if row_reasons else 1
    loaded_keys = [
        key for key in rows_by_key if not reasons[key] and gate_margin[key[0]] >= 0
    ]
    staged_keys = {key[1] or key: key for key in loaded_keys}.values()
    expected = [
        (target, run_ids[key[0]], key[1], *cell)
        for target, keys in (("staging", staged_keys), ("warehouse", loaded_keys))
        for key in keys
        for cell in extras[key] or [(None, None)]
    ]
    actual = collect_tuples(extra_columns_load(spark, datasets[dataset]))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
