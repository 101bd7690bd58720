"""A small dataset of edge cases: ties, boundary values, hot keys, duplicates and unusual text.

All data, including the malformed CSV, is synthetic.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gatekit.schema import HEADERS, STATUSES
from gatekit.sources.datasets import SCHEMAS

CLEAN_ORDER = {
    "order_id": "1001",
    "customer_name": "Ada Example",
    "email": "ada@example.test",
    "product_name": "Kettle",
    "quantity": "2",
    "unit_price": "12.50",
    "total_amount": "25.00",
    "order_date": "2026-01-03",
    "order_region": "EU",
    "status": "Pending",
    "discount": "0",
}
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\r\n",
        "\x1c\x85",
        "\N{NO-BREAK SPACE}",
        "\N{ZERO WIDTH SPACE}",
    ),
    *(
        "{X}",
        "{}",
        "{a\nb}",
        "{a\rb}",
        "}{",
        "{{",
        "\\N",
        "\\",
        'a "b", c',
        '"',
        "a\r\nb",
        "a\rb",
    ),
    *(
        " padded ",
        "#note",
        "É",
        "\N{FULLWIDTH LATIN SMALL LETTER Z}",
        "\N{GRINNING FACE}",
        "null",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "0.",
        "0.00",
        "-0",
        "-5",
        "+3",
        ".5",
        "5.",
        "1e2",
        "1.2E+03",
        "100",
        "100.01",
        "007",
    ),
    *(
        " 5 ",
        "5\n",
        "\x0b5",
        "12d",
        "5f",
        "0x1A",
        "1,000",
        "1_0",
        "$5",
        "nan",
        "inf",
        "-INF",
        ".",
    ),
    *(
        "+Infinity",
        "2147483647",
        "2147483648",
        "9223372036854775808",
        "999999999.99",
        "1.005",
    ),
    "\N{ARABIC-INDIC DIGIT FIVE}",
]
EDGE_CASE_DATES = [
    *(
        "2026-02-30",
        "2024-02-29",
        "2026-1-3",
        "2026-01-03 ",
        "2026-01-03T00:00",
        "03/01/2026",
    ),
    *(
        "0000-01-01",
        "1970-01-01",
        "2099-12-31",
        "2030-12-30",
        "2030-12-31",
        "2024-01-15",
    ),
    *("1500-06-01", "1582-10-10"),
]
OTHER_PRICES = ["12.49", "12.6", "13", "15", "125", "1250"]
EDGE_CASE_IDS = [
    None,
    None,
    "0",
    "-7",
    "007",
    "7",
    " 7",
    "A7",
    "",
    "1.0",
    "9" * 18,
    "9" * 19,
]
START = datetime(2026, 3, 1, tzinfo=UTC)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,1)": pa.decimal128(5, 1),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(rows, schema_ddl: str) -> pa.Table:
    """Build an Arrow table with the given DDL schema from dictionaries or tuples."""
    fields = [column.split(" ") for column in schema_ddl.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, tables: dict[str, list]) -> Path:
    """Write a dataset as Parquet files; omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema_ddl), folder / f"{name}.parquet"
        )
    return folder


def csv_record(fields, quoting=csv.QUOTE_MINIMAL) -> str:
    """Serialize fields as one CSV record without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


class _DatasetGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, rate, alternatives, default):
        return self.pick(alternatives) if self.random.random() < rate else default

    def instant(self):
        """Return a random whole hour or midnight, or a microsecond before, across a DST change."""
        hours = self.pick(
            [self.random.randrange(24 * 20), 24 * self.random.randrange(20)]
        )
        return START + timedelta(hours=hours, microseconds=self.pick([0, 0, 0, -1]))

    def order(
        self,
        edge_case_rate: float,
        id_upper_bound: int = 150,
        edge_case_ids=EDGE_CASE_IDS,
    ) -> dict:
        customer_index = self.random.randrange(60)
        name_index = customer_index + self.pick([0, 0, 7])
        ordered_at = START + timedelta(days=self.random.randrange(-3, 20))
        defaults = {
            **CLEAN_ORDER,
            "customer_name": self.pick(["Name {}", " NAME {} "]).format(name_index),
            "email": self.pick(["p{}@example.test", " P{}@Example.test"]).format(
                customer_index
            ),
            "product_name": f"Item {int(self.random.expovariate(0.2))}",
            "unit_price": self.sometimes(0.2, OTHER_PRICES, "12.50"),
            "total_amount": self.pick(
                ["25.00", "25.00", "25.01", "25.02", "24.99", "24.98"]
            ),
            "order_date": ordered_at.date().isoformat(),
            "order_region": self.pick(["EU", "EU", "NAM", "eu"]),
            "status": self.pick(STATUSES),
        }
        column_edge_cases = {
            **dict.fromkeys(
                ["quantity", "unit_price", "total_amount", "discount"],
                EDGE_CASE_NUMBERS,
            ),
            "order_date": EDGE_CASE_DATES * 2,
            "status": [None, "{UNKNOWN}", "cancelled", "Shipped "] * 6,
            "email": [
                "no-address",
                "{user}@example.test",
                "É@example.test",
                "é@example.test",
            ]
            * 3,
        }
        row = {
            name: self.sometimes(
                edge_case_rate, EDGE_CASE_TEXTS + column_edge_cases.get(name, []), value
            )
            for name, value in defaults.items()
        }
        valid_id = self.sometimes(
            0.3, ["42"], str(self.random.randrange(1, id_upper_bound))
        )
        return {**row, "order_id": self.sometimes(0.1, edge_case_ids, valid_id)}

    def with_repeats(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def run_id(self):
        return f"run-{self.random.randrange(30)}"

    def feed(self):
        """Generate batches: 1 fails, 4 is empty, 6 is exactly at the threshold and 9 is unlisted."""
        edge_case_rates = {1: 0.2, 2: 0.01, 3: 0.01, 5: 0.3, 7: 0.01, 8: 0.3, 9: 0.01}
        rows = [
            {
                **self.order(rate, 40 * batch_id, EDGE_CASE_IDS[: 9 + batch_id // 2]),
                "batch_id": batch_id,
            }
            for batch_id, rate in edge_case_rates.items()
            for _ in range(160)
        ]
        rows += [
            {**CLEAN_ORDER, "order_id": str(200 + n), "status": status, "batch_id": 6}
            for n, status in enumerate([*STATUSES[:4], None])
        ]
        row_ids = self.random.sample(range(-50, 5000), len(rows))
        batches = [
            (n, f"feed-{n}", "orders.csv", self.instant()) for n in range(8, 0, -1)
        ]
        feed = [{**row, "row_id": row_id} for row, row_id in zip(rows, row_ids)]
        return {"feed_batches": batches, "order_feed": feed}

    def header(self):
        names = self.random.sample(
            list(HEADERS.values()), self.pick([11, 11, 11, 11, 10, 8])
        )
        extras = [
            "",
            "Status",
            "status",
            "Note",
            "a.b",
            "x`y",
            "É",
            "é",
            "_write",
            'q"',
            "a,b",
        ]
        return names + self.random.sample(extras, self.pick([0, 0, 1, 3]))

    def files(self):
        """Generate CSV files: 0 is unlisted, every ninth has no header and the last has no records."""
        records = []
        for file_id in range(30):
            names = self.header()
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            header = self.pick(["", "", "\N{BYTE ORDER MARK}"]) + csv_record(
                names, quoting
            )
            if file_id % 9 != 8:
                records.append(
                    (file_id, 0, self.sometimes(0.1, ["", header + '"'], header))
                )
            for record_no in range(1, self.pick([1, 6, 30, 30])):
                values = {
                    HEADERS[name]: value for name, value in self.order(0.01).items()
                }
                fields = [
                    values.get(name, self.pick(EDGE_CASE_TEXTS)) for name in names
                ]
                text = csv_record(fields, quoting)
                malformed = [
                    "",
                    ",",
                    text + ",",
                    text + '"',
                    '"' + text,
                    '"a"b,' + text,
                    "1,2",
                ]
                records.append(
                    (file_id, record_no, self.sometimes(0.08, malformed, text))
                )
        self.random.shuffle(records)
        manifest = [(n, f"file-{n}", f"{n}.csv", self.instant()) for n in range(1, 31)]
        return {"csv_files": manifest, "csv_records": records}

    def stored(self):
        def make_loaded_order():
            return {
                **self.order(0.08),
                "run_id": self.run_id(),
                "loaded_at": self.instant(),
            }

        rows = (make_loaded_order() for _ in range(900))
        loads = list(
            {(r["order_id"], r["run_id"], r["loaded_at"]): r for r in rows}.values()
        )
        resent = [
            {**row, "run_id": "resent", "loaded_at": self.instant()}
            for row in loads[:60]
        ]
        loads += {(row["order_id"], row["loaded_at"]): row for row in resent}.values()
        staged = loads[-120:] + [self.order(0.3, 400) for _ in range(200)]
        versions = []
        for _ in range(700):
            start = self.instant()
            end = self.pick(
                [None, start, self.instant(), start + timedelta(self.pick([1, 3]))]
            )
            versions.append(
                {**make_loaded_order(), "valid_from": start, "valid_to": end}
            )
        return {
            "warehouse_orders": self.with_repeats(loads),
            "staged_orders": self.with_repeats(staged),
            "order_snapshots": self.with_repeats(versions),
        }

    def audit_record(self, run_id, recorded_at=None):
        has_score = self.random.random() < 0.8
        return {
            "run_id": run_id,
            "table_name": self.sometimes(0.1, ["Orders", "", "rare", "idle"], "orders"),
            "row_count": self.pick([0, 0, 30, 35, 2**31 - 1]),
            "success": self.random.random() < 0.55,
            "recorded_at": recorded_at or self.instant(),
            "quality_score": (
                Decimal(self.random.randrange(780, 800)) / 10 if has_score else None
            ),
            "invalid_rows": self.pick([0, 2**31 - 1]) if has_score else None,
        }

    def audit(self, loads):
        loaded_at_by_run = {row["run_id"]: row["loaded_at"] for row in loads}
        delays = [timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1)]
        audited_runs = sorted(loaded_at_by_run)[5:]
        records = [
            self.audit_record(run, loaded_at_by_run[run] + self.pick(delays))
            for run in audited_runs
        ]
        records += [self.audit_record(f"other-{n}") for n in range(200)]
        reports = [
            {
                **self.audit_record(f"other-{self.random.randrange(170, 260)}"),
                "report_id": n,
            }
            for n in self.random.sample(range(1000), 200)
        ]
        return {"run_audit": records, "run_reports": reports}

    def column_tests(self):
        test_types = [
            "not_null",
            "unique",
            "is_positive",
            "accepted_values",
            "in_range",
            "Unique",
        ]
        accepted_values = [None, [], [None, "EU"], list(STATUSES)]
        bounds = [None, 0.0, 12.5, 100.0]
        columns = [*HEADERS, "run_id", "Status"]
        options = (columns, test_types, accepted_values, bounds, bounds)
        return {"column_tests": [(n, *map(self.pick, options)) for n in range(80)]}


def write(folder: Path, seed: int = 1) -> Path:
    """Generate and write the dataset for the given seed."""
    generator = _DatasetGenerator(seed)
    order_tables = generator.stored()
    audit_tables = generator.audit(order_tables["warehouse_orders"])
    tables = {
        **generator.feed(),
        **generator.files(),
        **order_tables,
        **audit_tables,
        **generator.column_tests(),
    }
    return write_tables(folder, tables)
