"""Check column expressions against plain Python. Edge-case and malformed strings are synthetic."""

import csv
import hashlib
import itertools
import math
import re
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gatekit.functions import csv_text, dates, money, numbers, text
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import create_df, collect_tuples


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input to its output."""

    def evaluate(column_fn, inputs, data_type="string"):
        df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
        outputs = df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        return dict(zip(inputs, outputs))

    return evaluate


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize(
    ("reader", "accepted", "refused"),
    [
        (
            numbers.lenient_number,
            {"5.": 5, ".5": 0.5, " +3\n": 3, "1.2E+03": 1200, "-INF": -math.inf},
            ["", "nan", "12d", "5f", "0x1A", "1,000", "1_0", "$5", ".", "1e"],
        ),
        (
            numbers.plain_number,
            {"12.": 12, "007": 7, "2.50": 2.5},
            [".99", "-5", "1e2", "5\n"],
        ),
        (numbers.signed_number, {"-5": -5, "0.25": 0.25}, ["5.", "+5", " 5"]),
        (
            numbers.order_number,
            {"-7": -7, "9" * 18: 10**18 - 1},
            ["9" * 19, "+7", "A7", "1.0"],
        ),
        (
            numbers.whole_number,
            {"+7": 7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "2.0"],
        ),
        (
            dates.iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-30", "2026-1-3", "2026-01-03 ", "2026-01-03T00:00", "0000-01-01"],
        ),
    ],
)
def test_parsers_accept_only_supported_formats(apply, reader, accepted, refused):
    expected = {**accepted, **dict.fromkeys([*refused, None])}
    assert apply(reader, list(expected)) == expected


def test_is_blank_matches_python_strip(apply):
    characters = [chr(code) for code in range(0x3100)]
    inputs = ["", " x", "~~", *characters]
    assert apply(text.is_blank, inputs) == {
        value: not value.strip() for value in inputs
    }


def test_has_placeholder_matches_brace_pairs_on_one_line(apply):
    inputs = generate_all_strings("{}\n\ra", 5)
    expected = {value: bool(re.search(r"\{.*\}", value)) for value in inputs}
    assert apply(text.has_placeholder, inputs) == expected


def test_regexes_handle_very_long_strings(apply):
    braces = "{" * 300_000
    quotes = '"' + 'a""' * 100_000 + '"'
    assert list(apply(text.has_placeholder, [braces, braces + "}"]).values()) == [
        False,
        True,
    ]
    assert apply(csv_text.raw_fields, [quotes]) == {quotes: [quotes]}


def test_is_not_positive_checks_digits_to_avoid_underflow(apply):
    tiny = "0." + "0" * 400 + "1"
    expected = {
        "0": True,
        "0.00": True,
        "-0.5": True,
        tiny: False,
        "0.": False,
        None: False,
    }
    assert apply(numbers.is_not_positive, list(expected)) == expected


def test_percentages_round_half_to_even(spark):
    pairs = [(part, whole) for whole in (3, 16, 400, 2000) for part in range(whole + 1)]
    df = create_df(spark, pairs, "part bigint, whole bigint")
    result_df = df.withColumn(
        "percent", numbers.percent_of(F.col("part"), F.col("whole"))
    )
    for part, whole, percent in collect_tuples(result_df):
        assert percent == float(round(Fraction(100 * part, whole), 1))


def test_dates_and_timestamp_strings_use_utc_in_any_session_timezone(apply):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2026, 3, 8, 2, 30, 0, 120_000, UTC),
        datetime(2026, 5, 1, tzinfo=UTC),
    ]
    assert apply(dates.utc_day, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
    expected_strings = {ts: ts.isoformat(" ", "microseconds") for ts in timestamps}
    assert apply(dates.utc_text, timestamps, "timestamp") == expected_strings


def test_surrogate_key_uses_sentinel_for_nulls(apply):
    keys = apply(lambda name: text.surrogate_key(F.lit(7), name), ["Zoë", None])
    assert list(keys.values()) == [
        hashlib.md5(joined.encode()).hexdigest() for joined in ("7-Zoë", "7-_null_")
    ]


def test_tax_and_percentage_accept_columns_or_literals(apply):
    assert apply(lambda price: money.tax(price, 3, rate=20), ["10", "-1"]) == {
        "10": 6,
        "-1": None,
    }
    assert apply(lambda whole: money.percentage(1, whole), ["4", "0.0"]) == {
        "4": 25,
        "0.0": None,
    }
    assert apply(lambda part: money.percentage(part, 0), ["4"]) == {"4": 0}


def test_parsing_well_formed_records_matches_python_csv(apply):
    def parse_record(record):
        return F.transform(csv_text.raw_fields(record), csv_text.field_value)

    parsed = apply(parse_record, generate_all_strings('a",', 7)[1:])
    assert [parsed[malformed] for malformed in ('a"', '"a"a', '"a', 'a,"')] == [
        None
    ] * 4
    for record, fields in parsed.items():
        if fields is not None:
            assert fields == [
                field or None for field in next(csv.reader([record], strict=True))
            ]


def test_bulk_fields_round_trip(apply):
    result = apply(
        lambda value: csv_text.bulk_value(csv_text.bulk_field(value)), EDGE_CASE_TEXTS
    )
    assert result == {value: value for value in EDGE_CASE_TEXTS}
