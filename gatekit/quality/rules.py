"""Row-level validation rules, evaluated in a single projection on batch or streaming data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import PLAIN, lenient_number
from gatekit.functions.text import (
    has_placeholder,
    is_blank,
    concat_matching_labels,
    matches,
)
from gatekit.schema import HEADERS, STATUSES

REASONS = "reasons"
SEPARATOR = "; "

# Rule inputs: the status left by an unfilled template, the columns checked for placeholders,
# the required columns, and the monetary columns.
UNKNOWN_STATUS = "{UNKNOWN}"
TEMPLATED_COLUMNS = (
    "customer_name",
    "email",
    "product_name",
    "unit_price",
    "total_amount",
    "order_date",
    "order_region",
    "status",
    "discount",
)
NON_EMPTY_COLUMNS = (
    "customer_name",
    "email",
    "product_name",
    "order_date",
    "order_region",
)
AMOUNT_COLUMNS = ("unit_price", "total_amount")


@dataclass(frozen=True)
class Rule:
    """A single-column check. ``broken_by`` is true for an invalid value; false or null passes."""

    label: str
    column: str
    broken_by: Callable[[Column], Column]

    def __post_init__(self) -> None:
        if not self.label or SEPARATOR in self.label:
            raise ValueError(
                f"A rule needs a label without {SEPARATOR!r}, not {self.label!r}"
            )

    def fires(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""
        return self.broken_by(F.col(self.column).cast("string"))


def _build_column_rules(
    rule_type: str, columns: Sequence[str], predicate: Callable[[Column], Column]
) -> list[Rule]:
    return [
        Rule(f"{rule_type}:{HEADERS[column]}", column, predicate) for column in columns
    ]


def _is_false_or_null(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))


def _is_invalid_amount(text: Column) -> Column:
    return _is_false_or_null(matches(text, PLAIN) | (lenient_number(text) >= 0))


def _is_invalid_percentage(text: Column) -> Column:
    return _is_false_or_null(
        matches(text, "[0-9]{1,2}") | lenient_number(text).between(0, 100)
    )


def _is_invalid_status(status: Column) -> Column:
    return status.isNull() | ~(status.isin(*STATUSES) | has_placeholder(status))


def _is_invalid_email(email: Column) -> Column:
    return email.isNull() | ~(email.contains("@") | is_blank(email))


PLACEHOLDER_RULES = (
    *_build_column_rules("placeholder", TEMPLATED_COLUMNS, has_placeholder),
    Rule("Unknown Status", "status", lambda status: status == UNKNOWN_STATUS),
)
ORDER_RULES = (
    *PLACEHOLDER_RULES,
    Rule("invalid_status", "status", _is_invalid_status),
    *_build_column_rules("null_or_empty", NON_EMPTY_COLUMNS, is_blank),
    Rule("bad_email", "email", _is_invalid_email),
    *_build_column_rules("bad_numeric", AMOUNT_COLUMNS, _is_invalid_amount),
    Rule("bad_discount", "discount", _is_invalid_percentage),
)


def get_applicable_rules(
    df: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> list[Rule]:
    """Return only the rules whose column exists in ``df``."""
    columns = set(df.columns)
    return [rule for rule in rules if rule.column in columns]


def with_reasons(df: DataFrame, rules: Sequence[Rule] = ORDER_RULES) -> DataFrame:
    """Add ``reasons``: the labels of the violated rules in rule order, or null for a clean row."""
    violations = {rule.label: rule.fires() for rule in get_applicable_rules(df, rules)}
    return df.withColumn(REASONS, concat_matching_labels(violations, SEPARATOR))


def violates_any_rule(df: DataFrame, rules: Sequence[Rule] = ORDER_RULES) -> Column:
    """Check whether a row violates any rule. Cheaper than ``reasons``, as no labels are built."""
    has_violation = reduce(
        or_, (rule.fires() for rule in get_applicable_rules(df, rules)), F.lit(False)
    )
    return F.coalesce(has_violation, F.lit(False))


def is_clean() -> Column:
    """Check whether a row validated by :func:`with_reasons` has no violations."""
    return F.col(REASONS).isNull()


def violated_rule_labels() -> Column:
    """Return a validated row's violated rule labels as an array, or null for a clean row."""
    return F.split(REASONS, SEPARATOR)


def labels_by_column(rules: Sequence[Rule] = ORDER_RULES) -> dict[str, list[str]]:
    """Map each validated column to the labels of its rules."""
    labels: dict[str, list[str]] = {}
    for rule in rules:
        labels.setdefault(rule.column, []).append(rule.label)
    return labels
