"""The quality gate: a batch is loaded only if its percentage of valid rows meets a threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.functions.numbers import count_rows, order_number, percent_of
from gatekit.ingest.feed import dedupe, dedupe_with_counts
from gatekit.operators.joins import lookup
from gatekit.operators.reshape import alias_columns
from gatekit.quality.rules import (
    ORDER_RULES,
    REASONS,
    Rule,
    get_applicable_rules,
    is_clean,
    with_reasons,
)
from gatekit.schema import EXTRAS, KEY, ORDER_COLUMNS
from gatekit.sources.datasets import load
from gatekit.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = 80.0
# Failure reason for a malformed record that cannot be parsed into fields.
BROKEN_QUOTING = "broken_quoting"
# Column holding the number of validated rows that each pre-aggregated row represents.
TALLIED_ROWS = "tallied_rows"


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` if the threshold is not between 0 and 100."""
    if not 0 <= threshold <= 100:
        raise ValueError(f"The threshold must lie between 0 and 100, not {threshold}")


def verdict_columns(threshold: float = THRESHOLD) -> dict[str, Column]:
    """Build the ``clean_rows``, ``quality_score`` and ``passed`` column expressions.

    Requires ``total_rows`` and ``invalid_rows``. The threshold applies to the unrounded score, so
    79.96 is reported as 80.0 but fails a threshold of 80. An empty batch fails.
    """
    validate_threshold(threshold)
    total = F.col("total_rows")
    valid_count = total - F.col("invalid_rows")
    return {
        "clean_rows": valid_count,
        "quality_score": F.coalesce(percent_of(valid_count, total), F.lit(0.0)),
        "passed": F.coalesce(
            F.try_divide(valid_count * 100, total) >= threshold, F.lit(False)
        ),
    }


def quality_report(
    df: DataFrame, threshold: float = THRESHOLD, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Score ``df`` as a single batch; return one row with a map of failure counts by rule label."""
    rules = get_applicable_rules(df, rules)
    failure_counts = F.map_from_arrays(
        F.array(*(F.lit(rule.label) for rule in rules)).cast("array<string>"),
        F.array(*(F.count_if(rule.fires()) for rule in rules)).cast("array<bigint>"),
    )
    totals = with_reasons(df, rules).agg(
        F.count("*").alias("total_rows"),
        F.count(REASONS).alias("invalid_rows"),
        F.map_filter(failure_counts, lambda _, count: count > 0).alias("breakdown"),
    )
    return totals.withColumns(verdict_columns(threshold))


def check_feed(feed: DataFrame, rules: Sequence[Rule] = ORDER_RULES) -> DataFrame:
    """Deduplicate and validate the feed, adding each row's failure ``reasons``."""
    return with_reasons(dedupe(feed), rules)


def union_damaged_records(validated: DataFrame, damaged: DataFrame | None) -> DataFrame:
    """Append malformed records as invalid rows. Each is counted despite having no order id."""
    if damaged is None:
        return validated
    invalid = damaged.withColumn(REASONS, F.lit(BROKEN_QUOTING))
    return validated.unionByName(invalid, allowMissingColumns=True)


def is_damaged() -> Column:
    """Return whether a validated row represents a malformed record."""
    return F.col(REASONS).eqNullSafe(BROKEN_QUOTING)


def extra_columns(df: DataFrame) -> list[str]:
    """Return the select expressions that flatten the extras struct, if ``df`` has one."""
    return [f"{EXTRAS}.*"] if EXTRAS in df.columns else []


def check_keys(feed: DataFrame, rules: Sequence[Rule] = ORDER_RULES) -> DataFrame:
    """Like :func:`check_feed`, but add ``copies`` and drop order details before the shuffle."""
    return dedupe_with_counts(
        with_reasons(feed, rules).select("row_id", "batch_id", KEY, REASONS)
    )


def check_invalid(feed: DataFrame, rules: Sequence[Rule] = ORDER_RULES) -> DataFrame:
    """Return the invalid rows of :func:`check_feed`. For valid rows, only keys are shuffled."""
    id_columns = ("row_id", "batch_id", KEY)
    details = F.struct(*(column for column in feed.columns if column not in id_columns))
    validated = with_reasons(feed, rules)
    pruned = validated.select(
        *id_columns, F.when(~is_clean(), details).alias("details"), REASONS
    )
    return dedupe(pruned).where(~is_clean()).select(*id_columns, "details.*", REASONS)


def aggregate_row_counts(validated: DataFrame) -> DataFrame:
    """Compute the row count and ``highest`` order number per batch, status and failure reasons."""
    return validated.groupBy("batch_id", "status", REASONS).agg(
        F.count("*").alias(TALLIED_ROWS),
        F.max(order_number(F.col(KEY))).alias("highest"),
    )


def score_batches(
    batches: DataFrame,
    validated: DataFrame,
    threshold: float = THRESHOLD,
    weight_column: str | None = None,
    **extra_counts: Column,
) -> DataFrame:
    """Return every batch in ``batches`` with its row counts, quality score and pass/fail result.

    For pre-aggregated input, ``weight_column`` names the row count column.
    """
    total = count_rows(weight_column)
    invalid_count = count_rows(weight_column, ~is_clean())
    count_exprs = {**extra_counts, "total_rows": total, "invalid_rows": invalid_count}
    batch_counts = validated.groupBy("batch_id").agg(*alias_columns(count_exprs))
    batch_stats = batches.join(batch_counts, "batch_id", "left").fillna(
        0, list(count_exprs)
    )
    return batch_stats.withColumns(verdict_columns(threshold))


@dataclass(frozen=True)
class QualityGate:
    """Gate output for a feed: validated rows (``checked``) and per-batch results (``verdicts``).

    ``passed`` is the number of passing batches, and ``first_passed`` is the lowest of their ids.
    ``tallies`` is the materialized output of :func:`aggregate_row_counts`, if requested.
    """

    checked: DataFrame
    verdicts: DataFrame
    passed: int
    first_passed: int | None
    tallies: DataFrame | None = None

    @classmethod
    def apply(
        cls,
        batches: DataFrame,
        feed: DataFrame,
        threshold: float = THRESHOLD,
        rules: Sequence[Rule] = ORDER_RULES,
        damaged: DataFrame | None = None,
        tallied: bool = False,
    ) -> QualityGate:
        """Deduplicate, validate and score the feed once, materializing the results for reuse.

        ``batches`` has one row per batch, with ``batch_id``, ``run_id`` and ``received_at``.
        If ``tallied`` is set, the scoring pass also stores row counts in ``tallies`` for reporting.
        """
        validated = materialize(
            union_damaged_records(check_feed(feed, rules), damaged), "checked"
        )
        counts = (
            materialize(aggregate_row_counts(validated), "tallies") if tallied else None
        )
        return cls.of_checked(batches, validated, threshold, counts)

    @classmethod
    def of_checked(
        cls,
        batches: DataFrame,
        validated: DataFrame,
        threshold: float = THRESHOLD,
        counts: DataFrame | None = None,
    ) -> QualityGate:
        """Score the given batches from rows that are already validated and materialized."""
        input_df, weight_column = (
            (validated, None) if counts is None else (counts, TALLIED_ROWS)
        )
        verdicts, metrics = materialize_with_metrics(
            score_batches(batches, input_df, threshold, weight_column),
            "verdicts",
            passed=F.count_if("passed"),
            first_passed=F.min(F.when(F.col("passed"), F.col("batch_id"))),
        )
        return cls(validated, verdicts, metrics.passed, metrics.first_passed, counts)

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str) -> QualityGate:
        """Apply the quality gate to the batches in a dataset directory."""
        return cls.apply(
            load(spark, data_dir, "feed_batches"), load(spark, data_dir, "order_feed")
        )

    def passing(self) -> DataFrame:
        """Return the results for the batches that passed."""
        return self.verdicts.where("passed")

    def accepted(self) -> DataFrame:
        """Return valid rows of passing batches, with the run id and arrival time as load time."""
        df = lookup(
            self.checked.where(is_clean()), self.passing(), ["batch_id"], "inner"
        )
        loaded_at = F.col("received_at").alias("loaded_at")
        return df.select(
            "batch_id", *ORDER_COLUMNS, "run_id", loaded_at, *extra_columns(df)
        )
