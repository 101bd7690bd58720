"""Validation diagnostics: failure counts, frequent invalid values and samples for each rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import count_rows
from gatekit.operators.groups import top_per_key, top_with_share
from gatekit.quality.rules import (
    ORDER_RULES,
    REASONS,
    Rule,
    get_applicable_rules,
    violated_rule_labels,
    labels_by_column,
    with_reasons,
)
from gatekit.schema import KEY
from gatekit.sources.scratch import materialize


def rule_breakdown(validated: DataFrame, weight: str | None = None) -> DataFrame:
    """Count, per batch and label, the rows that violate the rule and those that violate only it.

    For pre-aggregated input, ``weight`` names the row count column.
    """
    return (
        validated.withColumn("label", F.explode(violated_rule_labels()))
        .groupBy("batch_id", "label")
        .agg(
            count_rows(weight).alias("failing_rows"),
            count_rows(weight, F.col(REASONS) == F.col("label")).alias("sole_rows"),
        )
    )


def find_violations(feed: DataFrame, rules: Sequence[Rule] = ORDER_RULES) -> DataFrame:
    """Return one row per feed row and violated rule, with the invalid value as ``bad_value``."""
    bad_value = F.coalesce(
        *(
            F.when(F.col("label").isin(labels), F.col(column))
            for column, labels in labels_by_column(
                get_applicable_rules(feed, rules)
            ).items()
        )
    )
    return (
        with_reasons(feed, rules)
        .withColumn("label", F.explode(violated_rule_labels()))
        .select("row_id", "batch_id", KEY, "label", bad_value.alias("bad_value"))
    )


def top_offending_values(feed: DataFrame, limit: int = 5) -> DataFrame:
    """Return each rule's most frequent invalid values, with their share of its violations."""
    counts = (
        find_violations(feed)
        .groupBy("label", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_id").alias("batch_count"),
        )
    )
    top_df = top_with_share(
        materialize(counts, "bad-values"),
        "label",
        "row_count",
        "bad_value",
        limit,
        "value_rank",
    )
    return top_df.select(
        "label", "value_rank", "bad_value", "row_count", "batch_count", "share"
    )


def review_sample(feed: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of the rows that violate each rule.

    Selects the rows with the lowest seeded hash, so the sample is deterministic regardless of
    partitioning, file layout or task retries.
    """
    violations = materialize(
        find_violations(feed).select("label", "row_id", KEY), "offenders"
    )
    sample_hash = F.xxhash64(F.lit(seed), "label", "row_id")
    sample = top_per_key(
        violations, ["label"], [sample_hash, "row_id"], size, "pick_no"
    )
    counts = violations.groupBy("label").agg(F.count("*").alias("label_rows"))
    return sample.join(counts, "label").select(
        "label", "pick_no", "label_rows", "row_id", KEY
    )
