"""Audit ledger of the outcome of every ingested record, so that none is silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.ingest.records import parse_orders
from gatekit.operators.joins import lookup
from gatekit.quality.gate import THRESHOLD, verdict_columns
from gatekit.quality.rules import REASONS, is_clean, with_reasons
from gatekit.schema import KEY
from gatekit.sources.scratch import materialize

_POSITION_COLUMNS = ("file_id", "record_no", "first_line", "last_line")


def build_record_ledger(
    records: DataFrame, headers: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Label each record with its outcome (``fate``), given each file's header validation result.

    The outcome is the first match among ``header``, ``empty``, ``schema_failed``, ``damaged``
    (malformed quoting), ``duplicate`` (of record ``kept_record_no`` in the same file), ``invalid``
    (see its ``reasons``), ``gate_failed`` and ``accepted``. Malformed records are excluded from
    deduplication but count as invalid in the file's quality score.
    """
    skip_reason = (
        F.when(F.col("record_no") == 0, "header")
        .when(F.col("record_text") == "", "empty")
        .when(~F.col("passed"), "schema_failed")
        .when(F.col("broken_quoting"), "damaged")
    )
    skipped = lookup(records, headers.select("file_id", "passed"), ["file_id"], "inner")
    skipped = skipped.select(*_POSITION_COLUMNS, skip_reason.alias("fate")).dropna(
        subset="fate"
    )

    parsable = records.where(~F.col("broken_quoting"))
    orders = with_reasons(
        parse_orders(parsable, headers.where("passed"), carried=_POSITION_COLUMNS[2:])
    )
    orders = materialize(
        orders.select(*_POSITION_COLUMNS, KEY, REASONS), "checked-records"
    )
    first_records = orders.groupBy(KEY, "file_id").agg(
        F.min("record_no").alias("first"),
        F.min_by(is_clean(), "record_no").alias("clean"),
    )
    first_records = materialize(first_records, "first-records")

    malformed = skipped.where("fate = 'damaged'").select("file_id", F.lit(False))
    records_by_file = (
        first_records.select("file_id", "clean").union(malformed).groupBy("file_id")
    )
    gate_results = records_by_file.agg(
        F.count("*").alias("total_rows"),
        F.count_if(~F.col("clean")).alias("invalid_rows"),
    ).select("file_id", verdict_columns(threshold)["passed"].alias("passed"))

    is_duplicate = F.col("record_no") > F.col("first")
    outcome = (
        F.when(is_duplicate, "duplicate")
        .when(~is_clean(), "invalid")
        .when(~F.col("passed"), "gate_failed")
        .otherwise("accepted")
    )
    classified = lookup(
        orders, first_records, [KEY, "file_id"], "inner", null_matches=True
    )
    classified = lookup(classified, gate_results, ["file_id"], "inner").select(
        *_POSITION_COLUMNS,
        outcome.alias("fate"),
        KEY,
        F.when(is_duplicate, F.col("first")).alias("kept_record_no"),
        F.when(~is_duplicate, F.col(REASONS)).alias(REASONS),
    )
    return classified.unionByName(skipped, allowMissingColumns=True)
