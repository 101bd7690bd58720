"""Column expressions for documents, and helpers to apply operator results to document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.operators.groups import first_per_key


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is null or hashes to the first of ``num_folds`` stable folds."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def row_key(*content_columns: str) -> Column:
    """Build a key from id and content hash to distinguish documents with null or duplicate ids."""
    return F.concat_ws(":", "doc_id", F.xxhash64(*content_columns)).alias("row_key")


def replicate_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by the total ``copies`` for its ``row_key`` in ``copy_counts``.

    Rows that share a key are treated as the same document and deduplicated first.
    """
    totals = (
        copy_counts.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 0")
    )
    matched = docs.select(key, F.struct("*").alias("row")).join(totals, "row_key")
    deduplicated = first_per_key(matched, ["row_key"], ["row_key"])
    return deduplicated.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
