"""Copy-on-write upserts, deletes and merges. Only files containing an affected key are rewritten.

This is cheap when a batch's keys fall in few files. Order ids increase over time and most changes
affect recent orders, so tables keyed by order id are range-partitioned by it.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.text import matches
from gatekit.operators.groups import Order, first_per_key, last_per_key
from gatekit.operators.joins import lookup
from gatekit.schema import KEY, ORDER_COLUMNS
from gatekit.settings import MAX_FILE_ROWS
from gatekit.sources.files import path_from_uri, to_metadata_uri
from gatekit.sources.scratch import staged_copy
from gatekit.sources.table import FILE_COLUMN, Table

_MIN_ROWS_PER_TASK = 10_000


def _id_sort_group(id_col: Column) -> Column:
    """Return the digit count of a numeric id, or a value below 1 for any other id.

    Among numeric ids with the same digit count, lexicographic order matches numeric order.
    """
    fallback_group = F.when(id_col < "1", -2).when(id_col < ":", -1).otherwise(0)
    return F.when(matches(id_col, "[1-9][0-9]{0,18}"), F.length(id_col)).otherwise(
        fallback_group
    )


def range_partition_by_id(
    rows: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort orders by numeric id, grouping other ids separately.

    Rows with a skewed id, such as null, are salted with a content hash to span several partitions.
    """
    order = _id_sort_group(F.col(KEY)), F.col(KEY)
    range_cols = *order, F.hash(
        *(column for column in ORDER_COLUMNS if column in rows.columns)
    )
    partitioned = (
        rows.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else rows.repartitionByRange(*range_cols)
    )
    return partitioned.sortWithinPartitions(*order)


class Keys:
    """The distinct keys in ``rows``, with statistics computed once for searching a table."""

    def __init__(self, rows: DataFrame, null_matches: bool = False):
        self.rows, self.null_matches = rows, null_matches

    def nearby(self) -> Column:
        """Build a predicate on the first key column for partition and row group pruning."""
        key = F.col(self.rows.columns[0])
        predicates = (
            key.between(stats["low"], stats["high"]) for stats in self._ranges
        )
        return reduce(
            or_, predicates, key.isNull() if self.null_matches else F.lit(False)
        )

    def ranges_to_write(self, affected_files: Collection[str]) -> int:
        """Return the number of output partitions.

        Uses one per replaced file to avoid creating small files, and more if there are many keys.
        """
        spark = self.rows.sparkSession
        key_count = sum(stats["keys"] for stats in self._ranges)
        target_file_rows = max(MAX_FILE_ROWS.get(spark) // 2, 1)
        min_tasks = min(
            key_count // _MIN_ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        return max(len(affected_files) + key_count // target_file_rows, min_tasks)

    @cached_property
    def _ranges(self) -> list[dict]:
        """Min, max and row count for the first key column.

        String keys get one range per id sort group, so a few outliers do not span all numeric ids.
        """
        (name, data_type), *_ = self.rows.dtypes
        grouped = self.rows.groupBy(
            [_id_sort_group(F.col(name))] if data_type == "string" else []
        )
        agg_exprs = (
            F.min(name).alias("low"),
            F.max(name).alias("high"),
            F.count("*").alias("keys"),
        )
        return grouped.agg(*agg_exprs).toArrow().to_pylist()


def find_matching_files(
    table: Table, keys: Keys, among: Column | None = None
) -> tuple[set[str], int]:
    """Return the table's files that contain any of ``keys``, and the number of matching rows.

    ``among`` optionally filters the rows to search. File paths are much longer than keys, so only
    their checksums go through the join. On a checksum collision both files are returned, which
    costs an extra rewrite but does not change any data.
    """
    if not table.exists():
        return set(), 0
    target_df = table.read(with_file=True)
    paths_by_checksum = defaultdict(set)
    for uri in target_df.inputFiles():
        paths_by_checksum[zlib.crc32(to_metadata_uri(uri).encode())].add(
            path_from_uri(uri)
        )
    pruned_df = target_df.where(keys.nearby())
    if among is not None:
        pruned_df = pruned_df.where(among)
    file_keys_df = pruned_df.select(
        F.crc32(FILE_COLUMN).alias(FILE_COLUMN), *keys.rows.columns
    )
    matched_df = lookup(
        file_keys_df, keys.rows, keys.rows.columns, "left_semi", keys.null_matches
    )
    counts = dict(matched_df.groupBy(FILE_COLUMN).count().collect())
    return set().union(*map(paths_by_checksum.pop, counts)), sum(counts.values())


def upsert_by_keys(
    table: Table, keys: DataFrame, rows: DataFrame, by_id: bool = False
) -> int:
    """Delete the rows matching the distinct ``keys`` and insert ``rows`` in a single write.

    Null keys never match. Creates the table if it does not exist. With ``by_id``, orders are
    partitioned by :func:`range_partition_by_id`. Returns the number of rows deleted.
    """
    incoming_keys = Keys(keys)
    affected_files, deleted_count = find_matching_files(table, incoming_keys)
    num_partitions = (
        incoming_keys.ranges_to_write(affected_files)
        if by_id and table.exists()
        else None
    )
    if affected_files:
        unmatched_df = lookup(
            table.read(affected_files), keys, keys.columns, "left_anti"
        )
        rows = unmatched_df.unionByName(rows, allowMissingColumns=True)
    table.rewrite(
        affected_files, range_partition_by_id(rows, num_partitions) if by_id else rows
    )
    return deleted_count


def delete_keys(table: Table, keys: DataFrame) -> int:
    """Delete the rows matching the distinct ``keys`` and return the number of rows deleted."""
    affected_files, deleted_count = find_matching_files(table, Keys(keys))
    if affected_files:
        table.rewrite(
            affected_files,
            lookup(table.read(affected_files), keys, keys.columns, "left_anti"),
        )
    return deleted_count


def merge_keep_first(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Order
) -> None:
    """Merge ``rows`` into the table, keeping the first row per key by ``order`` across all merges.

    Keys are compared null-safely. Merges are idempotent and can be applied in any order.
    """
    _merge_deduplicated(table, rows, keys, lambda df: first_per_key(df, keys, order))


def merge_keep_last(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Order
) -> None:
    """Like :func:`merge_keep_first`, but keep the last row per key by ``order``."""
    _merge_deduplicated(table, rows, keys, lambda df: last_per_key(df, keys, order))


def _merge_deduplicated(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> None:
    if not table.exists():
        table.append(deduplicate(rows))
        return
    with staged_copy(deduplicate(rows), "increment") as incoming_df:
        affected_files, _ = find_matching_files(
            table, Keys(incoming_df.select(*keys), null_matches=True)
        )
        # Range-partition by key so that later merges do not rewrite files of old orders.
        combined_df = (
            table.read(affected_files)
            .unionByName(incoming_df)
            .repartitionByRange(*keys)
        )
        table.rewrite(
            affected_files, deduplicate(combined_df) if affected_files else incoming_df
        )
