"""Ordered window functions that stay parallel under key skew.

A standard window sorts all rows of a key in one task. :class:`Timeline` first detects keys with too
many rows for that. Non-skewed keys use the standard window. Skewed keys are range-partitioned into
consecutive slices that are processed in parallel, and only a few rows per slice are shuffled to
resolve values across slice boundaries. Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatekit.operators.groups import Order, first_per_key
from gatekit.operators.joins import lookup
from gatekit.operators.reshape import alias_columns
from gatekit.settings import MAX_GROUP_ROWS
from gatekit.sources.scratch import materialize

_SAMPLE_ROWS_AT_LIMIT = 100
_SLICE = "_slice"

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` (nulls first) within each group of ``keys``."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``, which must be unique on ``keys`` and ``order``.

        Skew detection is skipped if ``row_count`` is given and too small for any key to be skewed.
        """
        if row_count is not None and row_count <= MAX_GROUP_ROWS.get(df.sparkSession):
            return cls(keys, order, df)
        # Unlike rand(), a hash filter is pushed down through an upstream aggregation into the scan.
        ordinary, skewed = _split_skewed_keys(
            df, keys, lot=F.hash(*keys, *order) / 2**32 + 0.5
        )
        return cls(
            keys,
            order,
            ordinary,
            None if skewed is None else _materialize_slices(skewed, keys, order),
        )

    @classmethod
    def of_distinct(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prefer: Order = (),
    ) -> Timeline:
        """Build a timeline deduplicated on ``keys`` and ``order``, keeping the first by ``prefer``.

        For non-skewed keys, deduplication shares its shuffle and sort with downstream windows.
        """

        def deduplicate(subset_df: DataFrame) -> DataFrame:
            return first_per_key(subset_df, [*keys, *order], prefer or order)

        ordinary, skewed = _split_skewed_keys(df, keys, lot=F.rand(0))
        sliced = (
            None
            if skewed is None
            else _materialize_slices(deduplicate(skewed), keys, order)
        )
        return cls(keys, order, deduplicate(ordinary.repartition(*keys)), sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> Timeline:
        """Filter rows by ``condition``; subsequent windows see only the remaining rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns that depend only on the current row."""
        sliced = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(self, ordinary=self.ordinary.withColumns(columns), sliced=sliced)

    def with_previous(self, **values: Column) -> Timeline:
        """Add each value from the previous row (``lag``); null in a group's first row."""
        return self.with_neighbours(
            lambda window: {
                name: F.lag(value).over(window) for name, value in values.items()
            }
        )

    def with_next(self, **values: Column) -> Timeline:
        """Add each value from the next row (``lead``); null in a group's last row."""
        return self.with_neighbours(
            lambda window: {
                name: F.lead(value).over(window) for name, value in values.items()
            }
        )

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        reach: int = 1,
    ) -> Timeline:
        """Add new window columns that read at most ``reach`` preceding or following rows."""
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(dict(build_columns(key_window)))
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

        def is_near_boundary(offset: int) -> Column:
            before, after = (
                shift(_SLICE, offset).over(slice_window) for shift in (F.lag, F.lead)
            )
            return before.isNull() | after.isNull()

        flagged_df = self.sliced.withColumns(
            {"_edge": is_near_boundary(reach), "_seen": is_near_boundary(2 * reach)}
        )
        interior_df = flagged_df.withColumns(dict(build_columns(slice_window))).where(
            ~F.col("_edge")
        )
        boundary_df = (
            flagged_df.where("_seen")
            .withColumns(dict(build_columns(key_window)))
            .where("_edge")
        )
        sliced = interior_df.unionByName(boundary_df).drop("_edge", "_seen")
        return replace(self, ordinary=ordinary, sliced=materialize(sliced, "slices"))

    def with_earlier(self, **aggregations: tuple[Aggregate, Column]) -> Timeline:
        """Add a cumulative ``F.sum``, ``F.min`` or ``F.max`` over the group's preceding rows.

        The current row is excluded, so the first row of a group gets null.
        """
        values = {name: value for name, (_, value) in aggregations.items()}
        agg_exprs = {
            name: agg_fn(F.col(name)) for name, (agg_fn, _) in aggregations.items()
        }

        def accumulate(
            df: DataFrame, keys: Sequence[str], order: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*keys).orderBy(*order)
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumns(
                {name: expr.over(preceding) for name, expr in agg_exprs.items()}
            )

        ordinary = accumulate(self.ordinary.withColumns(values), self.keys, self.order)
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        # Prepend a seed row to each slice that holds the aggregate of all preceding slices.
        slice_keys = [*self.keys, _SLICE]
        values_df = self.sliced.withColumns({**values, "_real": F.lit(True)})
        slice_totals = values_df.groupBy(*slice_keys).agg(*alias_columns(agg_exprs))
        seed_rows = accumulate(slice_totals, self.keys, [_SLICE]).withColumn(
            "_real", F.lit(False)
        )
        seeded_df = values_df.unionByName(seed_rows, allowMissingColumns=True)
        sliced = (
            accumulate(seeded_df, slice_keys, ["_real", *self.order])
            .where("_real")
            .drop("_real")
        )
        return replace(self, ordinary=ordinary, sliced=materialize(sliced, "slices"))


def _split_skewed_keys(
    df: DataFrame, keys: Sequence[str], lot: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with non-skewed keys and rows with skewed keys (None if no skew).

    Group sizes are estimated from the rows whose ``lot``, a value between 0 and 1, is below the
    sample rate. The estimate affects only the query plan, never the result.
    """
    max_rows = MAX_GROUP_ROWS.get(df.sparkSession)
    sample_rate = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_rows)
    sample_counts = (
        df.where(lot < sample_rate).groupBy(*keys).agg(F.count("*").alias("_probed"))
    )
    skewed_keys = sample_counts.where(F.col("_probed") > max_rows * sample_rate).drop(
        "_probed"
    )
    if skewed_keys.isEmpty():
        return df, None
    if not keys:
        return df.limit(0), df
    skewed_keys = materialize(skewed_keys, "long-keys")
    return (
        lookup(df, skewed_keys, keys, "left_anti", null_matches=True),
        lookup(df, skewed_keys, keys, "left_semi", null_matches=True),
    )


def _materialize_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into slices and materialize them to keep their boundaries stable."""
    sliced = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, F.spark_partition_id()
    )
    return materialize(sliced, "slices")
