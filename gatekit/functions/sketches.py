"""Compact sketches that can be merged across tasks and days."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)
