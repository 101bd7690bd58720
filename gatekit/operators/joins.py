"""Joins for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, allowing skew join optimization.

    Spark broadcasts the lookup table if its runtime size allows. Otherwise adaptive query execution
    splits skewed partitions, unless the join shares its shuffle with an upstream or downstream
    aggregation. Joining on computed copies of the keys forces a separate shuffle for the join.
    """
    join_keys = {f"_lookup_{key}": F.greatest(key, key) for key in keys}
    join_conditions = [
        key_expr.eqNullSafe(F.col(name)) if null_matches else key_expr == F.col(name)
        for name, key_expr in join_keys.items()
    ]
    return df.join(
        lookup_df.withColumns(join_keys).drop(*keys), join_conditions, how
    ).drop(*join_keys)
