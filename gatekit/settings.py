"""Tuning options, read from the Spark session, that control how work is split across tasks."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer option in the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the option's value in this session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is sorted across multiple tasks instead of one.
MAX_GROUP_ROWS = IntSetting("spark.gatekit.maxGroupRows", 500_000)
# Maximum rows per data file, which limits how much is rewritten when a single key changes.
MAX_FILE_ROWS = IntSetting("spark.gatekit.maxFileRows", 2_000_000)
# Maximum bytes per trigger for file streams, so a backlog is processed incrementally.
MAX_INCREMENT_BYTES = IntSetting("spark.gatekit.maxIncrementBytes", 256 * 2**30)
