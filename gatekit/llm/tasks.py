"""Helpers for running Python on bounded-size Arrow batches and materializing results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from pathlib import Path
from typing import Any
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatekit.llm.arrays import iter_batch_slices, whole
from gatekit.sources import files
from gatekit.sources.scratch import materialize, scratch_folder

Columns = Mapping[str, Any]

# Bytes of text a task processes at a time, unless a single row is larger.
SLICE_BYTES = 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path for use in a task."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it may yield any number of column mappings."""
    to_table = _result_builder(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices holding about ``limit`` bytes of the ``sized_by`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch[sized_by], limit):
                yield func(batch[row_slice])

    return map_partitions(df, process_batches, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Like :func:`map_slices`, but as a column expression with one result per input value."""
    _distribute_library(SparkSession.active())

    def run(values: pa.Array) -> pa.Array:
        values = whole(values)
        return pa.concat_arrays(
            [
                func(values[row_slice])
                for row_slice in iter_batch_slices(values, SLICE_BYTES)
            ]
        )

    return F.arrow_udf(run, result_type)(column)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    to_table = _result_builder(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(lambda group: to_table(func(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``keys``."""
    to_table = _result_builder(left.sparkSession, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: to_table(func(left_group, right_group)), schema
    )


def _result_builder(spark: SparkSession, schema: str) -> Callable[[Columns], pa.Table]:
    _distribute_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(dict(columns), schema=arrow_schema)


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors so they don't need it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = (
        f"{scratch_folder(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(buffer.getvalue())
    spark.sparkContext.addPyFile(files.to_absolute_uri(spark, path))
    _contexts_with_library.add(spark.sparkContext)
