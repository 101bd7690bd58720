"""Intermediate results, written to the shared folder named by ``spark.checkpoint.dir``.

A written table outlives lost executors, can be read column by column, and tells the planner its
true size, so that Spark broadcasts it only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession

from gatekit.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatekit-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the application or scratch scope exits."""
    folder = f"{_shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context when it exits, even on error."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _delete_scratch_folder(spark, folder)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _write_and_reload(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to scratch space once and read them back, truncating their lineage."""
    return _write_and_reload(
        rows, scratch_folder(rows.sparkSession, label), partition_by
    )


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, Row]:
    """:func:`materialize` a small DataFrame of batches, files or blocks and aggregate its metrics.

    At this size a single task is faster than a shuffle. An ``Observation`` would avoid the extra
    job, but in Spark 4.1 it makes the session non-serializable, which breaks fitted ML models.
    """
    materialized_df = materialize(rows, label)
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialized_df, materialized_df.coalesce(1).agg(*agg_exprs).first()


@contextmanager
def staged_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the context exits, even on error."""
    folder = scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_reload(rows, folder)
    finally:
        _delete_scratch_folder(rows.sparkSession, folder)
