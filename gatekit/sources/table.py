"""Versioned tables with atomic commits.

Spark writes each change to a new directory, which is then committed by a small version file that
lists the table's paths. A job that fails before the commit leaves the table unchanged, and an
existing DataFrame keeps reading its original snapshot. Data files are immutable, and writes never
delete them. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatekit.errors import SchemaError
from gatekit.settings import MAX_FILE_ROWS
from gatekit.sources import files
from gatekit.sources.datasets import load, empty_dataframe
from gatekit.sources.formats import PARQUET, FileFormat
from gatekit.sources.scratch import scratch_folder

FILE_COLUMN = "_file"

# Data directories and version files created by this application, per table root, oldest first.
_made_here: defaultdict[str, list[str]] = defaultdict(list)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    paths: Sequence[str] = ()
    schema: Mapping[str, Any] = field(default_factory=StructType().jsonValue)
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    @property
    def has_columns(self) -> bool:
        return bool(self.schema["fields"])


class Table:
    """A versioned table stored under ``root``, created on first write.

    ``partition_by`` and ``cluster_by`` set the layout of a new table; an existing one keeps its
    own. Keyword arguments to a write are committed as table properties together with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._unwritten = _Version(partition_by=partition_by, cluster_by=cluster_by)
        self._format = file_format
        self._listed: dict[int, DataFrame] = {}
        self._known: _Version | None = None

    def exists(self) -> bool:
        """Check whether the table has been written and not dropped since."""
        return self._current().has_columns

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._current().number

    def properties(self) -> Mapping[str, Any]:
        """Return the table's properties, such as its comment."""
        return self._current().properties

    def paths(self) -> list[str]:
        """Return the absolute paths of the current version's directories and files."""
        return self._absolute(self._current().paths)

    def data_files(self) -> set[str]:
        """Return the current version's data files."""
        return _get_input_files(self.read()) if self.exists() else set()

    def unused_files(self) -> list[str]:
        """List files left by old versions and aborted writes, which only running jobs may need."""
        data_dir = f"{self.root}/data"
        if not files.exists(self.spark, data_dir):
            return []
        return sorted(
            _get_input_files(files.list_data_files(self.spark, data_dir))
            - self.data_files()
        )

    def describe_files(self, paths: Sequence[str]) -> DataFrame:
        """Return the ``path`` and ``length`` of the given table files, active or unused."""
        return self.spark.read.load(list(paths), "binaryFile").select("path", "length")

    def count_rows(self, paths: Sequence[str]) -> int:
        """Count the rows in the given table files, active or unused."""
        reader = self._format.reader(self.spark).schema("_any string")
        return reader.load(list(paths)).count() if paths else 0

    def stored_bytes(self) -> int:
        """Return the total size in bytes of all files under the table root."""
        return files.total_bytes(self.spark, self.root)

    def free_unused(self) -> None:
        """Vacuum the superseded versions and unused files created by this application.

        DataFrames of earlier versions can no longer be read afterwards. Adopted files and files
        written by other applications are never deleted.
        """
        active_paths = {self._version_path(self.version()), *self.paths()}
        unused_files = self.unused_files()
        retained_paths = []
        for path in _made_here[self.root]:
            if path in active_paths:
                retained_paths.append(path)
            elif any(file.startswith(f"{path}/") for file in active_paths):
                retained_paths.append(path)
                self._remove(
                    file for file in unused_files if file.startswith(f"{path}/")
                )
            else:
                self._remove([path])
        _made_here[self.root] = retained_paths

    def read(
        self, file_paths: Collection[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the table, or only ``file_paths``. ``with_file`` adds each row's source file URI."""
        version = self._current()
        if not version.has_columns:
            raise FileNotFoundError(f"No table at {self.root}")
        schema = StructType.fromJson(version.schema)
        paths = (
            self._absolute(version.paths) if file_paths is None else sorted(file_paths)
        )
        if not paths:
            return empty_dataframe(
                self.spark, schema.add(FILE_COLUMN, "string") if with_file else schema
            )
        rows = (
            self._whole(version) if file_paths is None else self._scan(version, paths)
        )
        if with_file:
            rows = rows.withColumn(
                FILE_COLUMN, rows.metadataColumn("_metadata")["file_path"]
            )
        return rows.drop("_write") if version.partition_by else rows

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append rows. New columns are merged into the schema and read as null in existing rows."""
        self.rewrite((), rows, **properties)

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        base_version = self._current()
        self._publish(
            base_version, [self._write(base_version, rows)], rows.schema, properties
        )

    def rewrite(
        self, old_files: Collection[str], rows: DataFrame, **properties: Any
    ) -> None:
        """Atomically replace the data in ``old_files`` with ``rows``."""
        base_version = self._current()
        schema = _merge_schemas(StructType.fromJson(base_version.schema), rows.schema)
        retained_paths = self._paths_without(base_version, set(old_files))
        self._publish(
            base_version,
            [*retained_paths, self._write(base_version, rows)],
            schema,
            properties,
        )

    def adopt(self, source_df: DataFrame) -> Table:
        """Initialize the table from ``source_df``'s unpartitioned files without copying them."""
        self._publish(
            _Version(), sorted(_get_input_files(source_df)), source_df.schema, {}
        )
        return self

    def drop(self) -> None:
        """Mark the table as dropped. Its files become unused but are not deleted."""
        if self.exists():
            self._publish(replace(self._current(), properties={}), [], StructType(), {})

    def _current(self) -> _Version:
        """Return the latest version, listing version files only if the cache is empty or stale."""

        def version_exists(number: int) -> bool:
            return files.exists(self.spark, self._version_path(number))

        if (
            (cached := self._known)
            and not version_exists(cached.number + 1)
            and version_exists(cached.number)
        ):
            return cached
        path = files.last_glob_match(self.spark, f"{self.root}/versions/*.json")
        if path is None:
            return self._unwritten
        self._known = _Version(**json.loads(files.read_text(self.spark, path)))
        return self._known

    def _version_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def _remove(self, paths: Iterable[str]) -> None:
        for path in paths:
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)

    def _scan(self, version: _Version, paths: list[str]) -> DataFrame:
        reader = self._format.reader(self.spark).schema(
            StructType.fromJson(version.schema)
        )
        if version.partition_by:
            reader = reader.option("basePath", f"{self.root}/data")
        return reader.load(paths)

    def _whole(self, version: _Version) -> DataFrame:
        """Read all rows of a version, reusing the DataFrame so its files are listed only once."""
        rows = self._listed.get(version.number)
        if rows is None:
            rows = self._scan(version, self._absolute(version.paths))
            self._listed = {version.number: rows}
        return rows

    def _absolute(self, paths: Sequence[str]) -> list[str]:
        return [path if "://" in path else f"{self.root}/{path}" for path in paths]

    def _paths_without(self, base_version: _Version, old_files: set[str]) -> list[str]:
        paths = set(self._absolute(base_version.paths))
        if not old_files:
            return sorted(paths)
        active_files = self.data_files()
        if not old_files <= active_files:
            raise FileExistsError(
                f"{self.root} was changed by another job in the meantime"
            )

        def get_write_dir(file: str) -> str:
            return file.rsplit("/", len(base_version.partition_by) + 1)[0]

        affected_dirs = paths & set(map(get_write_dir, old_files))
        sibling_files = {
            file for file in active_files if get_write_dir(file) in affected_dirs
        }
        return sorted((paths | sibling_files) - affected_dirs - old_files)

    def _write(self, base_version: _Version, rows: DataFrame) -> str:
        write_dir = f"{self.root}/data/_write=w{uuid.uuid4().hex}"
        if base_version.cluster_by:
            rows = rows.sortWithinPartitions(
                *base_version.partition_by, *base_version.cluster_by
            )
        _made_here[self.root].append(write_dir)
        writer = self._format.writer(rows).partitionBy(*base_version.partition_by)
        writer.option("maxRecordsPerFile", MAX_FILE_ROWS.get(self.spark)).save(
            write_dir
        )
        return write_dir

    def _publish(
        self,
        base_version: _Version,
        paths: list[str],
        schema: StructType,
        properties: Mapping[str, Any],
    ) -> None:
        version = replace(
            base_version,
            number=base_version.number + 1,
            paths=[path.removeprefix(f"{self.root}/") for path in paths],
            schema=schema.toNullable().jsonValue(),
            properties={**base_version.properties, **properties},
        )
        path = self._version_path(version.number)
        files.write_text_atomically(self.spark, path, json.dumps(asdict(version)))
        _made_here[self.root].append(path)
        self._known = version


def _get_input_files(df: DataFrame) -> set[str]:
    return set(map(files.path_from_uri, df.inputFiles()))


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_types = {
        column.name: column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        if (
            column.name in existing_types
            and existing_types[column.name] != column.dataType.simpleString()
        ):
            raise SchemaError(
                f"{column.name} is stored as {existing_types[column.name]}, "
                f"not {column.dataType.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing_types),
        ]
    )


def scratch_table(spark: SparkSession, label: str) -> Table:
    """Return a new table in shared scratch space."""
    return Table(spark, scratch_folder(spark, label))


def working_copy(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Shallow-clone a dataset table into scratch space, leaving the source files unchanged."""
    return scratch_table(spark, name).adopt(load(spark, data_dir, name))
