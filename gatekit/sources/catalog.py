"""Register stored tables under a catalog schema so they can be queried with SQL."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gatekit.functions.text import quote_identifier
from gatekit.sources import files
from gatekit.sources.table import Table


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {_sql_string_literal(location)}"
    )


def register(table: Table, schema: str, name: str) -> None:
    """Register an unpartitioned table's current version as ``schema.name``, with its comment."""
    spark = table.spark
    qualified_name = f"{quote_identifier(schema)}.{quote_identifier(name)}"
    paths = [path.removeprefix(f"{table.root}/") for path in table.paths()]
    if any("://" in path for path in paths):
        raise ValueError(
            f"{table.root} still reads adopted files; replace its content first"
        )
    path_glob = paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
    location = _sql_string_literal(f"{table.root}/{path_glob}")
    table_schema = table.read().schema
    if spark.catalog.tableExists(qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
        existing_columns = spark.table(qualified_name).columns
        if new_columns := [
            column for column in table_schema if column.name not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {qualified_name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
            )
    else:
        spark.sql(
            f"CREATE TABLE {qualified_name} ({table_schema.toDDL()}) USING parquet LOCATION {location}"
        )
    if comment := table.properties().get("comment"):
        spark.sql(
            f"COMMENT ON TABLE {qualified_name} IS {_sql_string_literal(comment)}"
        )


def unregister(spark: SparkSession, schema: str, name: str) -> None:
    """Undo :func:`register`, keeping the data files. Only external tables are dropped."""
    qualified_name = f"{quote_identifier(schema)}.{quote_identifier(name)}"
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {qualified_name}")


def drop_schema(spark: SparkSession, schema: str) -> None:
    """Drop a schema and its tables from the catalog. No job calls this automatically.

    Registered tables are external, so their files are kept. Raise ``ValueError`` if the schema has
    managed tables or files in its location, because dropping it would delete that data.
    """
    quoted_schema = quote_identifier(schema)
    if not spark.catalog.databaseExists(quoted_schema):
        return
    location = spark.catalog.getDatabase(quoted_schema).locationUri
    has_managed_tables = any(
        table.tableType == "MANAGED"
        for table in spark.catalog.listTables(quoted_schema)
    )
    if has_managed_tables or files.last_glob_match(spark, f"{location}/*"):
        raise ValueError(f"Schema {schema} owns files, which dropping it would delete")
    spark.sql(f"DROP SCHEMA {quoted_schema} CASCADE")
