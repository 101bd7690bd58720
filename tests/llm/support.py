"""Helpers for building small test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ne ti lo mu ker san dov pli gar".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_metadata block bucket copies count digest host kept label locator node payload rank row "
    "row_key score shard size training weight"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def sentences(seed: int, lines: int = 4) -> str:
    """Generate lines of capitalized, punctuated synthetic sentences that resemble clean prose."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    def make_sentence() -> str:
        return (
            " ".join(make_word() for _ in range(rng.randint(5, 14))).capitalize() + "."
        )

    return "\n".join(" ".join(make_sentence() for _ in range(3)) for _ in range(lines))


def junk(seed: int, lines: int = 4) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    text = sentences(seed, lines)
    corrupted = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", "$$$ "),
        text.replace(" ", " | "),
    )
    return corrupted[seed % 3]


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÀB àb\xa0Àb \x00 \x1f İ 日本語 😀 x"),
    (6, "a repeated row"),
    (6, "a repeated row"),
    (None, "a row without an id"),
    (None, "another row that has no id"),
    (-(2**63), random_text(1, 40_000, 300)),
]


def arrow_table(rows, schema_ddl: str) -> pa.Table:
    """Build an Arrow table with the given DDL schema from tuples."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema_ddl: str) -> DataFrame:
    """Build a DataFrame with the given DDL schema from tuples."""
    return spark.createDataFrame(arrow_table(rows, schema_ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and not use."""
    return df.withColumns(
        {name: F.lit("other") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def documents(
    spark, rows, schema_ddl: str = DOCUMENT_SCHEMA, num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from the rows and add conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, schema_ddl).repartition(num_partitions)
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def run_duckdb_query(sql: str, **tables) -> list[tuple]:
    """Run a DuckDB query over the named Arrow tables or Parquet files and return sorted rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            is_file = isinstance(table, Path)
            connection.register(
                name, connection.read_parquet(str(table)) if is_file else table
            )
        return sort_rows(connection.execute(sql).fetchall())
