"""Split CSV text into raw records with consistent rules, parallelising within large files.

Lines are numbered from 1 and end at CRLF, LF or a lone CR. A record ends at the first line ending
outside quotes, with no length limit. If a misplaced quote or EOF comes first, only its first line
is emitted as a record, flagged with ``broken_quoting``, and parsing resumes at the next line.

Whether a line starts a record thus depends on the preceding lines, which is why Spark's CSV reader
reads a multiline file in one task. Here each line is classified independently. Only the numbers of
lines whose quotes could end a field are sorted, and only multiline records are aggregated.
"""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gatekit.functions.csv_text import (
    FIELD,
    QUOTED_TEXT,
    drop_byte_order_mark,
    is_record,
)
from gatekit.functions.text import matches
from gatekit.ingest.records import parse_orders
from gatekit.operators.joins import lookup
from gatekit.operators.timeline import Timeline
from gatekit.sources import files
from gatekit.sources.datasets import (
    create_file_list_df,
    empty_dataframe,
    source_file_uri,
    with_file_metadata,
)
from gatekit.sources.scratch import materialize, materialize_with_metrics

RAW_RECORD_SCHEMA = (
    "file_id bigint, record_no bigint, first_line bigint, last_line bigint, record_text string, "
    "broken_quoting boolean"
)

_LINE_PATTERN = r"([^\r\n]*+(?:\r\n?+|\n))"
_LINE_SPLIT_PATTERN = r"(?<=\n)|(?<=\r)(?!\n)"


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw CSV records, using each file's 1-based index in ``paths`` as its ``file_id``.

    ``record_no`` is 0 for the header and increases with the line number; use
    :func:`renumber_records` to make it consecutive. A missing file yields no records.
    """
    uris = [files.to_absolute_uri(spark, path) for path in paths]
    with ThreadPoolExecutor() as pool:
        exists_flags = list(pool.map(partial(files.exists, spark), paths))
    return read_records_from_uris(
        spark,
        uris,
        skipped=(uri for uri, exists in zip(uris, exists_flags) if not exists),
    )


def read_records_from_uris(
    spark: SparkSession, uris: Sequence[str], skipped: Iterable[str] = ()
) -> DataFrame:
    """Read records like :func:`read_records` from listed URIs, without opening ``skipped`` ones.

    Files are split across tasks at line feeds and are read only once.
    """
    paths = sorted(map(files.path_from_uri, set(uris).difference(skipped)))
    if not paths:
        return empty_dataframe(spark, RAW_RECORD_SCHEMA)
    terminated = F.concat("value", F.lit("\n"))
    split_lines = F.when(
        terminated.contains("\r"),
        F.regexp_extract_all(terminated, F.lit(_LINE_PATTERN)),
    )
    lines = spark.read.text(paths, lineSep="\n").select(
        source_file_uri(),
        F.col("_metadata.file_block_start").alias("block"),
        F.explode(split_lines.otherwise(F.array(terminated))).alias("line"),
    )
    lines = lines.withColumn("position", F.monotonically_increasing_id())
    lines = _classify_lines(with_file_metadata(lines, create_file_list_df(spark, uris)))

    blocks = lines.groupBy("file_id", "block").agg(
        F.max("position").alias("last"), F.count("*").alias("lines"), *_quote_counts()
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    block_offsets, quote_counts = materialize_with_metrics(
        blocks.withColumn("shift", cumulative_lines - F.col("last")),
        "blocks",
        opens=F.sum("opens"),
        stops=F.sum("stops"),
    )
    join_keys = ["file_id", "block"]
    with_offsets = lookup(
        lines, block_offsets.select(*join_keys, "shift"), join_keys, "inner"
    )
    return _assemble_records(
        with_offsets.withColumn("line_no", F.col("position") + F.col("shift")),
        quote_counts,
    )


def list_folder(spark: SparkSession, source: str) -> list[str]:
    """Return the sorted file URIs of a file or folder. Raise if the source is missing."""
    return sorted(files.list_data_files(spark, source).inputFiles())


def read_folder(spark: SparkSession, source: str) -> DataFrame:
    """Read raw records from the files returned by :func:`list_folder`."""
    return read_records_from_uris(spark, list_folder(spark, source))


def read_orders(spark: SparkSession, source: str) -> DataFrame:
    """Read order rows from a CSV file or folder, parsing each file with its own header."""
    return parse_orders(read_folder(spark, source))


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse raw records from files stored as ``chunk_text``, keyed by ``file_id`` and ``chunk_no``.

    A chunk may end at any character. One byte-order mark at the start of a file is dropped.
    """
    text = F.col("chunk_text")

    def build_boundary_flags(window: WindowSpec) -> dict[str, Column]:
        return {
            "after_cr": F.lag(text.endswith("\r")).over(window),
            "before_lf": F.lead(text.startswith("\n")).over(window),
        }

    # When a chunk boundary splits a CRLF, move the line feed to the previous chunk.
    starts_mid_crlf = F.col("after_cr") & text.startswith("\n")
    trimmed_text = F.when(starts_mid_crlf, F.substr(text, F.lit(2))).otherwise(text)
    trailing_lf = F.when(F.col("before_lf") & text.endswith("\r"), "\n").otherwise("")
    fragments = (
        Timeline.of(chunks.where(text != ""), ["file_id"], ["chunk_no"])
        .with_neighbours(build_boundary_flags)
        .with_columns(
            pieces=F.split(F.concat(trimmed_text, trailing_lf), _LINE_SPLIT_PATTERN)
        )
        .with_earlier(ends_before=(F.sum, F.size("pieces") - 1))
        .rows()
        .select(
            "*",
            F.size("pieces").alias("count"),
            F.posexplode("pieces").alias("place", "line"),
        )
        .withColumn("line_no", F.coalesce("ends_before", F.lit(0)) + F.col("place") + 1)
    )
    is_interior = F.col("place").between(1, F.col("count") - 2)
    boundary_lines = (
        fragments.where(~is_interior)
        .groupBy("file_id", "line_no")
        .agg(_concat_in_order("chunk_no"))
    )
    without_bom = F.when(F.col("line_no") == 1, drop_byte_order_mark(F.col("line")))
    boundary_lines = boundary_lines.withColumn(
        "line", without_bom.otherwise(F.col("line"))
    ).where("line != ''")
    lines = _classify_lines(
        fragments.where(is_interior)
        .select(*boundary_lines.columns)
        .union(boundary_lines)
    )
    return _assemble_records(lines, lines.agg(*_quote_counts()).first())


def renumber_records(records: DataFrame) -> DataFrame:
    """Renumber ``record_no`` consecutively from 0 within each file."""
    ordered = Timeline.of(records, ["file_id"], ["first_line"])
    numbered = ordered.with_earlier(record_no=(F.sum, F.lit(1))).rows()
    return numbered.fillna(0, ["record_no"]).select(*records.columns)


def _strip_line_ending(column: str) -> Column:
    return F.rtrim(column, F.lit("\r\n"))


def _concat_in_order(order: str) -> Column:
    fragments = F.sort_array(F.collect_list(F.struct(order, "line")))["line"]
    return F.array_join(fragments, "").alias("line")


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Add quoting flags to each line and materialize the result.

    Parsed from the start of a record, a line is a ``whole`` record, ``opens`` a quoted field or is
    malformed. Parsed from inside a quoted field, it either continues or ``stops`` the record;
    ``closes`` marks the stops that end it with valid quoting.
    """
    unclosed_pattern = f'(?:{FIELD},)*+"{QUOTED_TEXT}'
    text = _strip_line_ending("line")
    has_quote = F.col("line").contains('"')
    continuation = F.concat(F.lit('"'), text)
    classified = lines.withColumn("whole", is_record(text)).withColumns(
        {
            "opens": ~F.col("whole") & matches(text, unclosed_pattern),
            "stops": has_quote & ~matches(continuation, unclosed_pattern),
            "closes": ~F.col("whole") & is_record(continuation),
        }
    )
    return materialize(classified, "lines")


def _quote_counts() -> list[Column]:
    """Return aggregates that count the lines whose quoting can affect other lines."""
    return [F.count_if(flag).alias(flag) for flag in ("opens", "stops")]


def _find_multiline_spans(lines: DataFrame, stop_count: int) -> DataFrame:
    """Return the first and last line numbers of each multiline record.

    A line that opens a field has an odd number of quotes, so it is also a stop line. A candidate
    span therefore runs from one stop line to the next. A line cannot both close one record and
    open another, so in a chain of adjacent spans only every other span is a record.
    """
    stop_lines = lines.where("stops").select("file_id", "line_no", "opens", "closes")
    span_index = F.coalesce("steps_before", F.lit(0))
    last_line = F.col("last_line")
    new_chain_start = F.when(~F.col("line_no").eqNullSafe(F.col("reached")), span_index)
    return (
        Timeline.of(stop_lines, ["file_id"], ["line_no"], stop_count)
        .with_next(last_line=F.when(F.col("closes"), F.col("line_no")))
        .where(F.col("opens") & last_line.isNotNull())
        .with_earlier(steps_before=(F.sum, F.lit(1)), reached=(F.max, last_line))
        .with_earlier(chain_start=(F.max, new_chain_start))
        .rows()
        .where((span_index - F.coalesce(new_chain_start, "chain_start")) % 2 == 0)
        .select("file_id", F.col("line_no").alias("first_line"), last_line)
    )


def _assemble_records(lines: DataFrame, quote_counts: Row) -> DataFrame:
    """Concatenate each multiline span into one record; each remaining line is its own record."""
    if not quote_counts.opens:
        return _select_record_columns(lines, "line_no", "line_no", ~F.col("whole"))
    join_keys = ["file_id", "line_no"]
    span_line_no = F.explode(F.sequence("first_line", "last_line"))
    span_lines = lines.join(
        _find_multiline_spans(lines, quote_counts.stops).withColumn(
            "line_no", span_line_no
        ),
        join_keys,
    )
    multiline = span_lines.groupBy("file_id", "first_line", "last_line").agg(
        _concat_in_order("line_no")
    )
    multiline = materialize(multiline, "multiline-records")
    single_lines = lines.join(
        multiline.select("file_id", span_line_no.alias("line_no")),
        join_keys,
        "left_anti",
    )
    return _select_record_columns(
        single_lines, "line_no", "line_no", ~F.col("whole")
    ).union(_select_record_columns(multiline, "first_line", "last_line", F.lit(False)))


def _select_record_columns(
    lines: DataFrame, first_line_col: str, last_line_col: str, broken_quoting: Column
) -> DataFrame:
    return lines.select(
        "file_id",
        (F.col(first_line_col) - 1).alias("record_no"),
        F.col(first_line_col).alias("first_line"),
        F.col(last_line_col).alias("last_line"),
        _strip_line_ending("line").alias("record_text"),
        broken_quoting.alias("broken_quoting"),
    )
