"""Write pages to WARC archives and read them back, using one task per file.

Tasks stream the files through Arrow's file systems, so the folder may be on a shared mount, HDFS,
S3, GCS or Azure, and an archive may be larger than a task's memory.
"""

import io
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.llm.tasks import SLICE_BYTES, Columns, locate, map_partitions, stored
from gatekit.llm.warc_records import (
    Record,
    digest_hex,
    encode_record,
    labelled_digest,
    read_records,
)
from gatekit.operators.joins import lookup
from gatekit.sources import files

# The standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Maps output columns to the WARC headers they are read from.
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = (
    f"archive string, offset long, {', '.join(f'{column} string' for column in _HEADERS)}, "
    "payload_digest string, payload_bytes long, payload binary, error string"
)
_ROW_BYTES = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into an empty ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response and the others as revisits of it. Each partition becomes one archive, which
    is visible only once fully written and keeps the same name if the task is retried.

    Returns each ``archive`` with its number of ``records``. A null html is treated as empty, a null
    url becomes ``about:blank``, and null ids sort first. Duplicate rows are all written, as
    responses if they tie for the largest id.
    """
    spark = pages.sparkSession
    if (
        files.exists(spark, folder)
        and not files.list_data_files(spark, folder).isEmpty()
    ):
        raise FileExistsError(f"{folder} already holds files")
    file_system, location = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    hashed_pages = pages.select("page_id", "url", payload).withColumn(
        "sha", F.sha2("payload", 256)
    )
    payload_groups = hashed_pages.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("sha")
    original = F.max(F.struct("page_id", "url")).alias("original")
    duplicates = payload_groups.agg(original, F.count("*").alias("pages")).where(
        "pages > 1"
    )
    originals = stored(duplicates.drop("pages"), "repeated-payloads")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition, folder=files.qualify_path(spark, folder), date=date
    )
    enriched_pages = lookup(hashed_pages, originals, ["sha"]).drop("sha")
    return stored(
        map_partitions(enriched_pages, write, "archive string, records long"),
        "archives",
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the archives at or below ``path`` into one row per record, verifying digests.

    The columns are ``archive``, ``offset``, ``record_type``, ``record_id``, ``url``, ``date``,
    ``page_id``, ``refers_to_record``, ``payload_digest`` (hex), ``payload_bytes``, ``error`` and,
    if ``payloads`` is set, ``payload``. Revisits have no payload; see :func:`resolve_revisits`.
    Corrupt records or byte ranges produce a row with an ``error`` instead of failing the read.
    """
    archives = files.list_data_files(spark, path).select("path")
    records = map_partitions(
        archives, partial(_read_partition, payloads=payloads), _RECORD_SCHEMA
    )
    casts = {
        "page_id": F.col("page_id").try_cast("long"),
        "date": F.try_to_timestamp("date"),
    }
    return records.withColumns(casts).drop(*[] if payloads else ["payload"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get ``payload_bytes`` and ``refers_to`` (its page id).

    Both are null if the response is not in ``records``.
    """
    records = stored(records, "records")
    responses = records.where(F.col("record_type") == "response")
    responses = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved = lookup(
        records.where(is_revisit).drop("payload_bytes"), responses, ["refers_to_record"]
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[Columns]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    file_system, root = locate(folder)
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, None, buffer_size=SLICE_BYTES
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(_encode_page_record(page, date))
            record_count += 1
    file_system.move(temp_path, f"{root}/{file_name}")
    yield {"archive": [f"{folder}/{file_name}"], "records": [record_count]}


def _encode_page_record(page: Mapping[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = labelled_digest(payload)
    http_head = _HTTP_HEAD % len(payload)

    def build_target_uri(row: Mapping[str, Any]) -> str:
        return quote(row["url"] or "about:blank", safe=punctuation)

    def build_record_id(row: Mapping[str, Any]) -> str:
        name = f"{row['page_id']} {row['url']} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return encode_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_head)


def _read_partition(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[Columns]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, location = locate(path)
        with io.BufferedReader(
            file_system.open_input_file(location), SLICE_BYTES
        ) as archive:
            yield from _batch_rows(
                _row(path, record, payloads) for record in read_records(archive)
            )


def _row(archive_path: str, record: Record, include_payload: bool) -> dict[str, Any]:
    digest = None if record.error else record.headers.get("warc-payload-digest")
    return {
        "archive": archive_path,
        "offset": record.offset,
        **{column: record.headers.get(header) for column, header in _HEADERS.items()},
        "payload_digest": digest_hex(digest) if digest else None,
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload": record.payload if include_payload else None,
        "error": record.error,
    }


def _batch_rows(rows: Iterator[dict[str, Any]]) -> Iterator[Columns]:
    for first_row in rows:
        batch, batch_bytes = [], 0
        for row in chain([first_row], rows):
            batch.append(row)
            batch_bytes += _ROW_BYTES + len(row["payload"] or b"")
            if batch_bytes >= SLICE_BYTES:
                break
        yield {column: [row[column] for row in batch] for column in first_row}
