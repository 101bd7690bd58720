"""Test streaming deduplication against reference SQL, including restarts and hash collisions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatekit.llm.exact_duplicates import ExactDeduplicator, drop_exact_duplicates
from gatekit.llm.expected_sql import EXACT_DUPLICATE_GROUPS
from gatekit.llm.queries import exact_duplicate_groups
from gatekit.settings import MAX_INCREMENT_BYTES
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    arrow_table,
    documents,
    sort_rows,
    run_duckdb_query,
)
from tests.support import collect_tuples

FIRST_BATCH = [
    (5, "same"),
    (6, "Same"),
    (7, "same "),
    (8, None),
    (9, "é"),
    (4, "twice"),
    (3, "twice"),
]
SECOND_BATCH = [(1, "same"), (20, "twice"), (21, ""), (22, "é"), (23, "new")]


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes a document file to the source folder and returns that folder."""
    source = tmp_path / "new documents"
    source.mkdir()

    def write_batch(name, rows):
        pq.write_table(
            arrow_table(rows, DOCUMENT_SCHEMA),
            source / f"{name}.parquet",
            row_group_size=3,
        )
        return str(source)

    return write_batch


def assert_duplicate_groups(result_df, rows):
    expected = run_duckdb_query(
        EXACT_DUPLICATE_GROUPS, documents=arrow_table(rows, DOCUMENT_SCHEMA)
    )
    assert sort_rows(collect_tuples(result_df.drop("locator"))) == expected


def test_corpus_duplicate_groups_match_sql(spark, datasets):
    table_path = Path(datasets["sf0.01"], "documents.parquet")
    actual = collect_tuples(exact_duplicate_groups(spark, datasets["sf0.01"]))
    assert sort_rows(actual) == run_duckdb_query(
        EXACT_DUPLICATE_GROUPS, documents=table_path
    )


def test_state_persists_across_restarts(spark, tmp_path, arrive):
    folder = str(tmp_path / "job")
    assert_duplicate_groups(
        ExactDeduplicator(spark, arrive("first", FIRST_BATCH), folder).run(),
        FIRST_BATCH,
    )
    assert_duplicate_groups(
        ExactDeduplicator(spark, arrive("later", SECOND_BATCH), folder).run(),
        FIRST_BATCH + SECOND_BATCH,
    )
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "1").read_text()


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, tmp_path, arrive, configure
):
    configure({MAX_INCREMENT_BYTES.key: 1})
    arrive("first", FIRST_BATCH)
    job = ExactDeduplicator(
        spark,
        arrive("later", SECOND_BATCH),
        str(tmp_path / "job"),
        lambda sha: F.substring(sha, 1, 0),
    )
    assert_duplicate_groups(job.run(), FIRST_BATCH + SECOND_BATCH)


def test_micro_batch_replay_is_idempotent(spark, tmp_path, arrive):
    class FailingDeduplicator(ExactDeduplicator):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

    source = arrive("first", FIRST_BATCH)
    folder = str(tmp_path / "job")
    with pytest.raises(Exception, match="stopped for the test"):
        FailingDeduplicator(spark, source, folder).run()
    arrive("later", SECOND_BATCH)
    assert_duplicate_groups(
        ExactDeduplicator(spark, source, folder).run(), FIRST_BATCH + SECOND_BATCH
    )


def test_deduplicates_empty_texts_and_identical_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (None, "One")])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(collect_tuples(deduped_df, "doc_id", "text")) == sort_rows(
        set(EDGE_CASE_DOCUMENTS[1:])
    )


def test_keeps_all_rows_when_there_are_no_duplicates(spark):
    rows = [(1, "a"), (2, "b")]
    assert (
        collect_tuples(drop_exact_duplicates(documents(spark, rows)), "doc_id", "text")
        == rows
    )
