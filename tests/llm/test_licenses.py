"""Tests for exact and fuzzy matching of license text in synthetic documents."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatekit.llm.expected_sql import LICENSE_KEY_PHRASES
from gatekit.llm.license_templates import NOTICES, LicenseTemplate
from gatekit.llm.licenses import scan_licenses
from gatekit.llm.queries import license_scan
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    random_text,
    run_duckdb_query,
)
from tests.support import collect_tuples

PHRASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
MIT = next(notice for notice in NOTICES if notice.label == "mit")


def matches(spark, texts, *templates):
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), templates)
    return collect_tuples(scanned_df.select("doc_id", F.inline("matches")))


def min_edit_distance(template, words):
    """Return the minimum edit distance between the template and any contiguous span of words."""
    row = [0] * (len(words) + 1)
    for i, template_word in enumerate(template, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_key_phrase_results_match_sql(spark, datasets, tmp_path):
    texts = [
        "CC BY cc-by cc_by, CC cc by by",
        "All rights\nreserved. GENERAL public license; all RIGHTS reserved",
        "all rights reservedé cc\xa0by general public licenses acc by",
        "cc",
        "cc by " * 3000,
    ]
    edge_case_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS[:6], *enumerate(texts, 10)]
    ).select("doc_id", "text")
    edge_case_df.toPandas().to_parquet(tmp_path / "documents.parquet")
    for folder in (tmp_path, Path(datasets["sf0.01"])):
        expected = run_duckdb_query(
            LICENSE_KEY_PHRASES, documents=folder / "documents.parquet"
        )
        assert (
            sort_rows(collect_tuples(license_scan(spark, str(folder)), *PHRASE_COLUMNS))
            == expected
        )


def test_edited_notices_match_iff_similarity_meets_threshold(spark):
    rng = random.Random(3)
    template = re.findall(r"\w+", MIT.text.lower())
    texts = []
    for seed in range(300):
        words = list(template)
        for _ in range(seed % 10):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(
                0, 1
            )
        texts.append(
            " ".join([random_text(seed, seed % 7), *words, random_text(seed, seed % 5)])
        )
    similarities = [
        1 - min_edit_distance(template, text.split()) / len(template) for text in texts
    ]
    actual = matches(spark, texts, MIT)
    assert [row[0] for row in actual] == [
        n for n, similarity in enumerate(similarities) if similarity >= 0.8
    ]
    assert [row[-1] for row in actual] == pytest.approx(
        [similarities[row[0]] for row in actual]
    )


def test_adjacent_notices_match_separately(spark, monkeypatch):
    monkeypatch.setattr("gatekit.llm.licenses.BROADCAST_WORDS", 0)
    length = len(re.findall(r"\w+", MIT.text))
    actual = matches(spark, [f"two words {MIT.text} {MIT.text}"], *NOTICES)
    assert actual == [
        (0, start, start + length, "mit", "notice", 1.0) for start in (2, 2 + length)
    ]


def test_license_names_extend_key_phrase_labels(spark, datasets):
    labels = set(
        collect_tuples(
            license_scan(spark, datasets["sf0.01"]), "base_labels", "labels", "score"
        )
    )
    assert {("", "", 0.0), ("", "mit", 1.0), ("cc-by", "cc-by,cc-by-nc", 1.0)} <= labels


def test_edge_case_rows_are_returned_without_matches(spark):
    scanned_df = scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS)).select(
        "doc_id", F.size("matches")
    )
    assert sort_rows(collect_tuples(scanned_df)) == sort_rows(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("none", "...")]])
def test_rejects_templates_without_words(spark, templates):
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(documents(spark, []), templates)
