"""Detect license text in documents using diagonal voting.

Each word n-gram in a document is joined to its positions in the templates. Hits from a matching
passage fall on one diagonal (document position minus template position), and each inserted or
deleted word shifts them to an adjacent one. Neighbouring diagonals are merged, and the span around
each peak is verified by its word-level edit distance from the template.

Texts are first encoded as one character per word (the ``skeleton`` column). All words outside the
template vocabulary share one character, so encoded texts are cheap to store and join, and can be
processed with Spark's built-in string functions.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatekit.llm.arrays import to_binary_array
from gatekit.llm.documents import sanitize_text
from gatekit.llm.license_templates import TEMPLATES, LicenseTemplate
from gatekit.llm.tasks import map_column, stored
from gatekit.llm.words import split_words

# Above this total number of template words, use a shuffle join instead of a broadcast join.
BROADCAST_WORDS = 1_000_000

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Encoded texts are UTF-32. Template words map to code points above the Basic Multilingual Plane.
_BYTES_PER_WORD = 4
_FIRST_CODE_POINT = 0x10000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Find matches of the ``templates`` in every ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    template uses shorter n-grams if its allowed edits could leave no full-size n-gram intact.

    Returns, for each row, ``doc_id``, ``n_words`` and ``matches``: an array, sorted by position, of
    ``start`` and ``end`` (zero-based word offsets, end exclusive), ``label``, ``kind`` and
    ``similarity``. Templates that allow no edits report every occurrence, even overlapping ones.
    Null text is treated as empty and has no matches. Null IDs and duplicate rows are preserved.
    """
    template_texts = pa.array([template.text for template in templates], pa.string())
    words = split_words(template_texts, _SEPARATORS)
    lengths = np.diff(words.offsets)
    if not len(lengths) or not lengths.all():
        raise ValueError("A scan needs templates, each of at least one word")
    encode = partial(_encode_texts, vocabulary=words.vocabulary)
    max_edits = (
        lengths * [1 - template.similarity for template in templates] + 1e-9
    ).astype(int)
    ngram_sizes = np.clip(lengths // (max_edits + 1), 1, ngram_size)
    catalogue_df = _build_template_catalogue(
        docs.sparkSession, templates, encode(template_texts), max_edits, ngram_sizes
    )
    if lengths.sum() <= BROADCAST_WORDS:
        catalogue_df = F.broadcast(catalogue_df)

    encoded_df = docs.select(
        "doc_id", map_column(sanitize_text(), encode, "binary").alias("skeleton")
    )
    encoded_df = stored(
        encoded_df.withColumn("row", F.monotonically_increasing_id()), "skeletons"
    )
    spans_df = _find_candidate_spans(
        _count_diagonal_hits(
            encoded_df, catalogue_df, sorted(set(ngram_sizes.tolist()))
        ),
        catalogue_df,
    )
    candidates_df = spans_df.groupBy("row").agg(F.collect_set("span").alias("spans"))
    return encoded_df.join(candidates_df, "row", "left").select(
        "doc_id",
        _word_count("skeleton").cast("long").alias("n_words"),
        _verify_spans(F.coalesce("spans", F.array()), F.col("skeleton")).alias(
            "matches"
        ),
    )


def _encode_texts(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    code_points = pc.add(
        pc.index_in(words.vocabulary, vocabulary), _FIRST_CODE_POINT
    ).fill_null(0)
    characters = code_points.to_numpy().astype(">u4")[words.ids]
    return to_binary_array(characters.view(np.uint32), words.offsets).cast(pa.binary())


def _build_template_catalogue(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    encoded_texts: pa.Array,
    max_edits: np.ndarray,
    ngram_sizes: np.ndarray,
) -> DataFrame:
    columns = {
        "template": np.arange(len(templates)),
        "label": [template.label for template in templates],
        "kind": [template.kind for template in templates],
        "skeleton": encoded_texts,
        "edits": max_edits.astype(np.int32),
        "k": ngram_sizes.astype(np.int32),
    }
    return spark.createDataFrame(pa.table(columns))


def _word_count(encoded_text: str | Column) -> Column:
    return (F.length(encoded_text) / _BYTES_PER_WORD).cast("int")


def _slice_words(encoded_text: str | Column, start: Column, count: Column) -> Column:
    return F.substring(
        encoded_text, start * _BYTES_PER_WORD + 1, count * _BYTES_PER_WORD
    )


def _hash_ngrams(df: DataFrame, position_col: str, *columns: str) -> DataFrame:
    """Hash the n-gram of ``k`` words at each position of each encoded text."""
    last_start = _word_count("skeleton") - F.col("k")
    positions_df = df.withColumn(
        position_col,
        F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
    )
    ngram_hash = F.xxhash64(_slice_words("skeleton", F.col(position_col), F.col("k")))
    return positions_df.select(*columns, position_col, ngram_hash.alias("gram"))


def _count_diagonal_hits(
    texts: DataFrame, catalogue_df: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return the hit count and the first and last matched template position for each diagonal."""
    ngrams_df = _hash_ngrams(
        texts.withColumn("k", F.explode(F.lit(ngram_sizes))), "position", "row"
    )
    hits_df = ngrams_df.join(
        _hash_ngrams(catalogue_df, "place", "template", "edits"), "gram"
    )
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    return hits_df.groupBy("row", "template", "edits", diagonal).agg(
        F.count("*").alias("votes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )


def _find_candidate_spans(votes_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Return a ``span`` for each peak diagonal whose window has enough votes in total."""
    # After scaling, diagonals within the template's maximum edit distance are at most 1 apart.
    scaled_diagonal = F.col("diagonal") / (F.col("edits") + 0.5)
    window = (
        Window.partitionBy("row", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    merged_df = votes_df.select(
        "row",
        "template",
        (F.col("votes") == F.max("votes").over(window)).alias("leads"),
        F.sum("votes").over(window).alias("support"),
        F.min(F.struct("first", -F.col("votes"), "diagonal"))
        .over(window)
        .alias("opening"),
        F.max(F.struct("last", "votes", "diagonal")).over(window).alias("closing"),
    )
    template_length = _word_count("skeleton")
    # Each edit affects at most k of a template's n-grams, where k is the n-gram size.
    has_min_support = F.col("support") >= template_length + 1 - F.col("k") * (
        F.col("edits") + 1
    )
    # Edits before the first hit or after the last can shift each boundary by up to its slack.
    span = F.struct(
        F.col("opening.diagonal").alias("start"),
        (F.col("closing.diagonal") + template_length).alias("end"),
        F.least("edits", "opening.first").alias("start_slack"),
        F.least("edits", template_length - F.col("k") - F.col("closing.last")).alias(
            "end_slack"
        ),
        F.decode("skeleton", "UTF-32").alias("text"),
        *("label", "kind", "edits"),
    )
    peaks_df = (
        merged_df.where("leads").join(catalogue_df, "template").where(has_min_support)
    )
    return peaks_df.select("row", span.alias("span"))


def _verify_spans(spans: Column, encoded_text: Column) -> Column:
    """Refine span boundaries and return the spans within their edit limit, with similarity."""

    def find_matches(words: Column) -> Column:
        refined = F.transform(
            spans, lambda span: _refine_span_boundary(span, "start", words)
        )
        refined = F.transform(
            refined, lambda span: _refine_span_boundary(span, "end", words)
        )
        return F.transform(
            F.filter(refined, lambda span: span["distance"] <= span["edits"]),
            build_match,
        )

    def build_match(span: Column) -> Column:
        similarity = (1 - span["distance"] / F.length(span["text"])).alias("similarity")
        fields = (span[name].alias(name) for name in ("start", "end", "label", "kind"))
        return F.struct(*fields, similarity)

    # Pass the encoded text as a lambda argument so it is read once per row, not once per span.
    return F.sort_array(
        F.array_distinct(F.transform(F.array(encoded_text), find_matches)[0])
    )


def _refine_span_boundary(span: Column, side: str, words: Column) -> Column:
    """Shift one boundary of the span, within its slack, to minimise the edit ``distance``."""

    def evaluate_shift(shift: Column) -> Column:
        position = F.least(F.greatest(span[side] + shift, F.lit(0)), _word_count(words))
        start, end = (
            (position, span["end"]) if side == "start" else (span["start"], position)
        )
        passage = F.decode(_slice_words(words, start, end - start), "UTF-32")
        distance = F.levenshtein(passage, span["text"]).alias("distance")
        return F.struct(distance, F.abs(shift).alias("moved"), position.alias("place"))

    max_shift = span[f"{side}_slack"]
    best = F.array_min(F.transform(F.sequence(-max_shift, max_shift), evaluate_shift))
    return span.withField(side, best["place"]).withField("distance", best["distance"])
