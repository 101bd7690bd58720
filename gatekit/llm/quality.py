"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line is classified from its own features and the features and likely labels of adjacent lines.
A document's score is the expected fraction of its characters that are in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from gatekit.llm.crf import ChainCrf
from gatekit.llm.documents import sanitize_text
from gatekit.llm.line_features import (
    FEATURE_COUNT,
    LineFeatures,
    extract_line_features,
    with_neighbours,
)
from gatekit.llm.tasks import Columns, map_column, map_slices, stored

# Minimum score for a document to be classified as good.
THRESHOLD = 0.3

_SAMPLE_HASH_RANGE = 2**62


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean and standard deviation used to scale line features.

    The model uses only the text. Blank lines are skipped, and null text is treated as empty.
    """

    crf: ChainCrf
    mean: np.ndarray
    spread: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return each text's quality score, from 0 to 1. A text with no lines scores 0."""
        return map_column(sanitize_text(column), self._scores, "double")

    def line_labels(self, column: str = "text") -> Column:
        """Return each text's lines as ``number`` (0-based), ``length`` and ``good`` probability."""
        result_type = "array<struct<number: long, length: long, good: double>>"
        return map_column(sanitize_text(column), self._line_labels, result_type)

    def _marginals(self, lines: LineFeatures) -> np.ndarray:
        inputs = with_neighbours(lines.features, lines.offsets, self.mean, self.spread)
        return self.crf.marginals(inputs, lines.offsets)

    def _scores(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        doc_indices = offsets_to_row_indices(lines.offsets)
        good_chars = np.bincount(
            doc_indices, lines.lengths * self._marginals(lines), len(texts)
        )
        return pa.array(
            good_chars
            / np.maximum(np.bincount(doc_indices, lines.lengths, len(texts)), 1)
        )

    def _line_labels(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        fields = lines.numbers, lines.lengths.astype(np.int64), self._marginals(lines)
        labels = pa.StructArray.from_arrays(fields, ["number", "length", "good"])
        return to_list_array(labels, lines.offsets)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 20_000,
    sample_lines: int = 12,
) -> QualityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Lines inherit their document's label, and documents are weighted equally. Training uses a
    reproducible random sample of at most ``sample_documents`` documents, with a random window of
    at most ``sample_lines`` lines from each. Only their features are collected to the driver.

    Null ids and other label values are ignored. If an id has multiple labels, the lowest is used.
    Duplicate documents count separately. Unless both classes are present, the model scores every
    text with at least one line as 0.5.
    """
    doc_labels = labels.where(F.col("quality").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.min(F.col("quality").cast("int")).alias("quality"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = stored(
        doc_labels.withColumn(
            "draw", F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE))
        ),
        "labels",
    )
    # Downsample first so the number of rows gathered for the limit scales with the sample size.
    downsampled = doc_labels.where(
        F.col("draw") / _SAMPLE_HASH_RANGE * doc_labels.count() <= 2 * sample_documents
    )
    sample = F.broadcast(downsampled.orderBy("draw").limit(sample_documents))
    examples = map_slices(
        docs.select("doc_id", sanitize_text()).join(sample, "doc_id"),
        lambda batch: _extract_training_examples(batch, sample_lines),
        "draw long, quality int, features binary",
    )
    examples = examples.where(F.length("features") > 0).orderBy("draw", "features")
    return _fit(examples.limit(sample_documents).toArrow())


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, keeping all columns."""
    return docs.where(model.score() >= threshold)


def _extract_training_examples(docs: pa.RecordBatch, max_lines: int) -> Columns:
    lines = extract_line_features(docs["text"])
    line_counts = np.diff(lines.offsets)
    sample_sizes = np.minimum(line_counts, max_lines)
    starts = lines.offsets[:-1] + docs["draw"].to_numpy() % (
        line_counts - sample_sizes + 1
    )
    offsets = lengths_to_offsets(sample_sizes)
    line_indices = (
        np.arange(offsets[-1])
        + (starts - offsets[:-1])[offsets_to_row_indices(offsets)]
    )
    features = to_binary_array(
        lines.features[line_indices].ravel(), offsets * FEATURE_COUNT
    )
    return {"draw": docs["draw"], "quality": docs["quality"], "features": features}


def _fit(examples: pa.Table) -> QualityModel:
    labels = examples["quality"].to_numpy()
    if len(np.unique(labels)) < 2:
        uniform_crf = ChainCrf(np.zeros(3 * FEATURE_COUNT + 1), np.zeros((2, 2)))
        return QualityModel(
            uniform_crf, np.zeros(FEATURE_COUNT), np.ones(FEATURE_COUNT)
        )
    values, offsets = flatten(examples["features"], np.float32)
    features = values.reshape(-1, FEATURE_COUNT)
    offsets = offsets // FEATURE_COUNT
    # Clamp the standard deviation so near-constant training features don't dominate at inference.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.1)
    line_counts = np.diff(offsets)
    inputs = with_neighbours(features, offsets, mean, std)
    crf = ChainCrf.fit(inputs, np.repeat(labels, line_counts), offsets, 1 / line_counts)
    return QualityModel(crf, mean, std)
