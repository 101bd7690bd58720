"""Mix sources to target weights by balanced sampling (the cube method of Deville and Tillé).

Each document starts with its source's expected number of copies. The flight phase rounds these
with a random walk that preserves the source's word and document totals. It runs on bounded-size
groups (cells), each of which leaves at most two documents unrounded; the next round processes
these in merged cells. The landing phase rounds the last two documents of each source.
"""

import math
import random
from collections import deque
from functools import partial, reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatekit.llm.documents import row_key, replicate_rows
from gatekit.llm.tasks import Columns, map_groups, stored
from gatekit.operators.joins import lookup

_NUM_BALANCE_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def compute_source_targets(
    sources: DataFrame, weight: Column, volume: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target``: its weighted share of ``volume`` times total ``source_size``.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed to
    the other sources by weight. A source with a null or non-positive weight gets a target of 0.
    """
    size = F.col("source_size")
    weight_col = F.col("weight")
    cap = size * max_copies
    global_window = Window.partitionBy()
    # Water-filling: sources reach their caps in this order. Assuming that only the preceding rows
    # are capped gives a candidate level (words per unit of weight); the true level is the maximum.
    cap_level = F.try_divide(cap, weight_col)
    allocated = (
        F.sum(cap).over(Window.orderBy(cap_level.asc_nulls_last(), "source")) - cap
    )
    uncapped_weight = F.sum(weight_col).over(
        Window.orderBy(cap_level.desc_nulls_first(), F.desc("source"))
    )
    level = F.try_divide(
        F.sum(size).over(global_window) * float(volume) - allocated, uncapped_weight
    )
    levels = sources.withColumn("weight", F.greatest(weight, F.lit(0.0))).withColumn(
        "level", level
    )
    target = F.least(
        cap, weight_col * F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    )
    return levels.withColumn("target", target).drop("weight", "level")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    cell_rows: int = 1024,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weight`` is an expression over one row per ``source``, with its ``source_size`` and number of
    ``documents``; see :func:`compute_source_targets`. Sizes are word counts, splitting on ASCII
    whitespace. Each source deviates from its target by at most half of one document, and from its
    expected document count by less than two. The result is deterministic for the same rows and
    ``seed``, regardless of partitioning.

    Returns ``doc_id``, ``row_key``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies`` for each row. Null text has size 0, null is treated as its own source, and sources
    with no words are not sampled. Null ids are preserved, and duplicate rows count separately.
    """
    if cell_rows < 2 * _NUM_BALANCE_CONSTRAINTS:
        raise ValueError(f"A cell needs at least {2 * _NUM_BALANCE_CONSTRAINTS} rows")
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    )
    doc_sizes = docs.select(
        "doc_id", _document_key(), "source", word_count.cast("long").alias("size")
    )
    doc_sizes = stored(doc_sizes, "sizes")
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = stored(
        compute_source_targets(source_totals, weight, volume, max_copies), "targets"
    )
    max_source_docs = sources.agg(F.max("documents")).first()[0] or 0

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    df = lookup(doc_sizes, sources, ["source"], null_matches=True).withColumn(
        "copies", expected_copies
    )
    is_rounded = F.col("copies") == F.floor("copies")
    rounded_dfs = []
    for span in _compute_cell_spans(max_source_docs, cell_rows):
        rounded_dfs.append(df.where(is_rounded))
        cell_id = F.pmod(
            F.xxhash64("row_key", F.lit(seed)), F.ceil(F.col("documents") / span)
        )
        cells = df.where(~is_rounded).withColumn("cell", cell_id)
        balance = partial(_balance_cell, span=span, seed=seed)
        df = stored(
            map_groups(cells, ["source", "cell"], balance, df.schema.toDDL()), "flight"
        )
    plan = reduce(DataFrame.unionByName, rounded_dfs, df).drop("documents")
    return plan.withColumn("copies", F.col("copies").cast("long"))


def mix_documents(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Replicate each row of ``docs`` by its :func:`plan_mix` copy count, keeping all columns."""
    return replicate_rows(docs, _document_key(), plan_mix(docs, weight, **options))


def _document_key() -> Column:
    return row_key("text", "source")


def _compute_cell_spans(max_source_docs: int, cell_rows: int) -> list[int]:
    """Return how many of a source's documents one cell covers in each flight round."""
    spans = [cell_rows]
    while spans[-1] < max_source_docs:
        spans.append(spans[-1] * (cell_rows // _NUM_BALANCE_CONSTRAINTS))
    return spans


def _balance_cell(cell: pa.Table, span: int, seed: int) -> Columns:
    cell = cell.sort_by(
        [("size", "descending"), ("row_key", "ascending"), ("copies", "ascending")]
    )
    sizes = cell["size"].to_pylist()
    expected_copies = cell["copies"].to_pylist()
    probs = [copies % 1 for copies in expected_copies]
    pending = run_flight_phase(
        probs, sizes, random.Random(f"{seed}:{span}:{cell['row_key'][0]}")
    )
    if cell["documents"][0].as_py() <= span:
        run_landing_phase(probs, sizes, pending)
    copies = [math.floor(copies) + prob for copies, prob in zip(expected_copies, probs)]
    return {**dict(zip(cell.column_names, cell.columns)), "copies": copies}


def run_flight_phase(
    probs: list[float], sizes: list[int], rng: random.Random
) -> list[int]:
    """Round ``probs`` to 0 or 1 in place until at most two remain, and return their indices.

    Preserves the sum of the inclusion probabilities, their sum weighted by ``sizes`` and the
    expected value of each. ``sizes`` must be sorted in descending order. Each step updates the two
    largest pending documents and the smallest, so large documents offset each other and those
    left for the landing phase are of moderate size.
    """
    pending = deque(range(len(probs)))
    while len(pending) > _NUM_BALANCE_CONSTRAINTS:
        indices = pending.popleft(), pending.popleft(), pending.pop()
        a, b, c = (sizes[i] for i in indices)
        # The cross product of the two constraints spans their null space.
        direction = (b - c, c - a, a - b) if a != c else (1, -1, 0)
        updates = [(i, slope) for i, slope in zip(indices, direction) if slope]
        max_forward = min(((slope > 0) - probs[i]) / slope for i, slope in updates)
        max_backward = min((probs[i] - (slope < 0)) / slope for i, slope in updates)
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, slope in updates:
            prob = probs[i] + step * slope
            is_integral = abs(prob - round(prob)) < _ROUNDING_TOLERANCE
            probs[i] = float(round(prob)) if is_integral else prob
        pending.extendleft(i for i in (indices[1], indices[0]) if 0 < probs[i] < 1)
        if 0 < probs[indices[2]] < 1:
            pending.append(indices[2])
    return list(pending)


def run_landing_phase(probs: list[float], sizes: list[int], pending: list[int]) -> None:
    """Round the pending ``probs`` in place, minimising the error in words, then in documents."""

    def rounding_error(outcome: tuple[float, ...]) -> tuple[float, float]:
        deltas = [
            (selected - probs[j], sizes[j]) for j, selected in zip(pending, outcome)
        ]
        word_error = sum(delta * size for delta, size in deltas)
        return abs(word_error), abs(sum(delta for delta, _ in deltas))

    best_outcome = min(product((0.0, 1.0), repeat=len(pending)), key=rounding_error)
    for i, selected in zip(pending, best_outcome):
        probs[i] = selected
