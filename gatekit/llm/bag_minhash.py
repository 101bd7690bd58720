"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

Each unit of a shingle's weight has a Poisson process, seeded only by the shingle, whose points are
assigned to random signature components. Each component keeps its earliest point. Two bags match on
a component if its earliest point in their union comes from a shared unit, which happens with
probability equal to their weighted Jaccard similarity.

Units are not simulated individually. They form a binary tree, and only the nodes 1, 2, 3-4, 5-8
and so on run a process, at the summed rate. Random bits assign each point to one unit, and the
point is accepted if that unit is within the shingle's weight. A process stops once its time exceeds
that of every component's earliest point.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from gatekit.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from gatekit.llm.words import split_words


@dataclass(frozen=True)
class ShingleBag:
    """The distinct shingle hashes of a text in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray
    size: int

    def digest(self) -> bytes:
        """Return a 128-bit hash of the shingles and their weights."""
        return xxh3_128_digest(self.shingles.tobytes() + self.weights.tobytes())

    def similarities(self, others: list[ShingleBag]) -> np.ndarray:
        """Return the weighted Jaccard similarity (intersection over union) to each other bag."""
        shingles, weights, offsets = flatten_bags(others)
        indices = np.searchsorted(self.shingles[:-1], shingles)
        shared = np.minimum(weights, self.weights[indices]) * (
            self.shingles[indices] == shingles
        )
        intersection = np.add.reduceat(shared, offsets[:-1])
        return intersection / (
            np.array([bag.size for bag in others]) + self.size - intersection
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[ShingleBag]:
    """Build a bag of word shingles per text. A too-short or empty text yields one shingle."""
    words = split_words(texts)
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded = np.insert(
        words.hashes()[words.ids], np.repeat(words.offsets[1:], shingle_size), 0
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    bags = []
    for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        offset = start + text_index * shingle_size
        size = max(end - start - shingle_size + 1, 1)
        bags.append(
            ShingleBag(
                *np.unique(hashes[offset : offset + size], return_counts=True), size
            )
        )
    return bags


def signatures(bags: list[ShingleBag], num_components: int) -> np.ndarray:
    """Return one signature per bag, holding the 32-bit id of each component's earliest point."""
    bag_ids, seeds, rates, unit_limits = _init_poisson_processes(bags)
    # A point packs its time in the high 32 bits and its id in the low, so the minimum is earliest.
    min_points = np.full((len(bags), num_components), np.iinfo(np.uint64).max)
    last_times, num_drawn = np.zeros(len(bag_ids)), 0
    while len(bag_ids):
        counters = np.arange(
            num_drawn, num_drawn + num_drawn // 3 + 1, dtype=np.uint64
        )[:, None]
        draws = mix64(seeds + counters * GOLDEN_GAMMA)
        times = (
            last_times
            - np.cumsum(np.log(((draws >> 32) + 0.5) / 2**32), axis=0) / rates
        )
        points = times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        points |= draws & 0xFFFFFFFF
        random_bits = mix64(draws)
        slots = bag_ids * num_components + (
            (random_bits >> 32) * num_components >> 32
        ).view(np.int64)
        accepted = random_bits & (rates - 1) < unit_limits
        np.minimum.at(min_points.reshape(-1), slots[accepted], points[accepted])

        active = np.flatnonzero(
            points[-1] >> 32 <= (min_points.max(axis=1) >> 32)[bag_ids]
        )
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        unit_limits = unit_limits[active]
        last_times = times[-1, active]
        num_drawn = num_drawn + len(counters)
    return min_points.astype(np.uint32)


def compute_band_keys(minhashes: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding by band so that keys differ across bands."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for component in np.moveaxis(
        minhashes.reshape(len(minhashes), num_bands, -1), 2, 0
    ):
        keys = mix64(keys + component)
    return keys.view(np.int64)


def flatten_bags(bags: list[ShingleBag]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated shingles and weights of all bags, and the bag offsets."""
    return (
        np.concatenate([bag.shingles for bag in bags]),
        np.concatenate([bag.weights for bag in bags]),
        lengths_to_offsets([len(bag.shingles) for bag in bags]),
    )


def _init_poisson_processes(bags: list[ShingleBag]) -> tuple[np.ndarray, ...]:
    """Return each process's bag index, seed, rate (unit count) and remaining shingle weight."""
    shingles, weights, offsets = flatten_bags(bags)
    bag_ids = offsets_to_row_indices(offsets)
    remaining = weights.astype(np.uint64)
    unit_offset = 0
    levels = []
    while len(bag_ids):
        num_units = max(unit_offset, 1)
        shingles = mix64(shingles + GOLDEN_GAMMA)
        levels.append(
            (bag_ids, shingles, np.full(len(bag_ids), num_units, np.uint64), remaining)
        )
        has_more = remaining > num_units
        bag_ids = bag_ids[has_more]
        shingles = shingles[has_more]
        remaining = remaining[has_more] - num_units
        unit_offset += num_units
    return tuple(map(np.concatenate, zip(*levels)))
