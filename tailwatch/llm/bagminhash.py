"""Bags of word shingles, their BagMinHash signatures, and their exact weighted Jaccard similarity.

Based on Ertl, "BagMinHash: minwise hashing algorithm for weighted sets" (2018). Weights are
discretised to integers, which is exact for counts. Each element has one Poisson process of rate 1
per unit of weight, each point is assigned to a random signature component, and each component keeps
its earliest point. Two bags collide in a component with probability sum(min(weights)) /
sum(max(weights)).

The processes are arranged in binary trees over the weight levels (0, 1], (1, 2], (2, 4], and so on.
A node represents all levels in its subtree, and is split only while its next point could still
update the signature.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailwatch.llm import arrays
from tailwatch.llm.arrays import Words, combine_hashes

# When few processes are active, each draws several points per step, so that short texts do not need
# hundreds of steps.
_POINTS_PER_STEP = 4096
_MAX_MATRIX_CELLS = 1 << 22


class Bags(NamedTuple):
    """The distinct elements of several bags (multisets) with counts, sorted by bag and element."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def as_sets(self) -> list[np.ndarray]:
        """Expand each bag to a set of (element, occurrence) hashes, preserving intersection sizes."""
        occurrence = arrays.concat_ranges(np.zeros_like(self.weight), self.weight)
        starts, _ = arrays.find_runs(self.bag.repeat(self.weight))
        return np.split(
            combine_hashes(self.element.repeat(self.weight), occurrence), starts[1:]
        )


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count each text's shingles of `width` lower-cased words. A shorter text is one shingle."""
    words = Words(pc.utf8_lower(texts))
    n_shingles = (words.count - width + 1).clip(min=1)
    offsets = arrays.lengths_to_offsets(n_shingles + width - 1)
    padded = np.ones(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.count)] = words.hashes()
    shingles = arrays.rolling_hashes(padded, width)[
        arrays.concat_ranges(offsets[:-1], n_shingles)
    ]
    for text_shingles in np.split(shingles, np.cumsum(n_shingles)):
        text_shingles.sort()
    bag = arrays.segment_ids(n_shingles)
    run_starts, weight = arrays.find_runs(bag, shingles)
    return Bags(bag[run_starts], shingles[run_starts], weight)


class _Processes(NamedTuple):
    """Poisson processes, each spanning `levels` weight levels, `filled` of them by its element."""

    bag: np.ndarray
    seed: np.ndarray
    levels: np.ndarray
    filled: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))

    def halves(self) -> list["_Processes"]:
        """Split each process in two.

        A randomly chosen child inherits the pending point; the other restarts from that time.
        """
        levels = self.levels // 2
        inheriting_half = combine_hashes(self.seed, 0) & np.uint64(1)
        children = []
        for half in (0, 1):
            seed = combine_hashes(self.seed, 1 + half)
            time = self.time + np.where(
                inheriting_half == half, 0, _bits_to_exponential(seed) / levels
            )
            filled = (self.filled - half * levels).clip(max=levels)
            children.append(
                _Processes(self.bag, seed, levels, filled, time).where(filled > 0)
            )
        return children


def _bits_to_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) / 2**52)


def _init_root_processes(bags: Bags) -> _Processes:
    n_trees = np.frexp(bags.weight - 1)[1] + 1
    element = arrays.segment_ids(n_trees)
    tree = arrays.concat_ranges(np.zeros_like(n_trees), n_trees)
    lower_bound = (1 << tree) // 2
    levels = (1 << tree) - lower_bound
    seed = combine_hashes(bags.element[element], tree)
    filled = (bags.weight[element] - lower_bound).clip(max=levels)
    return _Processes(
        bags.bag[element], seed, levels, filled, _bits_to_exponential(seed) / levels
    )


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Return a row of `size` components per bag, each a 16-bit hash of its earliest point."""
    min_times = np.full((bags.bag[-1] + 1, size), np.inf)
    active = _init_root_processes(bags)
    while len(active.bag):
        leaves = active.where(active.levels == 1)
        n_points = min(size, 1 + _POINTS_PER_STEP // len(active.bag))
        random_bits = combine_hashes(
            leaves.seed[:, None] + np.arange(n_points, dtype=np.uint64), 3
        )
        times = np.cumsum(
            np.column_stack([leaves.time, _bits_to_exponential(random_bits)]), axis=1
        )
        component = (arrays.mix64(random_bits) % np.uint64(size)).view(np.int64)
        flat_indices = leaves.bag[:, None] * size + component
        np.minimum.at(min_times.ravel(), flat_indices.ravel(), times[:, :-1].ravel())

        leaves = leaves._replace(
            seed=leaves.seed + np.uint64(n_points), time=times[:, -1]
        )
        time_limit = min_times.max(axis=1)
        groups = [leaves, *active.where(active.levels > 1).halves()]
        remaining = [
            group.where(group.time <= time_limit[group.bag]) for group in groups
        ]
        active = _Processes(*map(np.concatenate, zip(*remaining)))
    return arrays.mix64(min_times.view(np.uint64)).astype(np.uint16)


def pairwise_jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of exact Jaccard similarities between the sets in `left` and `right`."""
    sizes = np.array([len(members) for members in (*left, *right)])
    elements = np.concatenate([*left, *right])
    order = elements.argsort()
    row = arrays.segment_ids(sizes)[order]
    # Only elements present on both sides get a column in the incidence matrix.
    run_starts, counts = arrays.find_runs(elements[order])
    n_left = np.add.reduceat(row < len(left), run_starts, dtype=np.int64)
    is_shared = (n_left > 0) & (n_left < counts)
    row = row[is_shared.repeat(counts)]
    column = arrays.segment_ids(counts[is_shared])

    intersection = np.zeros((len(left), len(right)))
    n_columns = int(is_shared.sum())
    step = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, step):
        block = slice(*column.searchsorted([start, start + step]))
        incidence = np.zeros((len(sizes), min(step, n_columns - start)), np.float32)
        incidence[row[block], column[block] - start] = 1
        intersection += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection / (sizes[: len(left), None] + sizes[len(left) :] - intersection)
