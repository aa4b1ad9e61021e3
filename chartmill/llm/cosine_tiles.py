"""Find similar vector pairs within one task, using tiled comparisons along the principal axes.

The remainder of a partial dot product is at most the product of the two suffix norms
(Cauchy-Schwarz). Each group of dimensions therefore tightens an upper bound on the cosine
similarity, from 1 down to the exact value.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Vectors per tile side, chosen so that a tile's upper bounds fit in the CPU cache.
TILE_VECTORS = 320
# Dot products are accumulated in this many steps, and the upper bound is checked after each.
N_STEPS = 4
# Once less than this fraction of a tile's pairs remains, per-pair dot products are cheaper.
_SPARSE_THRESHOLD = 1 / 64
# Exceeds the rounding error of a cosine. Pairs this close to the threshold are recomputed.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Strip:
    """A batch of vectors that are adjacent along the first axis, spanning `low` to `high`.

    `factors` holds one matrix per step: the step's coordinates, the suffix norm after the step,
    and the suffix norm before it.
    """

    numbers: np.ndarray
    factors: list[np.ndarray]
    low: float
    high: float

    @classmethod
    def of(cls, indices: np.ndarray, rotated: np.ndarray) -> "Strip":
        offsets = [rotated.shape[1] * step // N_STEPS for step in range(N_STEPS + 1)]
        suffix_norms = {
            offset: np.linalg.norm(rotated[:, offset:], axis=1) for offset in offsets
        }
        factors = [
            np.column_stack(
                [rotated[:, start:end], suffix_norms[end], suffix_norms[start]]
            )
            for start, end in zip(offsets, offsets[1:])
        ]
        return cls(indices, factors, rotated[:, 0].min(), rotated[:, 0].max())


def find_similar_pairs(
    vectors: np.ndarray,
    is_left: np.ndarray | None,
    axes: np.ndarray,
    min_cosine: float,
    tile_vectors: int = TILE_VECTORS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the row indices of pairs with cosine similarity of at least `min_cosine`.

    Each pair is yielded once. If `is_left` is given, left rows are compared only with non-left rows.
    Vectors whose dimension does not match `axes` are compared without rotation.
    """

    def normalize_and_rotate(indices: np.ndarray) -> np.ndarray:
        unit_vectors = l2_normalize(vectors[indices])
        return unit_vectors @ axes if vectors.shape[1] == len(axes) else unit_vectors

    def split_into_strips(indices: np.ndarray) -> list[np.ndarray]:
        return [
            indices[start : start + tile_vectors]
            for start in range(0, len(indices), tile_vectors)
        ]

    first_coords = [
        normalize_and_rotate(indices)[:, 0].copy()
        for indices in split_into_strips(np.arange(len(vectors)))
    ]
    order = np.argsort(np.concatenate(first_coords))
    left_order, right_order = (
        (order, order) if is_left is None else _split_by_mask(order, is_left[order])
    )
    right_strips = [
        Strip.of(indices, normalize_and_rotate(indices))
        for indices in split_into_strips(right_order)
    ]
    # Maximum distance along any axis between two unit vectors that meet the threshold.
    max_distance = np.sqrt(2 - 2 * min(min_cosine, 1) + _EPSILON)
    for strip_index, indices in enumerate(split_into_strips(left_order)):
        left_strip = Strip.of(indices, normalize_and_rotate(indices))
        # Negate the last column so each product adds the new suffix bound and subtracts the old one.
        for factor in left_strip.factors:
            factor[:, -1] *= -1
        for right_strip in right_strips[strip_index if is_left is None else 0 :]:
            if (
                max(
                    left_strip.low - right_strip.high, right_strip.low - left_strip.high
                )
                > max_distance
            ):
                continue
            rows, columns, cosines = _prune_pairs(
                left_strip, right_strip, min_cosine - _EPSILON
            )
            if not len(rows):
                continue
            left = left_strip.numbers[rows]
            right = right_strip.numbers[columns]
            is_similar = cosines >= min_cosine
            for pair in np.flatnonzero(cosines <= min_cosine + _EPSILON):
                a, b = vectors[left[pair]], vectors[right[pair]]
                is_similar[pair] = a @ b / np.sqrt((a @ a) * (b @ b)) >= min_cosine
            if is_left is None and right_strip is right_strips[strip_index]:
                is_similar &= rows < columns
            yield left[is_similar], right[is_similar]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class UnionFind:
    """Disjoint sets over `range(size)`, with vectorized union and find operations."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for each `i`."""
        while len(left):
            left, right = np.split(self.least(np.concatenate([left, right])), 2)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def least(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, which is the smallest member of its set."""
        parents = self._parents[nodes]
        while ((grandparents := self._parents[parents]) != parents).any():
            self._parents[nodes] = parents = grandparents
        return parents


def _split_by_mask(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return values[mask], values[~mask]


def _prune_pairs(
    left_strip: Strip, right_strip: Strip, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the rows, columns and cosines of pairs whose upper bound never drops below `threshold`."""
    steps = zip(left_strip.factors, right_strip.factors)
    bounds = np.ones((len(left_strip.numbers), len(right_strip.numbers)))
    for left_factor, right_factor in steps:
        bounds += left_factor @ right_factor.T
        is_candidate = bounds >= threshold
        if np.count_nonzero(is_candidate) < _SPARSE_THRESHOLD * bounds.size:
            break
    rows, columns = np.divmod(np.flatnonzero(is_candidate), bounds.shape[1])
    bounds = bounds[rows, columns]
    for left_factor, right_factor in steps:
        bounds += np.einsum("ij,ij->i", left_factor[rows], right_factor[columns])
        is_candidate = bounds >= threshold
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        bounds = bounds[is_candidate]
    return rows, columns, bounds
