"""Top-k search over integer vectors with block-max pruning, run by each task on its corpus shard.

Based on Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(2024). Each dimension maps to two terms, one per sign, so upper bounds hold for signed weights.
"""

from collections.abc import Iterator

import numpy as np

from chartmill.llm.arrays import run_start_mask

BLOCK_SIZE = 64

# Limits on the upper bounds held per query batch and the unranked candidates buffered per step.
_BOUNDS_PER_BATCH = 2**20
_CANDIDATES_PER_BATCH = 2**19

_INT64_MAX = np.iinfo(np.int64).max
# Sentinel (score, id) threshold that every candidate outranks.
NO_THRESHOLD = (np.iinfo(np.int64).min, _INT64_MAX)


class TopKAccumulator:
    """Running top `k` candidates per query, ordered by descending score and then ascending id.

    Each slot starts at the query's (score, id) threshold from `floors` until it is outranked.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self._floors = floors
        self.scores = np.repeat(floors[:, :1], k, axis=1)
        self.ids = np.repeat(floors[:, 1:], k, axis=1)

    def would_take(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask, one row per query, of entries that outrank the query's k-th candidate."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def take(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge new candidates into the current top k."""
        affected = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.concatenate([query_indices, np.repeat(affected, k)])
        scores = np.concatenate([scores, self.scores[affected].ravel()])
        ids = np.concatenate([ids, self.ids[affected].ravel()])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.flatnonzero(run_start_mask(query_indices[order]))[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every retained candidate."""
        filled = (self.scores != self._floors[:, :1]) | (
            self.ids != self._floors[:, 1:]
        )
        return np.nonzero(filled)[0], self.ids[filled], self.scores[filled]


class BlockMaxIndex:
    """Documents in blocks of `block_size`, each with a forward index and per-term maxima.

    Documents are first reordered so that similar ones are adjacent, which tightens the bounds.
    `n_scored` counts the (query, block) pairs scored across all searches.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_size: int = BLOCK_SIZE
    ):
        blocks = sorted(
            _bisect_into_blocks(vectors, np.argsort(ids), block_size),
            key=lambda b: ids[b].min(),
        )
        self._ids = [ids[block] for block in blocks]
        self._forward = [vectors[block].T for block in blocks]
        self._least_ids = np.array([block_ids.min() for block_ids in self._ids])
        max_weights = np.stack(
            [weights.max(axis=1) for weights in self._forward], axis=1
        )
        min_weights = np.stack(
            [weights.min(axis=1) for weights in self._forward], axis=1
        )
        self._term_maxima = np.concatenate([max_weights, -min_weights])
        self._largest = (
            np.maximum(max_weights, -min_weights).max(axis=1).astype(np.float64)
        )
        self.n_scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        floors: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each query's top `k`, skipping its excluded id.

        `floors` holds one threshold per query: the (score, id) of its k-th candidate from other
        searches. Only candidates that outrank the threshold are considered.
        """
        if floors is None:
            floors = np.tile(NO_THRESHOLD, (len(queries), 1))
        batch_size = max(_BOUNDS_PER_BATCH // max(len(self._ids), k), 1)
        results = []
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            excluded = None if excluded_ids is None else excluded_ids[batch]
            top_k = TopKAccumulator(floors[batch], k)
            self._search_batch(queries[batch], excluded, top_k)
            query_indices, ids, scores = top_k.found()
            results.append((query_indices + start, ids, scores))
        return tuple(map(np.concatenate, zip(*results)))

    def _search_batch(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        top_k: TopKAccumulator,
    ) -> None:
        """Scan each query's blocks by descending upper bound until one cannot enter its top k.

        Queries advance in lockstep, doubling the number of blocks per step, so all queries that
        need a block in the same step share one matrix multiplication.
        """
        queries = queries.astype(
            _select_exact_dtype((np.abs(queries) @ self._largest).max())
        )
        bounds = _inner_products(
            np.maximum(np.hstack([queries, -queries]), 0), self._term_maxima
        )
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)

        active, n_visited = np.arange(len(queries)), 0
        while len(active) and n_visited < len(self._ids):
            step = slice(n_visited, 2 * n_visited + 1)
            blocks = order[active, step]
            upper_bounds = bounds[active, step]
            is_competitive = top_k.would_take(
                active, upper_bounds, self._least_ids[blocks]
            )
            query_indices = active[np.nonzero(is_competitive)[0]]
            self._score(
                queries, excluded_ids, query_indices, blocks[is_competitive], top_k
            )
            active = active[is_competitive[:, -1]]
            n_visited = step.stop

    def _score(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        query_indices: np.ndarray,
        blocks: np.ndarray,
        top_k: TopKAccumulator,
    ) -> None:
        """Score (query, block) pairs using the forward indexes and update `top_k`."""
        self.n_scored += len(blocks)
        order = np.argsort(blocks, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(blocks[order]))
        unique_blocks = blocks[order[run_starts]]
        buffer = []
        n_buffered = 0
        for block, block_queries in zip(
            unique_blocks, np.split(query_indices[order], run_starts[1:])
        ):
            scores = _inner_products(queries[block_queries], self._forward[block])
            ids = self._ids[block]
            is_candidate = top_k.would_take(block_queries, scores, ids)
            if excluded_ids is not None:
                is_candidate &= excluded_ids[block_queries, None] != ids
            rows, columns = np.nonzero(is_candidate)
            buffer.append((block_queries[rows], scores[rows, columns], ids[columns]))
            n_buffered += len(rows)
            if n_buffered >= _CANDIDATES_PER_BATCH or block == unique_blocks[-1]:
                top_k.take(*map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0


def _bisect_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Yield blocks of row indices by recursively bisecting on the highest-variance dimension."""
    if len(rows) <= block_size:
        yield rows
        return
    weights = vectors[rows]
    rows = rows[np.argsort(weights[:, weights.var(axis=0).argmax()], kind="stable")]
    del weights
    mid = -(-len(rows) // (2 * block_size)) * block_size
    yield from _bisect_into_blocks(vectors, rows[:mid], block_size)
    yield from _bisect_into_blocks(vectors, rows[mid:], block_size)


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents every partial sum of an inner product exactly."""
    if max_sum < 2**24:
        return np.float32
    return np.float64 if max_sum < 2**52 else object


def _inner_products(queries: np.ndarray, weights: np.ndarray) -> np.ndarray:
    products = queries @ weights.astype(queries.dtype)
    if products.dtype == object:
        products = np.clip(products, -_INT64_MAX, _INT64_MAX)
    return products.astype(np.int64)
