"""Executor-side top-k search: store vector shards and search them, pruning shards and blocks by score upper bounds."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardlens.llm import shared_files
from cardlens.operators.batches import flat

DOCS_PER_BLOCK = 8

# Query batch size, reduced when a single step could otherwise produce more than SCORES_PER_STEP scores.
QUERIES_PER_STEP = 64
SCORES_PER_STEP = 2**20


@dataclass(frozen=True)
class Shard:
    """A non-empty array of ids, with one row of `vectors` per id."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dim: int) -> "Shard":
        """Build a shard from the `vec_id` and `vector` columns, zero-padding vectors shorter than `dim`."""
        vectors = np.zeros((len(rows), dim), np.int64)
        vectors[
            np.arange(dim) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        ] = flat(rows["vector"])
        return cls(rows["vec_id"].to_numpy(), vectors)

    @classmethod
    def read(cls, directory: str, name: str) -> "Shard":
        with shared_files.open_random_access(directory, name) as file:
            return cls(np.load(file), np.load(file).astype(np.int64))

    def write(self, directory: str, name: str) -> None:
        """Write the shard, downcasting the vectors to the smallest signed integer type that fits."""
        with shared_files.create(directory, name) as file:
            np.save(file, self.ids)
            np.save(
                file,
                self.vectors.astype(
                    np.min_scalar_type(min(self.vectors.min(), ~self.vectors.max(), -1))
                ),
            )

    def extremes(self) -> np.ndarray:
        """Return the per-term maxima followed by the per-term minima."""
        return np.append(self.vectors.max(axis=0), self.vectors.min(axis=0))


def score_upper_bounds(queries: np.ndarray, extremes: np.ndarray) -> np.ndarray:
    """Return a score upper bound for each query and each column of per-term maxima and minima in `extremes`."""
    return np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]) @ extremes


class ShardSearch:
    """Top-k search for a batch of queries over a set of shards, each summarized by one row of `extremes`.

    A query's floor is its pruning threshold: a lower bound on its k-th best score that rises as shards are searched.
    """

    def __init__(
        self,
        queries: Shard,
        extremes: np.ndarray,
        k: int,
        exclude_self: bool,
        floors: list[int | None] | None,
    ):
        # Floating-point products are much faster, and exact as long as every sum fits in the mantissa.
        max_abs_score = (
            queries.vectors.shape[1]
            * int(np.abs(queries.vectors).max())
            * int(np.abs(extremes).max())
        )
        self._kind = (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**53 else object
        )
        self._query_ids, self._queries = queries.ids, queries.vectors.astype(self._kind)
        self._k = k
        self._skip_own = exclude_self
        n_queries = len(queries.ids)
        self._bounds = score_upper_bounds(self._queries, extremes.astype(self._kind).T)
        self._floors = np.array(
            [
                -np.inf if floor is None else floor
                for floor in floors or [None] * n_queries
            ],
            self._kind,
        )
        self._ids, self._scores = np.zeros((n_queries, k), np.int64), np.full(
            (n_queries, k), -np.inf, self._kind
        )

    def hits(self, read_shard: Callable[[int], Shard]) -> pa.Table:
        """Return the top-k hits as `query_id`, `vec_id` and `score`.

        A shard is read only if its upper bound reaches the floor of at least one query.
        """
        for shard_idx in np.argsort(-self._bounds.sum(axis=0)).tolist():
            active_queries = np.flatnonzero(self._bounds[:, shard_idx] >= self._floors)
            if len(active_queries):
                self._visit(read_shard(shard_idx), active_queries)
        is_hit = self._scores != -np.inf
        columns = [
            self._query_ids[np.nonzero(is_hit)[0]],
            self._ids[is_hit],
            self._scores[is_hit].astype(np.int64),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _visit(self, shard: Shard, active_queries: np.ndarray) -> None:
        ids, ranks = np.unique(shard.ids, return_inverse=True)
        index = BlockIndex(shard.vectors.astype(self._kind), ranks)
        candidates = []
        self_rows = np.searchsorted(ids, self._query_ids).clip(max=len(ids) - 1)
        excluded_rows = np.where(
            (ids[self_rows] == self._query_ids) & self._skip_own, self_rows, -1
        )
        batch_size = max(1, min(QUERIES_PER_STEP, SCORES_PER_STEP // len(ids)))
        for start in range(0, len(active_queries), batch_size):
            batch = active_queries[start : start + batch_size]
            rows, scores = index.search(
                self._queries[batch], self._k, excluded_rows[batch], self._floors[batch]
            )
            is_hit = rows < len(ids)
            candidates.append(
                (batch[np.nonzero(is_hit)[0]], ids[rows[is_hit]], scores[is_hit])
            )
        self._ids, self._scores = _merge_top_k(
            self._ids, self._scores, *map(np.concatenate, zip(*candidates))
        )
        self._floors = np.maximum(self._floors, self._scores[:, -1])


class BlockIndex:
    """Vectors grouped into consecutive blocks, each with a forward index and per-term maxima and minima.

    `rows` assigns each vector a zero-based row number that is used to break ties. It defaults to input order.
    """

    def __init__(self, vectors: np.ndarray, rows: np.ndarray | None = None):
        self.size, self.blocks_scored = len(vectors), 0
        self._rows = np.append(
            np.arange(self.size) if rows is None else rows,
            np.full(DOCS_PER_BLOCK, self.size),
        )
        padded = vectors[
            np.arange(-(-self.size // DOCS_PER_BLOCK) * DOCS_PER_BLOCK).clip(
                max=self.size - 1
            )
        ]
        self._forward = padded.reshape(-1, DOCS_PER_BLOCK, vectors.shape[1])
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        ).T

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        floors: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and scores of each query's top `k` hits at or above its floor, skipping its excluded row.

        Empty result slots use `size` as a sentinel row number.
        """
        bounds = score_upper_bounds(queries, self._extremes)
        order = np.argsort(-bounds, axis=1)
        rows = np.full((len(queries), k), self.size)
        scores = np.full((k, len(queries)), floors, queries.dtype).T
        active, n_visited = np.arange(len(queries)), 0
        while n_visited < len(self._forward):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, order[active, n_visited]] >= scores[active, -1]
            ]
            if not len(active):
                break
            # Doubling the step keeps the number of calls low and scores at most twice the necessary blocks.
            step = max(1, n_visited)
            blocks = order[active, n_visited : n_visited + step]
            new_scores = self._score(queries[active], blocks)
            query_idx, pos = np.divmod(
                np.flatnonzero(new_scores >= scores[active, -1:]), new_scores.shape[1]
            )
            new_rows = self._rows[
                blocks[query_idx, pos // DOCS_PER_BLOCK] * DOCS_PER_BLOCK
                + pos % DOCS_PER_BLOCK
            ]
            valid = (new_rows < self.size) & (
                new_rows != excluded_rows[active[query_idx]]
            )
            rows, scores = _merge_top_k(
                rows,
                scores,
                active[query_idx[valid]],
                new_rows[valid],
                new_scores[query_idx, pos][valid],
            )
            n_visited, self.blocks_scored = (
                n_visited + step,
                self.blocks_scored + blocks.size,
            )
        return rows, scores

    def _score(self, queries: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Score each query against its row of `blocks`. A block shared by several queries is read only once."""
        is_requested = np.bincount(blocks.ravel(), minlength=len(self._forward)) > 0
        vectors = self._forward[is_requested]
        products = (queries @ vectors.reshape(-1, queries.shape[1]).T).reshape(
            -1, DOCS_PER_BLOCK
        )
        indices = (np.cumsum(is_requested) - 1).take(blocks) + len(vectors) * np.arange(
            len(queries)
        )[:, None]
        return products.take(indices, axis=0).reshape(len(queries), -1)


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    query_indices: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_queries, k = rows.shape
    query_indices = np.append(np.repeat(np.arange(n_queries), k), query_indices)
    rows = np.append(rows, new_rows)
    scores = np.append(scores, new_scores)
    order = np.lexsort((rows, -scores, query_indices))
    top_k = order[
        np.searchsorted(query_indices[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return rows[top_k], scores[top_k]
