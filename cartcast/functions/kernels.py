"""Numeric kernels with no built-in Spark equivalent.

They use NumPy and Arrow on bounded-size batches that Spark has already partitioned.
"""

import sys
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with task closures so the package needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of products scored per chunk.
PRODUCTS_AT_ONCE = 256
# Relative floating-point tolerance, used only when comparing a score with a bound.
SLACK = 1e-12
WINNERS = pa.schema(
    [
        ("user_id", pa.int64()),
        ("id", pa.int64()),
        ("score", pa.float64()),
        ("rank", pa.int32()),
    ]
)


class Factors(NamedTuple):
    """IDs and their latent factor vectors, one row per ID."""

    ids: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, rank: int) -> "Factors":
        """Build from Arrow data with a leading ID column and a `features` column."""
        return cls(
            np.asarray(batch.column(0), dtype=np.int64),
            to_matrix(batch["features"], rank),
        )

    def take(self, indices: np.ndarray | slice) -> "Factors":
        return Factors(self.ids[indices], self.features[indices])

    def to_table(self, key: str) -> pa.Table:
        return pa.table({key: self.ids, "features": to_list_array(self.features)})


class Ratings(NamedTuple):
    """Sparse ratings for a batch of users, with row indices into the batch and `products`."""

    user_rows: np.ndarray
    product_rows: np.ndarray
    affinities: np.ndarray
    user_count: int
    products: Factors

    @classmethod
    def of(cls, lists: pa.Array, products: Factors) -> "Ratings":
        """Build from a list of (product ID, affinity) per user. `products` must be sorted by ID."""
        ids, affinities = map(np.asarray, pc.list_flatten(lists).flatten())
        user_rows = np.asarray(pc.list_parent_indices(lists))
        return cls(
            user_rows,
            np.searchsorted(products.ids, ids),
            affinities,
            len(lists),
            products,
        )

    def fit_users(self, regularization: float) -> np.ndarray:
        """Fit each user's factors to their ratings with ridge regression."""
        features = self.products.features[self.product_rows]
        equations = build_normal_equations(
            self.user_rows, self.user_count, features, self.affinities
        )
        return solve_ridge(equations, features.shape[1], regularization)

    def product_equations(self, user_features: np.ndarray) -> np.ndarray:
        """Return this batch's contribution to each product's normal equations."""
        features = user_features[self.user_rows]
        return build_normal_equations(
            self.product_rows, len(self.products.ids), features, self.affinities
        )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(
        len(lists), width
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def equation_width(rank: int) -> int:
    """Return the number of values in one ID's packed normal equations.

    They are the upper triangle of the Gram matrix, the right-hand side and the rating count.
    """
    return rank * (rank + 1) // 2 + rank + 1


def build_normal_equations(
    indices: np.ndarray, size: int, features: np.ndarray, affinities: np.ndarray
) -> np.ndarray:
    """Build normal equations for `size` IDs from each rating's ID index and fixed-side factors."""
    columns = np.ascontiguousarray(features.T)
    gram = (columns[i] * columns[j] for i, j in zip(*np.triu_indices(len(columns))))
    terms = chain(
        gram, (column * affinities for column in columns), [np.ones(len(indices))]
    )
    return np.stack([np.bincount(indices, term, size) for term in terms], axis=1)


def solve_ridge(equations: np.ndarray, rank: int, regularization: float) -> np.ndarray:
    """Solve each ID's normal equations with an L2 penalty of `regularization` per rating."""
    i, j = np.triu_indices(rank)
    systems = np.zeros((len(equations), rank, rank))
    systems[:, i, j] = systems[:, j, i] = equations[:, : len(i)]
    systems += regularization * equations[:, -1, None, None] * np.eye(rank)
    return np.linalg.solve(systems, equations[:, len(i) : -1, None])[:, :, 0]


def top_k_products(
    users: pa.Table | pa.RecordBatch,
    products: Factors,
    k: int,
    decimals: int | None = None,
) -> pa.Table:
    """Return each user's top `k` products by score, then ID, skipping those in `excluded`.

    A score is bounded by the product of the two vector norms. Products are therefore scanned in
    descending norm order, and a user is pruned once the bound falls below their k-th best score.
    If `decimals` is set, scores are compared after rounding half up to that many places.
    """
    user_ids, user_features = Factors.of(users, products.features.shape[1])
    sorted_products = products.take(
        np.argsort(-np.linalg.norm(products.features, axis=1))
    )
    user_norms = np.linalg.norm(user_features, axis=1)
    rounding_tol = 0.0 if decimals is None else 10.0**-decimals
    tol = rounding_tol + SLACK * user_norms * np.linalg.norm(
        sorted_products.features[:1]
    )
    scores = np.full((len(user_features), k), -np.inf)
    ids = np.zeros((len(user_features), k), np.int64)

    for start in range(0, len(products.ids), PRODUCTS_AT_ONCE):
        chunk = sorted_products.take(slice(start, start + PRODUCTS_AT_ONCE))
        active = np.flatnonzero(
            user_norms * np.linalg.norm(chunk.features[0]) + tol >= scores[:, -1]
        )
        if not len(active):
            break
        estimates = user_features[active] @ chunk.features.T
        if "excluded" in users.column_names:
            estimates[
                _membership_indices(users["excluded"].take(active), chunk.ids)
            ] = -np.inf
        threshold = (
            np.partition(np.hstack([scores[active], estimates]), -k)[:, -k]
            - tol[active]
        )
        rows, columns = np.nonzero(
            (estimates >= threshold[:, None]) & (estimates > -np.inf)
        )
        # Sum term by term so equal factors give equal scores, which matmul doesn't guarantee.
        exact = sum(
            a[rows] * b[columns]
            for a, b in zip(user_features[active].T, chunk.features.T)
        )
        top_k = (scores[active], ids[active])
        candidates = (rows, exact, chunk.ids[columns])
        scores[active], ids[active] = _merge_top_k(*top_k, *candidates, decimals)

    rows, positions = np.nonzero(scores > -np.inf)
    result_columns = [
        user_ids[rows],
        ids[rows, positions],
        scores[rows, positions],
        positions + 1,
    ]
    return pa.table(result_columns, schema=WINNERS)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
    decimals: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into the given `rows` and return each row's top-k scores and IDs."""
    n_rows, k = scores.shape
    rows = np.concatenate([np.repeat(np.arange(n_rows), k), rows])
    scores = np.concatenate([scores.ravel(), new_scores])
    ids = np.concatenate([ids.ravel(), new_ids])
    order = np.lexsort((ids, -_quantize_scores(scores, decimals), rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(n_rows))[:, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]


def _quantize_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    """Scale scores by `10**decimals` and round half up; a no-op if `decimals` is None."""
    if decimals is None:
        return scores
    return np.trunc(scores * 10.0**decimals + np.copysign(0.5, scores))


def _membership_indices(
    lists: pa.Array, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices where `lists[row]` contains `ids[column]`."""
    columns = pc.index_in(pc.list_flatten(lists), pa.array(ids))
    rows = pc.filter(pc.list_parent_indices(lists), pc.is_valid(columns))
    return np.asarray(rows, dtype=int), np.asarray(pc.drop_null(columns), dtype=int)
