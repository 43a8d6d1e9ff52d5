"""Test top-k retrieval against brute-force scoring of all user-product pairs."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.functions import kernels
from cartcast.operators.retrieval import best_products
from cartcast.operators.scoring import FactorModel
from tests.support import collect_sorted_rows

USER_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "features": pa.list_(pa.float64()),
        "excluded": pa.list_(pa.int64()),
    }
)

# Sample from a few distinct values so that ties, zero vectors and negative scores are common.
VECTOR_STRATEGY = st.lists(
    st.sampled_from([-2.0, -0.3, 0.0, 0.1, 0.7, 5.0]), min_size=3, max_size=3
)
PRODUCT_ID_STRATEGY = st.integers(-5, 30)


def brute_force_top_k(users, products, k):
    rows = []
    for user, user_vector, excluded in users:
        scores = {
            product: float(np.cumsum(np.multiply(user_vector, product_vector))[-1])
            for product, product_vector in products.items()
            if product not in excluded
        }
        top_k = sorted(scores, key=lambda product: (-scores[product], product))[:k]
        rows += [
            (user, product, scores[product], rank)
            for rank, product in enumerate(top_k, 1)
        ]
    return sorted(rows)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(VECTOR_STRATEGY, st.lists(PRODUCT_ID_STRATEGY)), max_size=6),
    st.dictionaries(PRODUCT_ID_STRATEGY, VECTOR_STRATEGY),
    st.integers(1, 6),
)
def test_norm_pruning_preserves_top_k(user_inputs, products, k):
    users = [
        (user, user_vector, excluded)
        for user, (user_vector, excluded) in enumerate(user_inputs)
    ]
    user_table = pa.Table.from_pylist(
        [dict(zip(USER_SCHEMA.names, user)) for user in users], USER_SCHEMA
    )
    matrix = np.array(list(products.values())).reshape(-1, 3)
    factors = kernels.Factors(np.array(list(products), int), matrix)
    with mock.patch.object(kernels, "PRODUCTS_AT_ONCE", 4):
        actual = kernels.top_k_products(user_table, factors, k).to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == brute_force_top_k(
        users, products, k
    )


@pytest.mark.parametrize("block_rows", [1000, 25], ids=["broadcast", "tiled"])
def test_best_products_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    products = {2**40 + n: rng.normal(size=4).tolist() for n in range(300)}
    products[-1] = products[2**40]
    users = [
        (user, rng.normal(size=4).tolist(), list(products)[user::3])
        for user in range(60)
    ]
    users.append((-7, [0.0] * 4, []))
    model = FactorModel(
        spark.createDataFrame(
            users, "user_id long, features array<double>, excluded array<long>"
        ),
        spark.createDataFrame(
            list(products.items()), "item_id long, features array<double>"
        ),
        "item_id",
        rank=4,
    )
    assert sorted(
        collect_sorted_rows(best_products(model, 5, block_rows))
    ) == brute_force_top_k(users, products, 5)
