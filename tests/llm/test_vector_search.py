"""Branch-and-bound top-k search returns exactly the same results as brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from billrelay.llm.vector_search import top_k
from tests.support import bag, get_physical_plan


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def brute_force_top_k(vectors, query_ids, k):
    expected = {}
    for query in query_ids:
        scores = sorted(
            (-(vectors[query] * vectors[n]).sum().item(), n)
            for n in range(len(vectors))
            if n != query
        )
        expected |= {
            (query, rank, n, -score): 1 for rank, (score, n) in enumerate(scores[:k], 1)
        }
    return expected


@pytest.mark.parametrize(
    "element, block_values", [("long", 1 << 20), ("long", 4_000), ("double", 30_000)]
)
def test_search_matches_brute_force_with_clusters_ties_and_unequal_norms(
    spark, element, block_values
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 50)) * rng.choice([3, 20, 60], size=(1500, 1))
    vectors[500:700] = vectors[0] + rng.normal(size=(200, 50))
    vectors[1000:] = vectors[10]
    vectors[20] = 0
    vectors = vectors.astype(np.int64) if element == "long" else vectors
    df = table(spark, enumerate(vectors.tolist()), element)
    result_df = top_k(df.filter("vec_id % 10 = 0"), df, 5, block_values=block_values)
    assert not [
        name
        for name in ("Cartesian", "NestedLoop", "Broadcast")
        if name in get_physical_plan(result_df)
    ]
    assert bag(result_df) == brute_force_top_k(vectors, range(0, 1500, 10), 5)


def test_handles_invalid_vectors_mixed_dimensions_and_duplicate_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [
        (None, [9.0, 9.0]),
        (5, None),
        (6, [None, 9.0]),
        (7, [nan, 9.0]),
        (8, [inf, 9.0]),
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, [-1.0, 0.0, 7.0]),
        (4, [5.0, 5.0]),
        (4, [1.0, 1.0]),
    ]
    df = table(spark, invalid_rows + valid_rows, "float").withColumns(
        {"score": lit("x"), "id": lit(1)}
    )
    expected = {
        (0, 1, 1, 3.0): 1,
        (0, 2, 4, 3.0): 1,
        (0, 3, 2, 0.0): 1,
        (0, 4, 3, -1.0): 1,
    }
    assert bag(top_k(df.filter("vec_id IN (0, 5, 7)"), df, 10)) == expected
    assert bag(top_k(df.filter("vec_id = 0"), df, 1, skip_own_id=False)) == {
        (0, 1, 0, 5.0): 1
    }


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_at_max_long(
    spark,
):
    big = 3_000_000_000
    df = table(
        spark, [(0, [big, 1]), (1, [big, 1]), (2, [big, 2]), (3, [big * big, 0])]
    )
    expected = {
        (1, 3, 2**63 - 1): 1,
        (2, 2, big * big + 2): 1,
        (3, 1, big * big + 1): 1,
    }
    assert (
        bag(top_k(df.filter("vec_id = 0"), df, 3), "rank", "vec_id", "score")
        == expected
    )


def test_long_vectors_are_not_truncated_among_short_vectors(spark):
    short_vectors = [(vec_id, [vec_id % 100, 1]) for vec_id in range(2, 3000)]
    df = table(spark, [(0, [1] * 300_000), (1, [0] * 199_999 + [500]), *short_vectors])
    assert bag(top_k(df.filter("vec_id IN (0, 2)"), df, 1)) == {
        (0, 1, 1, 500): 1,
        (2, 1, 99, 199): 1,
    }


def test_returns_no_rows_without_queries_or_candidates(spark):
    df = table(spark, [(0, [1])])
    empty_df = table(spark, [])
    assert (
        top_k(df, empty_df, 5).collect()
        == top_k(empty_df, df, 5).collect()
        == top_k(df, df, 5).collect()
        == []
    )
