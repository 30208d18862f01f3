import math
from random import Random

import pytest
from pyspark.errors import PythonException

from lakemart.llm.top_k import top_k
from lakemart.runtime import create_small_df
from tests.llm.corpus import sorted_rows, with_conflicting_columns


def make_vectors_df(spark, rows, element_type="long"):
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        others = (row for row in candidates if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted_rows(rows)


@pytest.mark.parametrize("block_components", [150, 1 << 19])
def test_matches_brute_force_on_sparse_vectors_with_ties(spark, block_components):
    rng = Random(1)
    rows = [
        (i - 50, rng.choices((0, 0, 0, 1, -1, 2), k=rng.randint(0, 8)))
        for i in range(200)
    ]
    queries_df = make_vectors_df(spark, rows[::4])
    candidates_df = make_vectors_df(spark, rows)
    result_df = top_k(queries_df, candidates_df, 5, block_components=block_components)
    assert sorted_rows(result_df) == brute_force_top_k(rows[::4], rows, 5)


def test_ignores_invalid_and_duplicate_rows(spark):
    valid = [(1, [1.0, 0.5]), (2, [2.0]), (3, [])]
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, [*valid, *valid, (2, [1.0]), *invalid], "float")
    )
    assert sorted(map(tuple, top_k(df, df, 5).collect())) == sorted(
        brute_force_top_k(valid, valid, 5)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**31 + 1]), (2, [2**30 + 1])]
    result_df = top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 1)
    assert sorted_rows(result_df) == brute_force_top_k(rows, rows, 1)


def test_raises_on_score_overflow(spark):
    df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(df, df, 1).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_k(df, empty_df, 3).collect() == top_k(empty_df, df, 3).collect() == []
    assert sorted_rows(top_k(df, df, 3, exclude_self=False)) == [(1, 1, 1, 1)]
