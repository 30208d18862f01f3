"""Exact top-k inner product search with term-at-a-time scoring.

Candidates and queries are partitioned into blocks of bounded size, with one task per block pair.
Each task builds an inverted index of its candidates, with one posting list per dimension. For each
non-zero query component, it scatter-adds that dimension's weighted postings into a dense score
array, then selects the top k with a partial sort. Spark merges the per-block results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakemart.llm.batches import (
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

BLOCK_COMPONENTS = 1 << 19


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` candidates: `query_id`, 1-based `rank`, candidate id and `score`.

    Scores are exact 64-bit integers if both inputs have integer vectors, and doubles otherwise.
    Potential integer overflow raises an error. Ties are broken by ascending id. With
    `exclude_self`, a query never matches its own id. `block_components` only affects task size.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column, numeric_type)
        for df in (queries, candidates)
    )
    block_counts = {
        "query_block": _count_blocks(queries, block_components),
        "candidate_block": _count_blocks(candidates, block_components),
    }

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_block(queries, candidates, k, exclude_self)

    block_pairs = _group_by_block_pair(queries, block_counts, "query_block").cogroup(
        _group_by_block_pair(candidates, block_counts, "candidate_block")
    )
    block_top_k = block_pairs.applyInArrow(
        search, f"query_id long, id long, score {numeric_type}"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = block_top_k.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, numeric_type: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(f"array<{numeric_type}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return vectors.where(F.col("id").isNotNull() & is_finite)


def _count_blocks(vectors: DataFrame, block_components: int) -> int:
    num_components = vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    return math.ceil(num_components / block_components)


def _group_by_block_pair(
    vectors: DataFrame, block_counts: dict[str, int], hashed_side: str
) -> GroupedData:
    """Hash each vector to one block of `hashed_side` and replicate it across the other side."""
    df = vectors.groupBy(F.col("id").alias("id")).agg(F.max("vector").alias("vector"))
    for side, num_blocks in block_counts.items():
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        df = df.withColumn(
            side,
            (
                F.pmod(F.hash("id"), F.lit(num_blocks))
                if side == hashed_side
                else all_blocks
            ),
        )
    return df.groupBy(*block_counts)


def _build_postings(vectors: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and values of the non-zero entries in each dimension."""
    values, lengths = flatten_list_array(vectors)
    nonzero_idx = np.flatnonzero(values)
    rows = lengths_to_parent_indices(lengths)[nonzero_idx].astype(np.intp)
    terms = nonzero_idx - lengths_to_offsets(lengths)[rows]
    order = np.argsort(terms, kind="stable")
    split_points = np.cumsum(np.bincount(terms))[:-1]
    rows = np.split(rows[order], split_points)
    weights = np.split(values[nonzero_idx][order], split_points)
    return list(zip(rows, weights, strict=True))


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    candidates = candidates.sort_by("id")
    candidate_ids = np.asarray(candidates["id"])
    postings = _build_postings(candidates["vector"])
    max_abs_weights = np.array(
        [np.abs(weights.astype(float)).max(initial=0) for _, weights in postings]
    )
    values, lengths = flatten_list_array(queries["vector"])
    offsets = lengths_to_offsets(lengths)
    query_ids = np.asarray(queries["id"])

    match_indices = [np.empty(0, np.intp)]
    match_scores = [values[:0]]
    for query_id, start, end in zip(query_ids, offsets[:-1], offsets[1:], strict=True):
        query = values[start:end][: len(postings)]
        if (
            query.dtype.kind == "i"
            and np.abs(query.astype(float)) @ max_abs_weights[: len(query)] >= 2.0**63
        ):
            raise OverflowError(
                f"The scores of query {query_id} may not fit into 64 bits"
            )
        scores = np.zeros(len(candidate_ids), values.dtype)
        for term in np.flatnonzero(query):
            rows, weights = postings[term]
            np.add.at(scores, rows, query[term] * weights)
        top_idx = _top_k_indices(scores, k + 1)
        top_idx = (
            top_idx[candidate_ids[top_idx] != query_id] if exclude_self else top_idx
        )[:k]
        match_indices.append(top_idx)
        match_scores.append(scores[top_idx])
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, [len(top_idx) for top_idx in match_indices[1:]]
            ),
            "id": candidate_ids[np.concatenate(match_indices)],
            "score": np.concatenate(match_scores),
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, highest first, breaking ties by ascending index."""
    candidate_idx = np.arange(len(scores))
    if len(scores) > k:
        candidate_idx = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidate_idx[np.argsort(-scores[candidate_idx], kind="stable")[:k]]
