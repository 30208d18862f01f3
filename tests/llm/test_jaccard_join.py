from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.llm import shingles
from lakemart.llm.divide_skip import InvertedIndex
from lakemart.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    index_by_id,
    documents,
    sorted_rows,
    with_conflicting_columns,
    words,
)


def brute_force_jaccard_join(texts, threshold=Fraction(3, 4), width=5):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return {
        i: (len(shingle_sets[i]), components[i], degrees[i], 1)
        for i in range(len(shingle_sets))
    }


def generate_near_duplicates(seed):
    """Generate near-duplicate chains and clusters around the threshold, some sharing a passage."""
    rng = Random(seed)
    texts = [None, "", " \t\n", "One", "one", "É", "é", "a b", "a b"]
    passage = words(rng, 30)
    for cluster_size in (1, 1, 2, 2, 3, 5, 8, 30, 150):
        base_tokens = words(rng, rng.randint(3, 120)) + passage * rng.randint(0, 1)
        for _ in range(cluster_size):
            tokens = list(base_tokens)
            for _ in range(rng.randint(0, 3)):
                tokens[rng.randrange(len(tokens))] = words(rng, 1)[0]
            texts.append(
                rng.choice(" \n").join(tokens[: len(tokens) - rng.choice((0, 0, 9))])
            )
            base_tokens = tokens if rng.random() < 0.1 else base_tokens
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("segment_shingles", [900, 250_000])
def test_components_and_degrees_match_brute_force(spark, monkeypatch, segment_shingles):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 3_000)
    texts = generate_near_duplicates(segment_shingles)
    result_df = jaccard_join(documents(spark, texts), segment_shingles=segment_shingles)
    assert index_by_id(result_df) == brute_force_jaccard_join(texts)


def test_matches_brute_force_with_custom_threshold_and_width(spark, either_join):
    rng = Random(3)
    texts = [" ".join(words(rng, rng.randint(0, 12), 4)) for _ in range(200)]
    result_df = jaccard_join(
        documents(spark, texts), 0.6, width=2, segment_shingles=1_500
    )
    assert index_by_id(result_df) == brute_force_jaccard_join(texts, Fraction(3, 5), 2)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = [f"w{i}" for i in range(200_000)]
    texts = ["a b c d e f g", "a b c d e f g h", "a b c d e f g x y", " ".join(tokens)]
    texts += [" ".join(tokens[:140_000]), " ".join(tokens[:-1])]
    actual = index_by_id(
        jaccard_join(documents(spark, texts)).select("doc_id", "component_id")
    )
    assert actual == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 3}


def test_deduplication_keeps_one_document_per_component(spark):
    texts = generate_near_duplicates(11)
    expected_ids = {
        doc_id
        for doc_id, row in brute_force_jaccard_join(texts).items()
        if row[1] == doc_id
    }
    deduped_df = drop_near_duplicates(documents(spark, texts), segment_shingles=900)
    assert set(index_by_id(deduped_df)) == expected_ids


def test_deduplication_handles_edge_cases_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (-7, "a b"),
        (1, "A  B"),
        (2, None),
        (3, None),
    ]
    rows += [(4, "c d"), (4, "c d"), (5, "e"), (5, "e f g h i j k")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [*rows[:3], *rows[4:7], rows[-1]]
    assert sorted_rows(deduped_df.select("doc_id", "text")) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=60)
@given(st.randoms(use_true_random=True), st.integers(1, 6), st.integers(0, 400))
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(
    rng, min_overlap, id_limit
):
    token_sets = [
        {rng.randint(0, 8) + set_id // 40 for _ in range(6)} for set_id in range(400)
    ]
    query = {rng.randint(0, 20) for _ in range(10)}
    index = InvertedIndex(
        np.array([t for tokens in token_sets for t in tokens]),
        np.array([*map(len, token_sets)]),
    )
    matched_ids, overlaps = index.search(np.array(sorted(query)), min_overlap, id_limit)
    expected = {
        i: len(tokens & query) for i, tokens in enumerate(token_sets[:id_limit])
    }
    assert dict(zip(matched_ids, overlaps)) == {
        i: overlap for i, overlap in expected.items() if overlap >= min_overlap
    }
