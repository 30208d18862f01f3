import re
from random import Random

import pytest
from pyspark.sql import functions as F

from lakemart.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
    winnow,
)
from lakemart.runtime import create_small_df
from tests.llm.corpus import (
    index_by_id,
    documents,
    sorted_rows,
    with_conflicting_columns,
    words,
)


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def brute_force_contamination(text, items, window):
    def tokenize(text):
        return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())

    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        width = min(window, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + width])
            for i in range(len(item_tokens) - width + 1)
        } - {()}
        for start in range(len(doc_tokens)):
            if tuple(doc_tokens[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
    ends = sorted(i + 1 for i in matched_positions if i + 1 not in matched_positions)
    return (
        len(doc_tokens),
        len(matched_positions),
        sorted(matched_ids - {None}),
        list(zip(starts, ends)),
    )


@pytest.mark.parametrize("window, shortest", [(10, 10), (10, 6), (4, 1)])
def test_matches_brute_force_on_repetitive_texts(spark, window, shortest):
    rng = Random(shortest)
    vocab_size = 2 if window == 10 else 6
    lengths = [shortest, *(rng.randint(shortest, 14) for _ in range(7))]
    items = [
        (item_id, " ".join(words(rng, length, vocab_size)))
        for item_id, length in enumerate(lengths)
    ]
    texts = [" ".join(words(rng, rng.randint(0, 70), vocab_size)) for _ in range(150)]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), window
    )
    expected = {
        doc_id: brute_force_contamination(text, items, window)
        for doc_id, text in enumerate(texts)
    }
    assert index_by_id(result_df) == expected
    assert 0 < sum(row[1] > 0 for row in expected.values()) < len(texts)


def test_matches_brute_force_on_edge_cases_and_long_texts(spark, either_join):
    passage = "One two, three 4 fünf six seven eight nine ten"
    items = [(1, passage), (1, passage), (2, None), (3, "?!"), (None, "no id")]
    items.append((4, f"zero {passage}"))
    filler = " ".join(words(Random(1), 100_000))
    rows = [
        (1, None),
        (2, ""),
        (None, passage.upper()),
        (3, passage.replace(" ", "\n-")),
    ]
    rows += [(4, passage[4:]), (5, "No-ID"), (5, "other"), (6, f"{filler} {passage}")]
    docs_df = with_conflicting_columns(documents(spark, [*rows, rows[3]]))
    expected = [
        (doc_id, *brute_force_contamination(text, items, 10)) for doc_id, text in rows
    ]
    actual = find_contamination(docs_df, benchmark(spark, items)).collect()
    assert sorted_rows(
        (*row[:4], [*map(tuple, row[4])]) for row in actual
    ) == sorted_rows(expected)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, "fine"),
        (1, "fine"),
        (1, "a leak"),
        (None, "leak"),
        (None, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "Leak!")]))
    assert clean_df.columns == docs_df.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(
        rows[:2] + rows[4:]
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert index_by_id(result_df) == {0: (2, 0, [], [])}


def test_winnowing_selects_sparse_fingerprints_with_bounded_gaps(spark):
    docs_df = documents(spark, [" ".join(words(Random(2), 5_000))])
    positions = docs_df.select(winnow(F.split("text", " "), 10)["position"]).first()[0]
    assert len(positions) < 5_000 / 3
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= 6
    )
