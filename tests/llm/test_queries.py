"""Validate the text reports on the sample tables against SQL, plain Python or held-out labels."""

import hashlib
import struct
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from lakemart.llm import queries
from lakemart.llm.sentence_pieces import read_model
from lakemart.statements import statement
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import index_by_id
from tests.llm.test_pii import REFERENCE_PATTERNS, find_reference_spans
from tests.llm.test_warc import compute_length_and_digest


def read_column_by_id(folder, table, column):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@contextmanager
def without_python_workers(spark):
    """Temporarily set an invalid Python executable so tasks that need a Python worker fail."""
    sc = spark.sparkContext
    original_exec, sc.pythonExec = sc.pythonExec, "no-python-here"
    try:
        yield
    finally:
        sc.pythonExec = original_exec


@pytest.mark.parametrize("name", ["similar_documents", "nearest_vectors"])
def test_report_matches_reference_sql(spark, medium_data, name):
    actual = getattr(queries, name)(spark, medium_data).toArrow()
    assert_same_rows(actual, run_sql(medium_data, statement("llm", name)))


@pytest.mark.parametrize("name", ["benchmark_overlap", "url_verdicts"])
def test_native_report_matches_reference_sql(spark, medium_data, name):
    with without_python_workers(spark):
        actual = getattr(queries, name)(spark, medium_data).toArrow()
    assert_same_rows(actual, run_sql(medium_data, statement("llm", name)))


def test_deduplicates_lines_without_python_workers(spark, small_data):
    with without_python_workers(spark):
        actual = index_by_id(
            queries.documents_without_repeated_lines(spark, small_data)
        )
    texts = read_column_by_id(small_data, "documents", "text")
    lines = [line for text, _ in actual.values() for line in text.splitlines()]
    assert actual.keys() == texts.keys() and len(lines) == len(set(lines))
    removed_count = sum(count for _, count in actual.values())
    assert len(lines) + removed_count == sum(
        len(text.splitlines()) for text in texts.values()
    )


def test_archived_page_digests_match_source_html(spark, small_data):
    pages = read_column_by_id(small_data, "pages", "html")
    expected = {
        page_id: (*compute_length_and_digest(html), "response", None)
        for page_id, html in pages.items()
    }
    assert index_by_id(queries.archived_pages(spark, small_data)) == expected


def test_token_digests_match_sentencepiece(spark, medium_data):
    tokenizer = SentencePieceProcessor(model_proto=read_model(queries.PIECE_MODEL))
    expected = {}
    for doc_id, text in read_column_by_id(medium_data, "documents", "text").items():
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected[doc_id] = (
            len(ids),
            sha256(packed),
            sha256(tokenizer.decode(ids).encode()),
        )
    assert index_by_id(queries.token_round_trip(spark, medium_data)) == expected


def test_pii_report_includes_reference_spans_with_few_extras(spark, medium_data):
    actual, extra_spans = index_by_id(queries.personal_data(spark, medium_data)), []
    for doc_id, text in read_column_by_id(medium_data, "documents", "text").items():
        ref_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        counts = [
            sum(span.startswith(pii_type) for span in ref_spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        *summary, spans = actual[doc_id]
        assert summary == [*counts, sha256(",".join(ref_spans).encode())]
        assert set(ref_spans) <= set(spans.split(","))
        extra_spans += set(spans.split(",")) - {"", *ref_spans}
    # Two adjacent valid card numbers form a single match that is too long for the reference pattern.
    assert {span.partition(":")[0] for span in extra_spans} == {"secret", "card"}
    assert len(extra_spans) < 0.05 * len(actual)


def test_detects_toxicity_in_held_out_documents(spark, large_data):
    labels = read_column_by_id(large_data, "labels", "toxic")
    scores = index_by_id(queries.toxicity_scores(spark, large_data))
    held_out_ids = [doc_id for doc_id in labels if scores[doc_id][0]]
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    flagged_ids = {doc_id for doc_id in held_out_ids if scores[doc_id][2]}
    assert len(toxic_ids & flagged_ids) > 0.9 * max(len(toxic_ids), len(flagged_ids))
