from random import Random
from types import SimpleNamespace

import pytest
from sentencepiece import SentencePieceProcessor

from lakemart.llm import sentence_pieces
from lakemart.llm.queries import PIECE_MODEL
from lakemart.llm.sentence_pieces import decode, encode, read_model
from lakemart.runtime import create_small_df
from tests.llm.corpus import (
    index_by_id,
    documents,
    sorted_rows,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def model():
    return read_model(PIECE_MODEL)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_encode_and_decode_match_sentencepiece_on_edge_cases(spark, model, block_bytes):
    rng = Random(1)
    tokenizer = SentencePieceProcessor(model_proto=model)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        "\0",
        "<s>",
        "﻿",
    ]
    texts = [None, "", *fragments, " ".join(words(rng, 60_000)), "x" * 50_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, "another text")]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows)), model, block_bytes=block_bytes
    )
    expected_ids = [
        tokenizer.encode(text or "", add_bos=True, add_eos=True) for _, text in rows
    ]
    expected = [
        (row[0], ids, tokenizer.decode(ids)) for row, ids in zip(rows, expected_ids)
    ]
    assert sorted_rows(decode(encoded_df, model)) == sorted_rows(expected)


def test_segments_each_distinct_chunk_once(spark, model, monkeypatch):
    chunk_count = spark.sparkContext.accumulator(0)
    original_segment = sentence_pieces._segment

    def count_and_segment(processor, chunks):
        chunk_count.add(len(chunks))
        return original_segment(processor, chunks)

    monkeypatch.setattr(sentence_pieces, "_segment", count_and_segment)
    texts = [" ".join(words(Random(seed), 50, vocabulary=30)) for seed in range(100)]
    encode(documents(spark, texts), model, block_bytes=500).collect()
    assert chunk_count.value == 30


def test_handles_disabled_bos_eos_and_empty_inputs(spark, model):
    assert index_by_id(encode(documents(spark, [None]), model, add_bounds=False)) == {
        0: []
    }
    assert decode(encode(documents(spark, []), model), model).collect() == []
    df = create_small_df(
        spark, [(None, "old"), ([], "old")], "ids array<int>, text string"
    )
    assert [row.text for row in decode(df, model).collect()] == ["", ""]


def test_rejects_model_with_pieces_crossing_chunk_boundaries():
    stub_processor = SimpleNamespace(
        get_piece_size=lambda: 2, id_to_piece=lambda ids: ["▁▁", "▁of▁the"]
    )
    with pytest.raises(ValueError, match="crosses"):
        sentence_pieces._validate_chunk_boundaries(stub_processor)
