"""SentencePiece encoding and decoding, using a lookup table of distinct chunks to encode.

A chunk is a run of whitespace markers and the word that follows. If no piece in the model crosses
from a word into the next marker, a text can be encoded chunk by chunk. Each distinct chunk in the
corpus is therefore tokenized only once:

1. Dictionary-encode each block of texts into its distinct chunks and a layout of chunk indices.
2. Hash-partition the chunks into shards. Each shard tokenizes a chunk once and responds to every
   block that requested it. Requests are deduplicated per block, so frequent words cause no skew.
3. Join each block's responses to its layout and reassemble the token ids in their original order.
"""

import os
import re
from collections.abc import Iterator
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakemart.llm.batches import (
    rebatch_by_size,
    flatten_list_array,
    hash_strings,
    lengths_to_offsets,
    to_list_array,
)
from lakemart.llm.execution import estimate_num_shards
from lakemart.llm.expressions import or_empty
from lakemart.runtime import repartition_if_small

WHITESPACE_MARKER = "▁"
BLOCK_BYTES = 32 << 20
_SHARD_BYTES = 32 << 20
_SLICES_PER_BLOCK = 16
_CHUNKS_PER_BATCH = 200_000
_EXTRA_SPACE_PATTERN = re.compile("(?<![^ ]) ")


def read_model(name: str, folder: str | None = None) -> bytes:
    """Read a model file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode(
    docs: DataFrame,
    model: bytes,
    add_bounds: bool = True,
    packed: bool = False,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's integer id and token `ids`, exactly as SentencePiece encodes its text.

    `add_bounds` adds the model's BOS and EOS ids. `packed` returns the ids in token file format,
    as bytes of little-endian 32-bit integers. `with_decoded` adds a `decoded` text column, which
    avoids the second Python round trip of a separate `decode` call.

    Null text is treated as empty. Duplicate rows and null ids are preserved, other columns are
    ignored, and texts are never truncated. `block_bytes` only affects task size. Raises ValueError
    if the model's pieces can cross whitespace markers or it doesn't mark the first word.
    """
    processor = SentencePieceProcessor(model_proto=model)
    _validate_chunk_boundaries(processor)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), or_empty(text_column).alias("text")
    )
    num_shards = estimate_num_shards(texts, "text", _SHARD_BYTES)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    bos, eos = (
        np.array([token_id] if add_bounds and token_id >= 0 else [], np.int32)
        for token_id in (processor.bos_id(), processor.eos_id())
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        text_batches = rebatch_by_size(
            batches, "text", max(block_bytes // _SLICES_PER_BLOCK, 1)
        )
        slices = (_chunk_texts(processor, batch) for batch in text_batches)
        block_ids = count(TaskContext.get().partitionId() << 32)
        for first_slice, block_id in zip(slices, block_ids, strict=False):
            block = chain([first_slice], islice(slices, _SLICES_PER_BLOCK - 1))
            yield from _split_block(block, block_id, num_shards).to_batches()
            pa.default_memory_pool().release_unused()

    def encode_shard(shard: pa.Table) -> pa.Table:
        if shard["chunks"].null_count:
            responses = pa.nulls(len(shard), pa.binary())
        else:
            responses = _encode_requests(
                SentencePieceProcessor(model_proto=broadcast_model.value),
                shard["chunks"],
            )
        return shard.drop_columns("chunks").append_column("answer", responses)

    def assemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for row_ids, token_ids in _assemble_block(
            pa.Table.from_batches(batches).sort_by("shard")
        ):
            token_ids = [
                np.concatenate((bos, ids, eos), dtype="<i4") for ids in token_ids
            ]
            columns = {
                "id": row_ids,
                "ids": [ids.tobytes() for ids in token_ids] if packed else token_ids,
            }
            if with_decoded:
                columns["decoded"] = [
                    processor.decode(ids.tolist()) for ids in token_ids
                ]
            yield pa.record_batch(columns)

    # Sort the rows so that a retried task produces the same blocks.
    common_schema = (
        "block long, shard long, row_ids array<long>, lengths binary, layout binary"
    )
    df = repartition_if_small(texts).sortWithinPartitions("id", "text")
    df = df.mapInArrow(split_partition, f"{common_schema}, homes binary, chunks binary")
    df = df.groupBy("shard").applyInArrow(
        encode_shard, f"{common_schema}, homes binary, answer binary"
    )
    output_fields = ["id long", "ids binary" if packed else "ids array<int>"]
    output_fields += ["decoded string"] if with_decoded else []
    encoded = df.groupBy("block").applyInArrow(assemble_rows, ", ".join(output_fields))
    return encoded.withColumnRenamed("id", id_column)


def decode(
    rows: DataFrame, model: bytes, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Decode each row's token ids into `text_column`, replacing the column if it exists.

    BOS and EOS ids are dropped. Null or empty id arrays decode to an empty string.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        values, lengths = flatten_list_array(ids)
        ranges = zip(lengths_to_offsets(lengths)[:-1], lengths, strict=True)
        texts = (
            processor.decode(values[start : start + n].tolist()) for start, n in ranges
        )
        return pa.array([text.encode() for text in texts], pa.string())

    return rows.withColumn(text_column, decode_ids(ids_column))


def _validate_chunk_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    invalid_piece = next(
        (
            piece
            for piece in pieces
            if WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER)
        ),
        None,
    )
    if invalid_piece:
        raise ValueError(f"The piece {invalid_piece!r} crosses a white-space marker")
    if processor.normalize("a b") != f"{WHITESPACE_MARKER}a{WHITESPACE_MARKER}b":
        raise ValueError("The model doesn't put a white-space marker before every word")


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (group their bytes by position) and compress them with zstd."""
    byte_planes = np.asarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_ints(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<i4").ravel()


def _to_space_delimited_chunks(
    processor: SentencePieceProcessor, text: str
) -> str | None:
    """Return space-delimited chunks, each without its first marker, or None if there are none."""
    normalized = processor.normalize(text)
    if not normalized:
        return None
    delimited = normalized[1:].replace(WHITESPACE_MARKER, " ")
    return (
        _EXTRA_SPACE_PATTERN.sub(WHITESPACE_MARKER, delimited)
        if WHITESPACE_MARKER * 2 in normalized
        else delimited
    )


def _chunk_texts(
    processor: SentencePieceProcessor, texts: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each text's `id` and `chunks`, dictionary-encoded so the raw text can be freed."""
    delimited = (
        _to_space_delimited_chunks(processor, text.as_py()) for text in texts["text"]
    )
    chunks = pc.split_pattern(pa.array(delimited, pa.string(), size=len(texts)), " ")
    lengths = chunks.value_lengths().fill_null(0).to_numpy()
    dict_encoded = to_list_array(chunks.flatten().dictionary_encode(), lengths)
    return pa.record_batch(
        {"id": pa.concat_arrays([texts["id"]]), "chunks": dict_encoded}
    )


def _merge_slices(
    slices: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, pa.DictionaryArray]:
    """Merge slices into row ids, per-text chunk counts and one dictionary-encoded chunk array."""
    block = pa.Table.from_batches(slices)
    lengths = np.asarray(pc.list_value_length(block["chunks"]))
    return (
        block["id"].combine_chunks(),
        lengths,
        pc.list_flatten(block["chunks"]).combine_chunks(),
    )


def _split_block(
    slices: Iterator[pa.RecordBatch], number: int, num_shards: int
) -> pa.Table:
    """Return the block's layout under a unique negative shard key, and distinct chunks by shard."""
    row_ids, lengths, dict_encoded = _merge_slices(slices)
    pa.default_memory_pool().release_unused()
    frequencies = np.zeros(len(dict_encoded.dictionary), np.int64)
    np.add.at(frequencies, dict_encoded.indices.to_numpy(), 1)
    # Give the most frequent chunks the lowest indices so the layout compresses better.
    frequency_order = np.argsort(-frequencies, kind="stable")
    chunks = dict_encoded.dictionary.take(frequency_order)
    chunk_shards = (hash_strings(chunks) % np.uint64(num_shards)).astype(np.int64)
    layout = {
        "block": [number],
        "shard": [-1 - number],
        "row_ids": to_list_array(row_ids, [len(row_ids)]),
        "lengths": [_compress_ints(lengths)],
        "layout": [
            _compress_ints(
                pa.array(np.argsort(frequency_order), pa.int32())
                .take(dict_encoded.indices)
                .to_numpy()
            )
        ],
        "homes": [_compress_ints(chunk_shards)],
    }
    shard_ids, counts = np.unique(chunk_shards, return_counts=True)
    chunks_by_shard = to_list_array(
        chunks.take(np.argsort(chunk_shards, kind="stable")), counts
    )
    payloads = pc.binary_join(chunks_by_shard, " ").cast(pa.binary()).to_pylist()
    compressed = pa.array(
        [zstandard.compress(payload) for payload in payloads], pa.binary()
    )
    requests = {
        "block": np.full(len(shard_ids), number),
        "shard": shard_ids,
        "chunks": compressed,
    }
    return pa.concat_tables(
        [pa.table(layout), pa.table(requests)], promote_options="default"
    )


def _segment(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Return token ids for chunks stripped of their first marker, which SentencePiece restores."""
    marker_ids = [processor.piece_to_id(WHITESPACE_MARKER)]
    token_ids = (processor.encode(chunk) or marker_ids for chunk in chunks.to_pylist())
    return pa.array(token_ids, pa.list_(pa.int32()), size=len(chunks))


def _encode_requests(
    processor: SentencePieceProcessor, requests: pa.ChunkedArray
) -> pa.Array:
    """Return one compressed response per request: chunk count, tokens per chunk, then token ids."""
    payloads = [zstandard.decompress(request.as_py()) for request in requests]
    requested_chunks = pc.split_pattern(pa.array(payloads, pa.string()), " ")
    dict_encoded = requested_chunks.flatten().dictionary_encode()
    token_lookup = _segment(processor, dict_encoded.dictionary)
    responses = []
    for codes in to_list_array(
        dict_encoded.indices, requested_chunks.value_lengths().to_numpy()
    ):
        token_ids, lengths = flatten_list_array(token_lookup.take(codes.values))
        responses.append(
            _compress_ints(np.concatenate(([len(lengths)], lengths, token_ids)))
        )
    return pa.array(responses, pa.binary())


def _assemble_block(block: pa.Table) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield batches of row ids and token ids from the layout (first row) and shard responses."""
    responses = [pa.array([], pa.list_(pa.int32()))]
    for response in map(_decompress_ints, block["answer"][1:]):
        responses.append(
            to_list_array(response[response[0] + 1 :], response[1 : response[0] + 1])
        )
    request_positions = np.argsort(
        np.argsort(_decompress_ints(block["homes"][0]), kind="stable")
    )
    token_lookup = pa.concat_arrays(responses).take(request_positions)

    layout = to_list_array(
        _decompress_ints(block["layout"][0]), _decompress_ints(block["lengths"][0])
    )
    texts = pa.record_batch({"id": block["row_ids"][0].values, "layout": layout})
    for batch in rebatch_by_size(
        [texts], "layout", _CHUNKS_PER_BATCH, pc.list_value_length
    ):
        codes, chunk_counts = flatten_list_array(batch["layout"])
        token_ids, token_counts = flatten_list_array(token_lookup.take(codes))
        yield batch["id"], np.split(
            token_ids,
            lengths_to_offsets(token_counts)[lengths_to_offsets(chunk_counts)[1:-1]],
        )
