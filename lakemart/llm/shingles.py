"""Build word shingle sets and count how many of each set's shingles occur in other texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lakemart.llm.batches import (
    rebatch_by_size,
    flatten_list_array,
    hash_strings,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
    split_words,
    to_list_array,
)
from lakemart.llm.execution import estimate_num_shards

_BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 8 << 20
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)
_NO_SIZE = -1
_COUNTS_SCHEMA = "shard long, ids array<long>, sizes array<long>, shared array<long>"
_POSTINGS_SCHEMA = "keys array<int>, owners array<long>, counted array<boolean>"


def shingle(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `width` words produces one shingle, and a text with no words produces none.
    """
    vocabulary, codes, text_idx = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(text_idx, minlength=len(texts))
    # Zero-pad each text so that a short text's only shingle doesn't extend into the next text.
    word_hashes = np.zeros(len(codes) + width * (len(texts) + 1), np.uint64)
    word_hashes[np.arange(len(codes)) + width * text_idx] = hash_strings(vocabulary)[
        codes
    ]
    hashes = np.zeros(len(word_hashes) - width, np.uint64)
    for offset in range(width):
        hashes *= _WORD_HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes = mix64(hashes).view(np.int64)

    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    ranges = zip(lengths_to_offsets(lengths + width)[:-1], counts, strict=True)
    sorted_hashes = np.concatenate(
        [np.sort(hashes[start : start + count]) for start, count in ranges]
    )
    text_idx = lengths_to_parent_indices(counts)
    is_first = run_start_mask(sorted_hashes, text_idx)
    return sorted_hashes[is_first], np.bincount(
        text_idx[is_first], minlength=len(texts)
    )


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Shingle each `text`, returning `id`, `size`, `shingles` and a 128-bit `digest` of the set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
            shingles, sizes = shingle(block["text"], width)
            shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            digests = [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ]
            columns = [block["id"], sizes, to_list_array(shingles, sizes), digests]
            yield pa.record_batch(columns, ["id", "size", "shingles", "digest"])

    return texts.mapInArrow(
        shingle_batches, "id long, size long, shingles array<long>, digest binary"
    )


def count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return per `id` the count of `rows`, maximum set `size` and upper bound on `shared` shingles.

    Shingles are sharded and compared on 32 bits of their hash, and these keys make up most of the
    shuffle. Hash collisions can only raise the bound. Shingles are deduplicated within each block
    of texts, so even the most frequent shingle contributes at most one entry per block.
    """
    num_shards = estimate_num_shards(texts, "text", _SHARD_BYTES)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
            yield from _partition_block(block, width, num_shards).to_batches()

    def count_shared_in_shard(shard: pa.Table) -> pa.Table:
        return _count_across_blocks(shard, num_shards)

    sharded = texts.mapInArrow(
        partition_batches, f"{_COUNTS_SCHEMA}, {_POSTINGS_SCHEMA}"
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_shared_in_shard, _COUNTS_SCHEMA
    )
    output_schema = "id long, rows long, size long, shared long"
    return partial_counts.groupBy("shard").applyInArrow(
        _aggregate_counts, output_schema
    )


def _assign_shards(ids: np.ndarray, num_shards: int) -> np.ndarray:
    return mix64(ids.astype(np.uint64)) % np.uint64(num_shards)


def _group_by_shard(shard: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Collect entries into one row of lists per shard, which greatly reduces shuffle cost."""
    order = np.argsort(shard, kind="stable")
    shard_ids, lengths = np.unique(shard, return_counts=True)
    list_columns = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.table({"shard": shard_ids.astype(np.int64), **list_columns})


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    starts = run_start_mask(sorted_values)
    return ~(starts & np.roll(starts, -1))


def _partition_block(block: pa.RecordBatch, width: int, num_shards: int) -> pa.Table:
    """Return each text's within-block shared shingle count and one posting per distinct shingle."""
    ids = block["id"].to_numpy()
    shingles, sizes = shingle(block["text"], width)
    hashes = shingles.view(np.uint64)
    keys = (
        (hashes >> _HALF_HASH_BITS) % np.uint64(num_shards) << _HALF_HASH_BITS
    ) | hashes.astype(np.uint32)
    order = np.argsort(keys)
    keys = keys[order]
    parents = lengths_to_parent_indices(sizes)[order]
    is_duplicate = _duplicate_mask(keys)
    is_first = run_start_mask(keys)

    shared_counts = np.bincount(parents[is_duplicate], minlength=len(ids))
    block_counts = _group_by_shard(
        _assign_shards(ids, num_shards), ids=ids, sizes=sizes, shared=shared_counts
    )
    keys = keys[is_first]
    parents = ids[parents[is_first]]
    is_counted = is_duplicate[is_first]
    postings = _group_by_shard(
        keys >> _HALF_HASH_BITS,
        keys=keys.astype(np.int32),
        owners=parents,
        counted=is_counted,
    )
    return pa.concat_tables([block_counts, postings], promote_options="default")


def _count_across_blocks(shard: pa.Table, num_shards: int) -> pa.Table:
    """Pass through within-block counts and append counts of shingles shared only across blocks."""
    keys, doc_ids, is_counted = (
        flatten_list_array(shard[name])[0] for name in ("keys", "owners", "counted")
    )
    order = np.argsort(keys)
    duplicate_idx = order[_duplicate_mask(keys[order])]
    ids, shared_counts = np.unique(
        doc_ids[duplicate_idx[~is_counted[duplicate_idx]]], return_counts=True
    )
    cross_block_counts = _group_by_shard(
        _assign_shards(ids, num_shards),
        ids=ids,
        sizes=np.full(len(ids), _NO_SIZE),
        shared=shared_counts,
    )
    block_counts = (
        shard.select(cross_block_counts.column_names)
        .drop_null()
        .cast(cross_block_counts.schema)
    )
    return pa.concat_tables([block_counts, cross_block_counts])


def _aggregate_counts(tallies: pa.Table) -> pa.Table:
    ids, sizes, shared_counts = (
        flatten_list_array(tallies[name])[0] for name in ("ids", "sizes", "shared")
    )
    order = np.argsort(ids)
    starts = np.flatnonzero(run_start_mask(ids[order]))
    return pa.table(
        {
            "id": ids[order][starts],
            "rows": np.add.reduceat(sizes[order] != _NO_SIZE, starts, dtype=np.int64),
            "size": np.maximum.reduceat(sizes[order], starts),
            "shared": np.add.reduceat(shared_counts[order], starts),
        }
    )
