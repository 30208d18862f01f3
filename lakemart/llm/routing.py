"""Route each shingle set to the other segments it must be searched in, using prefix filtering.

Shingles are ordered by the number of segments that contain them. A set's prefix is all but its
last T - 1 shingles, where T is the minimum overlap required for a match. Matching sets always
share a prefix shingle, so boilerplate, which sorts last, causes very few cross-segment lookups.

Each set has a `rank` and only searches for matches of a lower rank. Each pair is therefore
considered once, and sets of equal rank are never routed to each other.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.batches import (
    flatten_list_array,
    find_sorted_indices,
    lengths_to_parent_indices,
    run_start_mask,
)
from lakemart.llm.execution import Materializer


def min_required_overlap(
    sizes: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the minimum overlap that sets of the given sizes need to reach `threshold`."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def find_shared_prefixes(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `id`, `segment` and `shingle` for each prefix shingle found in multiple segments."""

    def extract_prefixes(segment_sets: pa.Table, shared: pa.Table) -> pa.Table:
        shared = shared.sort_by("shingle")
        shared_shingles = np.asarray(shared["shingle"])
        frequencies = np.asarray(shared["holders"])
        shingles, sizes = flatten_list_array(segment_sets["shingles"])
        shingle_idx = find_sorted_indices(shared_shingles, shingles)
        set_idx = lengths_to_parent_indices(sizes)[shingle_idx >= 0]
        shingle_idx = shingle_idx[shingle_idx >= 0]
        shingle_idx = shingle_idx[
            np.lexsort((shingle_idx, frequencies[shingle_idx], set_idx))
        ]
        position_from_end = np.cumsum(np.bincount(set_idx))[set_idx] - np.arange(
            len(set_idx)
        )
        in_prefix = position_from_end >= min_required_overlap(sizes, threshold)[set_idx]
        prefix_rows = segment_sets.select(["id", "segment"]).take(set_idx[in_prefix])
        return prefix_rows.append_column(
            "shingle", pa.array(shared_shingles[shingle_idx[in_prefix]])
        )

    segment_shingles = segments.select("segment", "shingles").mapInArrow(
        _held, "shingle long, segment long"
    )
    segment_count = F.count("*").over(Window.partitionBy("shingle"))
    shingle_counts = (
        segment_shingles.repartition("shingle")
        .distinct()
        .withColumn("holders", segment_count)
    )
    grouped = segments.groupBy("segment").cogroup(
        shingle_counts.where("holders > 1").groupBy("segment")
    )
    return grouped.applyInArrow(extract_prefixes, "id long, segment long, shingle long")


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = batch["segment"].to_numpy()
        starts = np.flatnonzero(run_start_mask(segments))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            shingles = batch["shingles"][start:end].flatten().unique()
            segment = np.full(len(shingles), segments[start])
            yield pa.record_batch({"shingle": shingles, "segment": segment})


class Routes:
    """Cross-segment lookups, derived from `find_shared_prefixes` output plus each set's `rank`."""

    def __init__(self, materialize: Materializer, prefixes: DataFrame):
        join_keys = ["shingle", "rank", "segment"]
        rank_window = Window.partitionBy("shingle").orderBy("rank")
        route_hash = F.bit_xor(F.xxhash64("rank", "segment"))
        same_rank_window = rank_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        route_columns = {
            "stops": F.rank().over(rank_window) - 1,
            "first_stop": F.first("segment").over(rank_window),
            "route": route_hash.over(rank_window).bitwiseXOR(
                route_hash.over(same_rank_window)
            ),
        }
        self._entries = materialize(
            prefixes.select(*join_keys).distinct().withColumns(route_columns)
        )
        # Most of a set's shingles route to the same segments, so keep one probe per set and route.
        probes = prefixes.join(self._entries.where("stops > 0"), join_keys)
        self._probes = materialize(probes.dropDuplicates(["id", "route"]))

    def most_visits(self) -> int:
        """Return an upper bound on the row count of `visits` without running its join."""
        return self._probes.agg(F.sum("stops")).first()[0] or 0

    def first_visits(self) -> DataFrame:
        """Return the subset of `visits` that targets the first segment of each route."""
        cross_segment_probes = self._probes.where("first_stop != segment")
        return cross_segment_probes.select(
            "id", F.col("first_stop").alias("segment")
        ).distinct()

    def visits(self) -> DataFrame:
        """Pair each set's `id` with every other `segment` that may contain a match."""
        targets = self._entries.select(
            "shingle", F.struct("rank", "segment").alias("stop")
        )
        candidates = self._probes.join(targets, "shingle")
        lower_ranked = candidates.where("stop.rank < rank AND stop.segment != segment")
        return lower_ranked.select("id", "stop.segment").distinct()
