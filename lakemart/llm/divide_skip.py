"""T-occurrence search over the inverted index of one segment of sets.

DivideSkip (Li, Lu and Lu, 2008) splits a query's posting lists into short and long ones. It merges
the short lists with a heap, skipping entries that can't reach the threshold, then probes the long
lists for each candidate by binary search. Here each posting is a bitmap over a page of 64
consecutive sets, so a cluster of near-duplicates costs one heap step per page.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from lakemart.llm.batches import (
    find_sorted_indices,
    lengths_to_parent_indices,
    run_start_mask,
)

PAGE_SIZE = 64
# The paper's coefficient for the cost of probing a list relative to merging it.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to the pages of sets containing it. `tokens` is all sets concatenated."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        pages, bits = np.divmod(lengths_to_parent_indices(sizes)[order], PAGE_SIZE)
        entry_starts = np.flatnonzero(run_start_mask(tokens, pages))
        is_list_start = run_start_mask(tokens[entry_starts])

        self._page_count = math.ceil(len(sizes) / PAGE_SIZE)
        self._tokens = tokens[entry_starts][is_list_start]
        self._bounds = np.append(np.flatnonzero(is_list_start), len(entry_starts))
        self._pages = pages[entry_starts].tolist()
        self._masks = np.bitwise_or.reduceat(
            np.uint64(1) << bits.astype(np.uint64), entry_starts
        )
        self._list_and_page = (np.cumsum(is_list_start) - 1) * self._page_count + pages[
            entry_starts
        ]

    def search(
        self, query: np.ndarray, min_overlap: int, stop_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets below `stop_index` that contain at least `min_overlap` query tokens.

        Returns their indices and overlap counts.
        """
        matches = [np.empty(0, np.int64)]
        overlaps = [np.empty(0, np.int64)]
        list_ids = find_sorted_indices(self._tokens, query)
        list_ids = list_ids[list_ids >= 0]
        if len(list_ids) >= min_overlap:
            short_lists, long_lists = self._divide(list_ids, min_overlap)
            for page, entries in self._merge_skip(
                short_lists, min_overlap - len(long_lists), stop_index / PAGE_SIZE
            ):
                counts = self._count(entries)[: stop_index - page * PAGE_SIZE]
                if counts.max() + len(long_lists) < min_overlap:
                    continue
                probed = find_sorted_indices(
                    self._list_and_page, long_lists * self._page_count + page
                )
                counts += self._count(probed[probed >= 0])[: len(counts)]
                page_matches = np.flatnonzero(counts >= min_overlap)
                matches.append(page_matches + page * PAGE_SIZE)
                overlaps.append(counts[page_matches])
        return np.concatenate(matches), np.concatenate(overlaps)

    def _divide(
        self, list_ids: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split posting lists into short and long ones.

        Fewer than `min_overlap` lists are long, so every match appears in a short list.
        """
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        long_count = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        by_length = list_ids[np.argsort(lengths, kind="stable")]
        return (
            by_length[: len(list_ids) - long_count],
            by_length[len(list_ids) - long_count :],
        )

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, stop_page: float
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield `(page, entries)` for pages below `stop_page` in at least `min_count` lists."""
        pages = self._pages
        cursors = zip(
            self._bounds[list_ids].tolist(),
            self._bounds[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(pages[entry], entry, end) for entry, end in cursors]
        heapify(heap)
        while len(heap) >= min_count and heap[0][0] < stop_page:
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heappop(heap))
            if len(popped) >= min_count:
                yield page, [entry for _, entry, _ in popped]
                next_page = page + 1
            else:
                # Pages below the min_count-th smallest list head are in too few lists to match.
                popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
                next_page = heap[0][0]
            for _, entry, end in popped:
                entry = bisect_left(pages, next_page, entry, end)
                if entry < end:
                    heappush(heap, (pages[entry], entry, end))

    def _count(self, entries: np.ndarray | list[int]) -> np.ndarray:
        """Count how many of the given entries contain each set in their page."""
        bits = np.unpackbits(
            self._masks[entries].astype("<u8").view(np.uint8), bitorder="little"
        )
        return bits.reshape(-1, PAGE_SIZE).sum(axis=0, dtype=np.int32)
