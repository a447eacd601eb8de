"""Find token n-grams shared across pages, using a suffix array of the concatenated pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wagewheel.llm.tasks import find_run_starts

# The 64-bit FNV prime.
RUN_MULTIPLIER = np.uint64(0x100000001B3)


def find_shared_runs(
    pages: Sequence[np.ndarray], length: int, min_pages: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return hash keys and page counts for ``length``-token runs on at least ``min_pages`` pages.

    Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Sorting stops at ``length``,
    since a longer repeat consists of overlapping runs of that length. Suffix buckets that cover
    too few pages are pruned immediately, because later rounds can only split them further.
    """
    tokens = np.concatenate(pages)
    page_lengths = [len(page) for page in pages]
    page_idx = np.repeat(np.arange(len(pages), dtype=np.int32), page_lengths)
    page_ends = np.cumsum(page_lengths)
    suffixes = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while True:
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        bucket_starts = find_run_starts(keys[order])
        bucket_sizes = np.diff(bucket_starts, append=len(suffixes))
        # The stable sort keeps each bucket in text order, so a page's suffixes are contiguous.
        is_new_page = np.diff(page_idx[suffixes], prepend=-1) != 0
        is_new_page[bucket_starts] = True
        page_counts = np.add.reduceat(is_new_page, bucket_starts)
        is_frequent = page_counts >= min_pages
        if prefix_length == length:
            return (
                compute_run_keys(tokens, length)[suffixes[bucket_starts[is_frequent]]],
                page_counts[is_frequent],
            )
        rank = np.full(len(tokens), -1)
        rank[suffixes] = np.repeat(
            np.where(is_frequent, bucket_starts, -1), bucket_sizes
        )
        step = min(prefix_length, length - prefix_length)
        prefix_length += step
        suffixes = np.flatnonzero(rank >= 0)
        suffixes = suffixes[suffixes + prefix_length <= page_ends[page_idx[suffixes]]]
        suffixes = suffixes[rank[suffixes + step] >= 0]
        keys = rank[suffixes] * len(tokens) + rank[suffixes + step]


def compute_run_keys(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash key for each sliding window of ``length`` hashed tokens."""
    keys = np.zeros(max(0, len(tokens) - length + 1), np.uint64)
    for offset in range(length):
        keys = keys * RUN_MULTIPLIER + tokens[offset : offset + len(keys)]
    return keys.view(np.int64)
