"""Find substrings shared across pages, using a suffix array over their concatenated tokens."""

import numpy as np

from roadtick.llm.arrays import segment_ids, run_start_mask


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and a mask of entries that differ from the previous one within ``depth`` tokens.

    Prefix doubling stops at ``depth``, so suffixes sharing a prefix of that length are adjacent but unordered.
    """
    keys, prefix_length = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        is_new_prefix = run_start_mask(keys[suffixes])
        if prefix_length >= depth or is_new_prefix.all():
            return suffixes, is_new_prefix
        ranks = np.empty(len(tokens), np.int64)
        ranks[suffixes] = np.cumsum(is_new_prefix)
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step


def count_substring_pages(
    tokens: np.ndarray, page_bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a start offset and a page count for each distinct substring of ``length`` tokens within a page.

    Any longer repeat is exactly the union of its substrings of this length.
    """
    suffixes, is_new_prefix = build_suffix_array(tokens, length)
    page_ids = segment_ids(page_bounds)[suffixes]
    in_bounds = suffixes + length <= page_bounds[page_ids + 1]
    suffixes = suffixes[in_bounds]
    page_ids = page_ids[in_bounds]
    substring_ids = np.cumsum(is_new_prefix)[in_bounds]
    group_starts = np.flatnonzero(run_start_mask(substring_ids))
    is_new_page = run_start_mask(np.sort(substring_ids * len(page_bounds) + page_ids))
    return suffixes[group_starts], np.add.reduceat(
        is_new_page, group_starts, dtype=np.int64
    )
