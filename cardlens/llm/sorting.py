"""In-memory sorting of non-negative 64-bit keys within a task.

NumPy's sort is several times faster than its argsort, so each key's index is packed into its low bits. Keys too wide
to leave room for the index are sorted radix-style: first by their low bits, then by the remaining high bits.
"""

import numpy as np

from cardlens.llm.batching import offsets_to_segment_ids, find_run_starts


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order and their original indices. The sort is stable."""
    index_bits = len(keys).bit_length()
    key_bits = 64 - index_bits
    packed = keys.view(np.uint64) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (2**index_bits - 1)
    if int(keys.max(initial=0)).bit_length() <= key_bits:
        return (packed >> index_bits).view(np.int64), order
    keys = keys.take(order)
    high_bits_order = sort_keys(keys >> key_bits)[1]
    return keys.take(high_bits_order), order.take(high_bits_order)


def dense_rank_sorted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each key's zero-based dense rank. The input must be sorted in ascending order."""
    starts = find_run_starts(keys)
    return keys.take(starts), offsets_to_segment_ids(np.append(starts, len(keys)))


def dense_rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and each key's zero-based dense rank."""
    sorted_keys, order = sort_keys(keys)
    ranks = np.empty_like(order)
    distinct_keys, ranks[order] = dense_rank_sorted_keys(sorted_keys)
    return distinct_keys, ranks
