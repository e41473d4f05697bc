"""Suffix array construction for repetitive texts using prefix-free parsing.

A window whose rolling hash is below a threshold is a trigger, and a phrase runs from one trigger to
the end of the next. Repetitive text has few distinct phrases and a short parse, so both are cheap
to sort. No phrase suffix longer than a trigger is a prefix of another, so text suffixes can be
sorted by two keys: the rank of the current phrase's remainder in the dictionary's suffix array, and
the rank of the following phrases in the parse's suffix array. See Boucher et al., "Prefix-free
parsing for building big BWTs" (2019).
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_BASE = 0x9E3779B97F4A7C15
_COMPARE_BLOCK_SIZE = 32


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the 64-bit Karp-Rabin hash of each ``width``-byte window. High bits are mixed best."""
    byte_hashes = (data.astype(np.uint64) + 1) * _HASH_BASE
    hashes, hashed_len = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-hashed_len] * pow(_HASH_BASE, hashed_len, 2**64)
            + hashes[hashed_len:]
        )
        hashed_len *= 2
        if bit == "1":
            hashes = hashes[:-1] * _HASH_BASE + byte_hashes[hashed_len:]
            hashed_len += 1
    return hashes


def sort_suffixes(
    texts: Sequence[bytes],
    min_length: int = 1,
    trigger_bytes: int = 4,
    phrase_bytes: int = 32,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of non-empty texts.

    Positions are offsets into the concatenated texts, but each suffix stops at the end of its own
    text. Suffixes shorter than ``min_length`` bytes are omitted, and ties are ordered by position.
    Each LCP entry compares a suffix with its predecessor.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64)
    suffix_lens = _suffix_lengths(lengths)

    triggers = np.flatnonzero(
        rolling_hashes(data, trigger_bytes) <= (2**64 - 1) // phrase_bytes
    )
    starts = np.union1d(
        lengths.cumsum() - lengths, triggers[suffix_lens[triggers] >= trigger_bytes]
    )
    strides = np.diff(starts, append=len(data))
    is_last_phrase = strides == suffix_lens[starts]
    stops = starts + strides + np.where(is_last_phrase, 0, trigger_bytes)
    dictionary: dict[bytes, int] = {}
    parse = [
        dictionary.setdefault(joined[start:stop], len(dictionary))
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]

    phrase_lens = np.fromiter(map(len, dictionary), np.int64)
    dictionary_offsets = (phrase_lens.cumsum() - phrase_lens)[parse]
    dictionary_ranks = _rank_suffixes(
        np.frombuffer(b"".join(dictionary), np.uint8), phrase_lens
    )
    phrases_per_text = np.diff(np.flatnonzero(is_last_phrase), prepend=-1)
    parse_ranks = _rank_suffixes(dictionary_ranks[dictionary_offsets], phrases_per_text)
    next_parse_ranks = np.where(is_last_phrase, 0, np.roll(parse_ranks, -1))

    positions = np.flatnonzero(suffix_lens >= min_length)
    phrase_idx = np.repeat(np.arange(len(parse)), strides)[positions]
    phrase_suffix_ranks = dictionary_ranks[
        (dictionary_offsets - starts)[phrase_idx] + positions
    ]
    keys = phrase_suffix_ranks * (len(parse) + 1) + next_parse_ranks[phrase_idx]
    suffix_array = positions[np.argsort(keys, kind="stable")]
    return suffix_array, _common_prefix_lengths(data, suffix_lens, suffix_array)


def _suffix_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the suffix length at each position of concatenated strings, within its own string."""
    return np.repeat(lengths.cumsum(), lengths) - np.arange(lengths.sum())


def _rank_suffixes(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rank the suffixes of several strings from 1 by prefix doubling. Ties share a rank."""
    size = len(symbols)
    suffix_lens = _suffix_lengths(lengths)
    symbols = symbols.astype(np.int64) + 1
    bits = int(symbols.max()).bit_length()
    prefix_len = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits
        keys[: size - offset] |= symbols[offset:] * (
            suffix_lens[: size - offset] > offset
        )

    ranks = np.ones(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_order = np.argsort(keys)
        tied = tied[sort_order]
        prev_ranks = ranks[tied]
        is_run_start = _change_mask(keys[sort_order])
        ranks[tied] = (
            prev_ranks
            + _run_starts(is_run_start)
            - _run_starts(_change_mask(prev_ranks))
        )
        tied = tied[
            ~(is_run_start & np.roll(is_run_start, -1))
            & (suffix_lens[tied] >= prefix_len)
        ]
        next_ranks = ranks.take(tied + prefix_len, mode="clip") * (
            suffix_lens[tied] > prefix_len
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        prefix_len *= 2
    return ranks


def _change_mask(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _common_prefix_lengths(
    data: np.ndarray, suffix_lens: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Compute the LCP array, skipping pairs whose match continues from the previous byte."""
    predecessors = np.full(len(data), -1)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    positions = np.flatnonzero(predecessors >= 0)
    prev_positions = predecessors[positions]
    max_lcp = np.minimum(suffix_lens[positions], suffix_lens[prev_positions])
    is_continuation = np.zeros(len(positions), bool)
    is_continuation[1:] = (np.diff(positions) == 1) & (np.diff(prev_positions) == 1)
    is_continuation[1:] &= ((data[positions] == data[prev_positions]) & (max_lcp > 1))[
        :-1
    ]

    blocks = sliding_window_view(
        np.pad(data, (0, _COMPARE_BLOCK_SIZE)), _COMPARE_BLOCK_SIZE
    )
    match_lens = np.zeros(len(positions), np.int64)
    pairs = np.flatnonzero(~is_continuation)
    offset = 0
    while len(pairs):
        mismatches = (
            blocks[positions[pairs] + offset] != blocks[prev_positions[pairs] + offset]
        )
        first_mismatch = mismatches.argmax(1)
        blocks_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        match_lens[pairs] = offset + np.where(
            blocks_equal, _COMPARE_BLOCK_SIZE, first_mismatch
        )
        offset += _COMPARE_BLOCK_SIZE
        pairs = pairs[blocks_equal & (max_lcp[pairs] > offset)]

    match_ends = (positions + np.minimum(match_lens, max_lcp))[
        _run_starts(~is_continuation)
    ]
    lcp = np.zeros(len(data), np.int64)
    lcp[positions] = match_ends - positions
    return lcp[suffix_array]
