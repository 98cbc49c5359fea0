"""Suffix sorting by prefix-free parsing, for one task's partition of a corpus.

*Triggers*, selected by a rolling hash, split a text into *phrases* that each span from one trigger
to the end of the next. No phrase suffix that includes its closing trigger is a prefix of another.
Two text suffixes can therefore be compared by their phrase suffixes, with ties broken by the
phrases that follow. The *dictionary* of distinct phrases and the *parse* of phrase ranks are small
for repetitive text, and their suffix arrays combine into that of the full text (Boucher et al.,
"Prefix-Free Parsing for Building Big BWTs", 2019).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    is_run_start,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)


class ParsingParams:
    """Parsing parameters that guarantee a complete trigger in any `window` consecutive bytes.

    A string of `trigger` bytes is a trigger if its minimum rolling hash is its first or last. For
    any text, a trigger then starts within every `gap` positions, which bounds the phrase length.

    Each window is assigned to its first trigger. A *context* holds all windows of one trigger. They
    start from `far` down to `near` bytes before the trigger, which is at offset `anchor` of `text`.
    """

    def __init__(self, window: int) -> None:
        if not 3 <= window <= 1 << 15:
            raise ValueError("A repeat must be at least 3 and at most 32768 bytes long")
        self.window = window
        self.gram = min(8, window // 3)
        self.gap = (window - self.gram + 1) // 2
        self.trigger = self.gap + self.gram
        self.anchor = self.gap - 1
        self.width = self.anchor + window
        location_fields = [
            ("doc_id", "i8"),
            ("block", "u4"),
            ("at", "u4"),
            ("is_crowded", "?"),
        ]
        self.context = np.dtype(
            [
                *location_fields,
                ("near", "u2"),
                ("far", "u2"),
                ("text", "u1", self.width),
            ]
        )

    def find_triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of all triggers in `data`."""
        if len(data) < self.trigger:
            return np.zeros(0, np.int64)
        ngrams = _words(data, "<u8")[: len(data) - self.gram + 1] << np.uint64(
            64 - 8 * self.gram
        )
        minima = hashes = (ngrams * HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        span = 1
        while span <= self.gap:
            step = min(span, self.gap + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[self.gap :])
        )


class SuffixOrder(NamedTuple):
    """Window indices, as assigned by `enumerate_windows`, sorted by suffix."""

    windows: np.ndarray
    differs_from_previous: np.ndarray


def enumerate_windows(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's context index and the byte offset of its trigger within the window."""
    max_offset = contexts["far"].astype(np.int64)
    counts = max_offset - contexts["near"] + 1
    return parent_indices(counts), -concat_ranges(-max_offset, counts)


def sort_suffixes(params: ParsingParams, contexts: np.ndarray) -> SuffixOrder:
    """Sort the suffixes that run from each window's start to the end of its context."""
    min_offset = contexts["near"].astype(np.int64)
    max_offset = contexts["far"].astype(np.int64)
    data = contexts["text"].ravel()
    tails = contexts["text"][:, params.anchor :]
    anchors = np.arange(len(contexts)) * params.width + params.anchor

    # Build the parse. A context's first phrase ends with its own trigger; its last is truncated.
    row, tail_offset = np.divmod(params.find_triggers(tails.ravel()), params.window)
    is_complete = tail_offset + params.trigger <= params.window - min_offset[row]
    triggers = (anchors[row] + tail_offset)[is_complete]
    bounds = lengths_to_offsets(np.bincount(row[is_complete]))
    starts = np.insert(triggers, bounds[:-1], anchors - max_offset)
    ends = np.insert(
        triggers + params.trigger, bounds[1:], anchors - min_offset + params.window
    )
    parse = rank_strings(data, starts, ends)
    bounds += np.arange(len(bounds))

    # Suffix array of the parse: rank the phrase sequence that follows each first phrase.
    symbols = parse.astype(">u4").view(np.uint8)
    parse_ranks = rank_strings(symbols, 4 * (bounds[:-1] + 1), 4 * bounds[1:])

    # Suffix array of the dictionary: rank the suffixes of each distinct first phrase.
    _, representatives, phrase_ids = np.unique(
        parse[bounds[:-1]], return_index=True, return_inverse=True
    )
    n_suffixes = np.zeros(len(representatives), np.int64)
    np.maximum.at(n_suffixes, phrase_ids, max_offset - min_offset + 1)
    dictionary_ranks = rank_strings(
        data,
        concat_ranges((anchors - max_offset)[representatives], n_suffixes),
        np.repeat(anchors[representatives] + params.trigger, n_suffixes),
    )

    context_idx, trigger_offsets = enumerate_windows(contexts)
    phrase_keys = (
        dictionary_ranks[
            (lengths_to_offsets(n_suffixes)[phrase_ids] + max_offset)[context_idx]
            - trigger_offsets
        ]
        << 32
    )
    tail_ranks = parse_ranks[context_idx]
    order = np.argsort(phrase_keys | tail_ranks)
    content_keys = (
        phrase_keys
        | _tail_classes(params, tails, parse_ranks)[tail_ranks, trigger_offsets]
    )
    return SuffixOrder(order, is_run_start(content_keys[order]))


def rank_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the dense rank of each `data[start:end]`, resolving ties seven bytes at a time."""
    words = _words(data, ">u8")
    masks = np.array(
        [(1 << 64) - (1 << 64 - 8 * min(size, 7)) for size in range(9)], np.uint64
    )
    order = np.arange(len(starts))
    tied = np.arange(len(starts))
    is_group_start = np.zeros(len(starts), bool)
    depth = 0
    while len(tied):
        string_ids = order[tied]
        positions = starts[string_ids] + depth
        # The lowest byte stores the remaining length, so a prefix sorts before longer strings.
        remaining = np.minimum(ends[string_ids] - positions, 8)
        keys = words[positions] & masks[remaining] | remaining.astype(np.uint64)
        if (is_run_start(keys) > is_group_start[tied]).any():
            key_order = np.argsort(keys)
            if depth:
                group_ids = np.cumsum(is_group_start[tied])[key_order]
                key_order = key_order[
                    np.sort(group_ids << 32 | np.arange(len(group_ids))) & 0xFFFFFFFF
                ]
            order[tied], remaining = string_ids[key_order], remaining[key_order]
            is_group_start[tied] |= is_run_start(keys[key_order])
        is_boundary = is_group_start[tied]
        tied = tied[
            (remaining == 8) & ~(is_boundary & np.append(is_boundary[1:], True))
        ]
        depth += 7
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_group_start) - 1
    return ranks


def _tail_classes(
    params: ParsingParams, tails: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return class ids by rank and trigger offset. Tails equal up to the window end share an id."""
    representatives = np.empty(ranks.max() + 1, np.int64)
    representatives[ranks] = np.arange(len(ranks))
    is_mismatch = np.ones((len(representatives), params.window + 1), bool)
    is_mismatch[1:, :-1] = tails[representatives[1:]] != tails[representatives[:-1]]
    common_prefix_lengths = is_mismatch.argmax(axis=1)
    tail_lengths = params.window - np.arange(params.gap)
    return np.cumsum(
        common_prefix_lengths[:, None] < tail_lengths, axis=0, dtype=np.int32
    )


def _words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 64-bit integer starting at each byte offset of `data`, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))
