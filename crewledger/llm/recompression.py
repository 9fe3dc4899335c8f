"""Recompression: locally consistent parsing that maps identical passages to the same symbols at any position.

The lowest-level symbols are the words. Two steps then alternate until each text is a single symbol. Run compression
replaces each run of a repeated symbol with a new symbol. Pair compression partitions the symbols into left and right
sets, and merges each left symbol that is followed by a right one. A symbol is identified by a hash of what it replaces,
and its side is derived from that hash, so all tasks agree without a shared dictionary. Whether two symbols merge
depends only on those two, so identical passages are parsed identically except at their boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from crewledger.llm.text_arrays import (
    mark_run_starts,
    combine_hashes,
    lengths_to_offsets,
    mix64,
)


class Spans(NamedTuple):
    """Half-open word ranges, with their 64-bit hashes in ``names``."""

    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray


class Level(NamedTuple):
    """One level of the parse: its symbols and how they merge into the next level.

    Symbol ``i`` has the hash ``names[i]`` and covers the words in ``[bounds[i], bounds[i + 1])``. ``leads[i]`` is True
    if it starts a next-level symbol, and False if it merges with its predecessor. ``is_right`` holds each symbol's
    side before pair compression, and is None before run compression.
    """

    names: np.ndarray
    bounds: np.ndarray
    leads: np.ndarray
    is_right: np.ndarray | None


def build_levels(hashes: np.ndarray, is_text_start: np.ndarray) -> Iterator[Level]:
    """Yield the parse levels bottom-up, from the word hashes to the level with a single symbol per text."""
    bounds = np.arange(len(hashes) + 1, dtype=np.int32)
    for height in count():
        if height % 2 == 0:
            is_right = None
            is_group_start = is_text_start | mark_run_starts(hashes)
        else:
            is_right = (hashes * (mix64(np.array([height], np.uint64)) | 1)).view(
                np.int64
            ) < 0
            is_group_start = is_text_start | ~is_right | np.roll(is_right, 1)
        yield Level(hashes, bounds, is_group_start, is_right)
        if is_text_start.all():
            return
        group_offsets = np.flatnonzero(np.append(is_group_start, True))
        group_sizes = np.diff(group_offsets)
        merged = np.flatnonzero(group_sizes > 1)
        second_hashes = (
            mix64(group_sizes[merged].astype(np.uint64))
            if is_right is None
            else hashes[group_offsets[merged] + 1]
        )
        hashes = hashes[group_offsets[:-1]]
        is_text_start = is_text_start[group_offsets[:-1]]
        bounds = bounds[group_offsets]
        hashes[merged] = combine_hashes(hashes[merged], second_hashes)


def find_long_symbols(levels: list[Level], min_words: int) -> Spans:
    """Return every symbol covering at least ``min_words`` words (two or more), once, at the level that creates it."""
    spans = [
        Spans(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64))
    ]
    for child_level, level in zip(levels, levels[1:]):
        long_indices = np.flatnonzero(np.diff(level.bounds) >= min_words)
        starts = level.bounds[long_indices]
        ends = level.bounds[long_indices + 1]
        is_new = (
            child_level.bounds[np.searchsorted(child_level.bounds, starts) + 1] < ends
        )
        spans.append(
            Spans(starts[is_new], ends[is_new], level.names[long_indices[is_new]])
        )
    return Spans(*map(np.concatenate, zip(*spans)))


def find_window_cores(
    levels: list[Level], starts: np.ndarray, width: int, min_words: int
) -> Spans:
    """Return the core of each ``width``-word window: its highest-level interior with at least ``min_words`` words.

    Each level trims the boundary symbols that could merge with a symbol outside the window. The rest depends only on
    the window's words, so identical windows have identical cores. A core's hash is the sum of its symbol hashes.
    """
    cores = Spans(
        np.empty(len(starts), np.int32),
        np.empty(len(starts), np.int32),
        np.empty(len(starts), np.uint64),
    )
    active_windows = np.arange(len(starts))
    first = starts
    last = starts + (width - 1)
    for level, parent_level in zip(levels, [*levels[1:], None]):
        if not len(active_windows):
            break
        parents = np.cumsum(level.leads) - 1
        may_merge_left, may_merge_right = (
            (1, 1) if level.is_right is None else (level.is_right, ~level.is_right)
        )
        next_first = (parents + may_merge_left)[first]
        next_last = (parents - may_merge_right)[last]
        remaining_words = (
            parent_level.bounds[next_last + 1] - parent_level.bounds[next_first]
            if parent_level
            else np.zeros(len(active_windows))
        )
        finished = np.flatnonzero(remaining_words < min_words)
        unfinished = np.flatnonzero(remaining_words >= min_words)
        if len(finished):
            windows = active_windows[finished]
            left = first[finished]
            right = last[finished] + 1
            prefix_sums = lengths_to_offsets(level.names, np.uint64)
            cores.starts[windows], cores.ends[windows] = (
                level.bounds[left],
                level.bounds[right],
            )
            cores.names[windows] = prefix_sums[right] - prefix_sums[left]
        active_windows = active_windows[unfinished]
        first = next_first[unfinished]
        last = next_last[unfinished]
    return cores
