"""Prefix-free parsing and suffix sorting, applied to one batch or bucket at a time.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). Trigger strings split a text into phrases,
each ending in a trigger. A suffix of the text is a phrase suffix followed by the rest of the parse. Since no phrase
suffix is a prefix of another, sorting the dictionary suffixes and parse suffixes separately gives the full order.

Only a *window*, the first `depth` bytes of a suffix, is ever compared. An *occurrence* is a phrase at a specific
position, plus enough of the following parse to cover every window that starts in the phrase.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rooftree.llm.batches import (
    SLICE_BYTES,
    get_string_buffers,
    reduce_runs,
    mark_run_starts,
)

# Occurrence states: no earlier document contains its trigger (UNIQUE), it needs a suffix-by-suffix comparison
# (CONTESTED), or an earlier document contains an exact duplicate (REPEAT).
UNIQUE, CONTESTED, REPEAT = 0, 1, 2
# `lead` is the number of phrase bytes before the trigger. `trigger` and `content` are fingerprints.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("content", "<u8"),
        ("trigger", "<u4"),
        ("lead", "u1"),
        ("windows", "u1"),
        ("start", "<i4"),
        ("state", "u1"),
        ("doc_id", "<i8"),
    ]
)

# If one text repeats a trigger more often than this, mark it CONTESTED instead of making every occurrence a representative.
_MAX_REPRESENTATIVES = 64
_NGRAM_SIZE = 4
# Odd hash multipliers with well-mixed bits, derived from the golden ratio.
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PrefixFreeParse:
    """A prefix-free parser that treats a string as a trigger if its first or last rolling hash is the minimum.

    The test depends only on the string itself, as the algorithm requires. Unlike the usual hash-modulo-p test, it also
    guarantees a trigger in every window (Edgar, "Syncmers", 2021), so equal windows always share the same trigger.
    """

    depth: int

    def __post_init__(self):
        if not 16 <= self.depth <= 500:
            raise ValueError("Windows must be from 16 to 500 bytes long")

    @property
    def trigger_bytes(self) -> int:
        return (self.depth + _NGRAM_SIZE + 1) // 2

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of each trigger."""
        hashes = _sliding_int_view(data, "<u4") * _MIX_32
        span = self.trigger_bytes - _NGRAM_SIZE + 1
        rolling_min = hashes
        covered = 1
        while covered < span:
            step = min(covered, span - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[span - 1 :])
        )

    def occurrences(
        self, doc_ids: np.ndarray, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Parse texts of any length in fixed-size slices, yielding each slice's occurrences and full trigger hashes."""
        all_bytes, bounds = get_string_buffers(texts)
        max_length = 2 * self.depth - self.trigger_bytes
        for base in range(0, len(all_bytes) - self.depth + 1, SLICE_BYTES):
            data = all_bytes[base : base + SLICE_BYTES + self.depth - 1]
            positions = self.triggers(data)
            text_idx = np.searchsorted(bounds, base + positions, side="right") - 1
            first = np.maximum(
                np.append(0, positions[:-1] + 1), bounds[text_idx] - base
            )
            last = np.minimum(
                positions,
                np.minimum(bounds[text_idx + 1] - base, len(data)) - self.depth,
            )
            positions, text_idx, first, last = (
                column[first <= last] for column in (positions, text_idx, first, last)
            )

            trigger_hashes = _compute_fingerprints(
                data,
                positions,
                np.full(len(positions), self.trigger_bytes),
                self.trigger_bytes,
            )
            records = np.zeros(len(positions), dtype=OCCURRENCE_DTYPE)
            records["content"] = _compute_fingerprints(
                data, first, last - first + self.depth, max_length
            )
            records["trigger"], records["lead"], records["windows"] = (
                trigger_hashes >> 32,
                positions - first,
                last - first + 1,
            )
            records["doc_id"], records["start"] = (
                doc_ids[text_idx],
                base + first - bounds[text_idx],
            )
            yield records, trigger_hashes

    def corpus_order(
        self, strings: pa.Array, lead_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the windows of a set of occurrences, given their bytes and `lead` lengths.

        For each window in sorted order, return its occurrence index, its offset within that occurrence, and whether it
        differs from the previous window.
        """
        data, bounds = get_string_buffers(strings)
        starts, ends = bounds[:-1], bounds[1:]
        phrase_ends = starts + lead_lengths + self.trigger_bytes

        _, dictionary, phrase_ids = _sort_strings(data, starts, phrase_ends, self.depth)
        entry_idx, suffix_offsets = _expand_counts(lead_lengths[dictionary] + 1)
        suffix_starts = starts[dictionary[entry_idx]] + suffix_offsets
        _, _, suffix_ranks = _sort_strings(
            data, suffix_starts, phrase_ends[dictionary[entry_idx]], self.depth
        )
        parse_suffixes, _, parse_ranks = _sort_strings(
            data, phrase_ends, ends, self.depth - self.trigger_bytes
        )

        occurrence_idx, offset = _expand_counts(ends - starts - self.depth + 1)
        dictionary_keys = suffix_ranks[
            np.flatnonzero(suffix_offsets == 0)[phrase_ids[occurrence_idx]] + offset
        ]
        order = np.argsort(
            dictionary_keys * len(parse_suffixes) + parse_ranks[occurrence_idx]
        )
        occurrence_idx = occurrence_idx[order]
        offset = offset[order]
        differs = mark_run_starts(dictionary_keys[order])

        # Adjacent windows with the same phrase suffix are equal if their parse suffixes match to the end of the window.
        parse_keys = parse_ranks[occurrence_idx]
        ambiguous = np.flatnonzero(~differs & mark_run_starts(parse_keys))
        lcp_lengths = (
            parse_suffixes[parse_keys[ambiguous]]
            != parse_suffixes[parse_keys[ambiguous - 1]]
        ).argmax(axis=1)
        differs[ambiguous] = (
            lead_lengths[occurrence_idx[ambiguous]]
            - offset[ambiguous]
            + self.trigger_bytes
            + lcp_lengths
            < self.depth
        )
        return occurrence_idx, offset, differs


def classify_occurrences(
    occurrences: np.ndarray, trigger_hashes: np.ndarray
) -> np.ndarray:
    """Promote states in place by comparing occurrences that share a trigger, and return a mask of representatives.

    Reapplying this to the representatives of many batches gives each the state it would get among all occurrences, or
    CONTESTED. This limits skew: a very frequent phrase sends only one occurrence per batch to its trigger's task.
    """
    is_representative = np.ones(len(occurrences), dtype=bool)
    by_trigger = np.flatnonzero(occurrences["state"] != REPEAT)
    by_trigger = by_trigger[np.argsort(trigger_hashes[by_trigger])]
    run_starts = mark_run_starts(trigger_hashes[by_trigger])
    shared = by_trigger[~(run_starts & np.roll(run_starts, -1))]
    shared = shared[
        np.lexsort(
            (
                occurrences["doc_id"][shared],
                occurrences["content"][shared],
                trigger_hashes[shared],
            )
        )
    ]

    candidates = occurrences[shared]
    run_starts = mark_run_starts(trigger_hashes[shared])
    doc_ids = candidates["doc_id"]
    is_repeat = doc_ids > reduce_runs(
        np.minimum, doc_ids, run_starts | mark_run_starts(candidates["content"])
    )
    in_later_doc = ~is_repeat & (doc_ids > reduce_runs(np.minimum, doc_ids, run_starts))
    exceeds_limit = (
        reduce_runs(np.add, (~is_repeat).astype(np.int32), run_starts)
        > _MAX_REPRESENTATIVES
    )
    is_contested = exceeds_limit | reduce_runs(
        np.logical_or, in_later_doc | (candidates["state"] == CONTESTED), run_starts
    )
    occurrences["state"][shared] = states = np.select(
        [is_repeat, is_contested], [REPEAT, CONTESTED], UNIQUE
    )
    is_representative[shared] = run_starts | (states == UNIQUE)
    return is_representative


def _sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `data` as overlapping integers, one starting at each byte offset."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> np.ndarray:
    words = _sliding_int_view(data, "<u8")
    hashes = lengths.astype(np.uint64) * _MIX_64
    last_word = starts + lengths - 8
    for offset in range(0, max_length, 8):
        hashes ^= words[np.minimum(starts + offset, last_word)]
        for _ in range(2):
            hashes *= _MIX_64
            hashes ^= hashes >> 32
    return hashes


def _sort_strings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct strings as zero-padded rows, the first index of each, and each input string's rank."""
    rows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)[
        starts
    ]
    rows *= np.arange(width, dtype=np.int16) < (ends - starts).astype(np.int16)[:, None]
    _, first_indices, ranks = np.unique(
        rows.view(f"S{width}").ravel(), return_index=True, return_inverse=True
    )
    return rows[first_indices], first_indices, ranks


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and each element's zero-based offset within its run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
