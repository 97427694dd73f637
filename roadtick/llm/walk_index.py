"""Locality-sensitive hashing (LSH) to find passages within a small word-level edit distance of indexed items.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits
the current symbol, then advances or stays according to a random bit determined by the step and symbol. Two walks
misaligned by an edit drift until they realign and then stay aligned, so a small edit distance maps to a small
Hamming distance. Each hash table is keyed by the symbols at a few sampled steps.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtick.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    mix64,
    split_words,
)

# Longer items are split into equal windows. At least one window has an edit ratio no higher than the full match.
_MAX_WINDOW_SIZE = 64
# Windows are grouped into size classes that span this factor and share the same walks.
_SIZE_RATIO = 1.5
_TABLES_PER_WALK = 8
_SAMPLED_STEPS = 4
_MAX_WALKS = 500
_TRIALS = 1000
# Batch size that bounds memory use, since every step of every window is retained until the walk ends.
_WINDOWS_AT_ONCE = 1 << 16

_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\s]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_UNKNOWN = 0


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " ")
    return split_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    )


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers's bit-vector algorithm)."""
    match_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        eq = match_masks.get(symbol, 0)
        diag_zero = ((eq & v_pos) + v_pos ^ v_pos) | eq | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
        min_distance = min(min_distance, distance)
    return min_distance


class WalkIndex:
    """An LSH index of items, with enough walks to reach ``recall`` for passages at the maximum edit distance."""

    def __init__(
        self, texts: pa.Array, max_edit_ratio: float, recall: float, seed: int
    ):
        words, bounds = tokenize_words(texts)
        self._vocabulary = words.unique()
        self._items = np.split(self._symbols(words), bounds[1:-1])
        self._share = max_edit_ratio
        windows_by_size = defaultdict(list)
        for item_id, item in enumerate(self._items):
            split_points = np.linspace(
                0, len(item), math.ceil(len(item) / _MAX_WINDOW_SIZE) + 1, dtype=int
            )
            for start, end in zip(split_points, split_points[1:]):
                windows_by_size[int(math.log(end - start, _SIZE_RATIO))].append(
                    (item_id, start, item[start:end])
                )
        self._classes = [
            _SizeClass(
                windows, max_edit_ratio, recall, np.random.default_rng([seed, size])
            )
            for size, windows in sorted(windows_by_size.items())
        ]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield verified matches as (text index, item index, edit distance, item length in words)."""
        words, bounds = tokenize_words(texts)
        symbols = self._symbols(words)
        stream = _PaddedSequence(symbols)
        candidate_starts = defaultdict(set)
        for size_class in self._classes:
            for hits, starts, items in size_class.candidates(stream):
                for text_id, item, start in zip(
                    (bounds.searchsorted(hits, "right") - 1).tolist(), items, starts
                ):
                    candidate_starts[text_id, item].add(start)
        for (text_id, item_id), starts in candidate_starts.items():
            item = self._items[item_id].tolist()
            max_edits = _max_edit_distance(len(item), self._share)
            spans = _merged(
                (start - max_edits, start + len(item) + max_edits)
                for start in sorted(starts)
            )
            passages = (
                symbols[max(start, bounds[text_id]) : min(end, bounds[text_id + 1])]
                for start, end in spans
            )
            distance = min(
                min_substring_edit_distance(item, passage.tolist())
                for passage in passages
            )
            if distance <= max_edits:
                yield text_id, item_id, distance, len(item)

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Encode words as symbol IDs. Out-of-vocabulary words can never match, so they share one ID."""
        return (
            pc.index_in(words, self._vocabulary).fill_null(_UNKNOWN - 1).to_numpy() + 1
        )


class _PaddedSequence:
    """A symbol sequence with a hash for each symbol and enough trailing padding to keep any walk in bounds."""

    def __init__(self, symbols: np.ndarray):
        self.length = len(symbols)
        self.symbols = np.concatenate(
            [symbols, np.full(2 * _MAX_WINDOW_SIZE, _UNKNOWN)]
        ).astype(np.int32)
        self.tags = mix64(np.arange(1, self.symbols.max() + 2, dtype=np.uint64))[
            self.symbols
        ]
        self.unknown_before = lengths_to_offsets(self.symbols == _UNKNOWN).astype(
            np.int32
        )


class _SizeClass:
    """The walk embeddings for a group of similarly sized windows."""

    def __init__(
        self,
        windows: list[tuple],
        edit_ratio: float,
        recall: float,
        rng: np.random.Generator,
    ):
        item_ids, offsets, sequences = zip(*windows)
        self._items = np.array(item_ids)
        self._offsets = np.array(offsets)
        sizes = sorted(set(map(len, sequences)), reverse=True)
        self._shortest_with = {
            _max_edit_distance(size, edit_ratio): size for size in sizes
        }

        # Add walks until all unedited windows are found and recall on maximally edited windows is high enough.
        sources = np.concatenate(
            [np.arange(len(sequences)), rng.integers(len(sequences), size=_TRIALS)]
        )
        trials = [
            *sequences,
            *[
                _apply_random_edits(sequences[i], edit_ratio, rng)
                for i in sources[len(sequences) :]
            ],
        ]
        trials = [np.append(trial, [_UNKNOWN] * 3) for trial in trials]
        stream = _PaddedSequence(np.concatenate(trials))
        trial_ids = segment_ids(lengths_to_offsets(list(map(len, trials))))
        starts = self._starts(stream)
        found = np.zeros(len(trials), bool)
        self._walks: list[_WalkEmbedding] = []
        while (
            not found[: len(sequences)].all()
            or found[len(sequences) :].mean() < (1 + recall) / 2
        ):
            if len(self._walks) == _MAX_WALKS:
                raise ValueError(
                    f"{_MAX_WALKS} walks don't reach a recall of {recall}; allow fewer edits."
                )
            self._walks.append(
                _WalkEmbedding(
                    sequences,
                    sizes[-1] - _max_edit_distance(sizes[-1], edit_ratio),
                    rng,
                )
            )
            hits, _, window_ids = self._walks[-1].collisions(stream, starts)
            found[trial_ids[hits][sources[trial_ids[hits]] == window_ids]] = True

    def candidates(
        self, stream: _PaddedSequence
    ) -> Iterator[tuple[np.ndarray, list[int], list[int]]]:
        """Yield batches of hash collisions as (stream positions, implied item start positions, item indices)."""
        starts = self._starts(stream)
        for offset, walk in product(
            range(0, len(starts), _WINDOWS_AT_ONCE), self._walks
        ):
            hits, window_starts, window_ids = walk.collisions(
                stream, starts[offset : offset + _WINDOWS_AT_ONCE]
            )
            yield hits, (
                window_starts - self._offsets[window_ids]
            ).tolist(), self._items[window_ids].tolist()

    def _starts(self, stream: _PaddedSequence) -> np.ndarray:
        """Return window start positions, pruning windows with too many unknown words to match within the edit limit."""
        cum_unknown = stream.unknown_before
        is_candidate = np.zeros(stream.length, bool)
        for max_edits, size in self._shortest_with.items():
            is_candidate |= (
                cum_unknown[size : size + stream.length] - cum_unknown[: stream.length]
                <= max_edits
            )
        return np.flatnonzero(is_candidate)


class _WalkEmbedding:
    """A CGK embedding with several hash tables, each keyed on a sample of its steps."""

    def __init__(
        self, windows: Sequence[np.ndarray], n_unedited: int, rng: np.random.Generator
    ):
        bounds = lengths_to_offsets(list(map(len, windows)))
        stream = _PaddedSequence(np.concatenate(windows))
        n_steps = 2 * int(np.diff(bounds).min())
        self._coins = rng.integers(2**64, size=n_steps, dtype=np.uint64) | np.uint64(1)
        path = [bounds[:-1]]
        for multiplier in self._coins:
            path.append(_advance(path[-1], stream, multiplier))

        self._tables = []
        self._opens = np.zeros(stream.symbols.max() + 2, np.uint8)
        for table in range(_TABLES_PER_WALK):
            steps = np.sort(
                rng.choice(n_steps, min(_SAMPLED_STEPS, n_steps), replace=False)
            )
            sampled = np.array([path[step] for step in steps])
            # Keys must lie within their window and be selective: one covering only a word or two matches too often.
            is_selective = 1 + (np.diff(sampled, axis=0) > 0).sum(axis=0) >= min(
                _SAMPLED_STEPS - 1, n_unedited
            )
            window_ids = np.flatnonzero((sampled[-1] < bounds[1:]) & is_selective)
            keys = _compute_hash_keys(stream, sampled[:, window_ids])
            window_ids = window_ids[np.argsort(keys)]
            self._tables.append(
                (
                    steps,
                    np.sort(keys),
                    window_ids,
                    sampled[0, window_ids] - bounds[window_ids],
                )
            )
            self._opens[stream.symbols[sampled[0, window_ids]]] |= 1 << table

    def collisions(self, stream: _PaddedSequence, starts: np.ndarray) -> np.ndarray:
        """Return hash collisions as three rows: first sampled positions, aligned starts and window indices."""
        # Walks that reach the same position are identical from then on, so keep only the first.
        states = [(starts, starts)]
        for multiplier in self._coins[:-1]:
            origins, positions = states[-1]
            positions = _advance(positions, stream, multiplier)
            unique_indices = np.flatnonzero(run_start_mask(positions))
            states.append((origins[unique_indices], positions[unique_indices]))

        hits = []
        for table, (steps, keys, window_ids, offsets) in enumerate(self._tables):
            origins, positions = states[steps[0]]
            candidates = np.flatnonzero(
                self._opens.take(stream.symbols[positions], mode="clip") & 1 << table
                != 0
            )
            origins, positions = origins[candidates], positions[candidates]
            remaining = [
                states[step][1][states[step][0].searchsorted(origins, "right") - 1]
                for step in steps[1:]
            ]
            query_keys = _compute_hash_keys(stream, [positions, *remaining])
            slots = keys.searchsorted(query_keys)
            active = np.arange(len(query_keys))
            while len(active := active[slots[active] < len(keys)]):
                active = active[keys[slots[active]] == query_keys[active]]
                hits.append(
                    [
                        positions[active],
                        positions[active] - offsets[slots[active]],
                        window_ids[slots[active]],
                    ]
                )
                slots[active] += 1
        return np.concatenate([np.empty((3, 0), int), *hits], axis=1)


def _advance(
    positions: np.ndarray, stream: _PaddedSequence, multiplier: np.uint64
) -> np.ndarray:
    return positions + (stream.tags[positions] * multiplier >> 63).view(np.int64)


def _compute_hash_keys(
    stream: _PaddedSequence, sampled_positions: Sequence[np.ndarray]
) -> np.ndarray:
    keys = np.zeros(len(sampled_positions[0]), np.uint64)
    for positions in sampled_positions:
        keys = keys * GOLDEN_RATIO_64 + stream.tags[positions]
    return keys


def _max_edit_distance(size: int, edit_ratio: float) -> int:
    return int(size * edit_ratio + 1e-9)


def _apply_random_edits(
    window: np.ndarray, edit_ratio: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of the window with the maximum allowed number of random deletions, substitutions and insertions."""
    symbols = window.tolist()
    for position in sorted(
        rng.permutation(len(window))[: _max_edit_distance(len(window), edit_ratio)],
        reverse=True,
    ):
        symbols[position : position + 1] = [
            [],
            [_UNKNOWN],
            [_UNKNOWN, symbols[position]],
        ][rng.integers(3)]
    return np.array(symbols)


def _merged(spans: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping spans. The input spans must be in ascending order and of equal length."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
