"""Batched SentencePiece BPE tokenization with deterministic merge dropout.

Each text starts as single characters. A priority queue holds every adjacent pair that forms a vocabulary piece,
ordered by highest score, then leftmost position. The top candidate is popped and merged, which pushes up to two
new candidates. With dropout (Provilkov et al., "BPE-Dropout", 2020) a candidate is discarded instead if a hash
of the text's key, the position and the piece falls below a threshold, so no random state is needed.
"""

import heapq
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from roadtick.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    as_objects,
    lengths_to_offsets,
    list_offsets,
    mix64,
)
from roadtick.llm.vocabularies import load_sentencepiece_model, get_text_piece_ids

# Merging uses a dozen per-character arrays, so process blocks of this size, extended to the next word boundary.
_BLOCK_CHARS = 1 << 19
# Word length buckets for vectorised merging. Longer words are merged individually using a heap.
_WORD_LENGTHS = (1, 4, 8, 12, 20, 64)
_SLOT_BITS = 6
_NO_RANK = 1 << 24
_IDLE = _NO_RANK << _SLOT_BITS
_NONE = -1


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model that has byte fallback and splits on spaces.

    Text is never normalised, so the round trip is lossless. To guarantee this, literal occurrences of the model's
    whitespace marker are encoded as bytes. Otherwise the ids match SentencePiece's when dropout is disabled.
    """

    def __init__(self, model_path: str | Path):
        model = load_sentencepiece_model(model_path)
        piece_ids = get_text_piece_ids(model)
        self.size = model.vocab_size()
        self.unknown = model.unk_id()
        self.begin = model.bos_id()
        self.end = model.eos_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (self.byte_ids == self.unknown).any() or any(
            " " in piece.lstrip(" ") for piece in piece_ids
        ):
            raise ValueError(
                f"{model_path} lacks byte fallback or has pieces that span words."
            )

        self.merges = {
            piece_ids[piece[:split]] * self.size + piece_ids[piece[split:]]: merged_id
            for piece, merged_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        self._pairs = pd.Index(np.fromiter(self.merges, np.int64))
        self._results = np.array([*self.merges.values(), self.unknown], np.int32)
        scores = np.array([model.get_score(piece_id) for piece_id in range(self.size)])
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.ranks[self.unknown] = _NO_RANK

        codepoint_ids = {
            ord(piece): piece_id
            for piece, piece_id in piece_ids.items()
            if len(piece) == 1
        }
        self._character_ids = np.full(max(codepoint_ids) + 2, self.unknown, np.int32)
        self._character_ids[list(codepoint_ids)] = list(codepoint_ids.values())
        self._loners = np.ones(self.size, bool)
        self._loners[np.concatenate(np.divmod(self._pairs.to_numpy(), self.size))] = (
            False
        )

        id_to_bytes = {self.unknown: "�".encode()} | {
            piece_id: piece.encode() for piece, piece_id in piece_ids.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size)]
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or the unknown id if the pair has no merge."""
        return self._results[
            self._pairs.get_indexer(left * np.int64(self.size) + right)
        ]

    def encode(
        self,
        texts: Sequence[str | None],
        dropout: float = 0.0,
        keys: np.ndarray | None = None,
    ) -> pa.ListArray:
        """Encode texts as token ids. Null or empty texts yield empty lists. Dropout requires a 64-bit key per text."""
        prefixed_texts = [f" {text}" if text else "" for text in texts]
        text_offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
        ids = [np.empty(0, np.int32)]
        id_offsets = np.zeros_like(text_offsets)
        for block in re.finditer(
            rf"(?s).{{1,{_BLOCK_CHARS}}}.*?(?:(?<! )(?= )|\Z)", "".join(prefixed_texts)
        ):
            salts = (
                _compute_salts(keys, text_offsets, *block.span()) if dropout else None
            )
            local_offsets = text_offsets.clip(*block.span()) - block.start()
            block_ids, block_id_offsets = self._encode_block(
                block[0], local_offsets, dropout, salts
            )
            ids.append(block_ids)
            id_offsets += block_id_offsets
        return to_list_array(np.concatenate(ids), id_offsets)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode id lists to text. Control ids are skipped; unknown or null ids and invalid UTF-8 become U+FFFD."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        piece_bytes = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.unknown)
        )
        joined = pc.binary_join(to_list_array(piece_bytes, list_offsets(ids)), b"")
        return [
            text.decode(errors="replace").removeprefix(" ")
            for text in as_objects(joined)
        ]

    def _encode_block(
        self,
        block: str,
        text_offsets: np.ndarray,
        dropout: float,
        salts: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of whole words, returning its ids and the token offset for each of ``text_offsets``."""
        codepoints = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        symbols = self._character_ids.take(codepoints, mode="clip")

        # No piece crosses these boundaries, so the spans between them can be merged independently.
        is_space = codepoints == ord(" ")
        is_unmergeable = self._loners[symbols]
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] | is_unmergeable[1:] | is_unmergeable[:-1]
        )
        is_boundary[text_offsets] = True
        _Merger(self, symbols, np.flatnonzero(is_boundary), dropout, salts).run()

        is_unknown = symbols == self.unknown
        token_counts = (symbols != _NONE).astype(np.int8)
        token_counts[is_unknown] = np.digitize(
            codepoints[is_unknown], [0, 0x80, 0x800, 0x10000]
        )
        ids = np.repeat(symbols, token_counts)
        fallback_bytes = codepoints[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, lengths_to_offsets(token_counts)[text_offsets]


def _compute_salts(
    keys: np.ndarray, text_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Compute a salt for each character from ``start`` to ``end``, using its text's key and its offset in that text."""
    base_salts = (
        keys.astype(np.uint64) - text_offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64
    )
    return (
        np.repeat(base_salts, np.diff(text_offsets.clip(start, end)))
        + np.arange(start, end, dtype=np.uint64) * GOLDEN_RATIO_64
    )


class _Merger:
    """Applies BPE merges to a batch of words in place. Each symbol is stored at the index of its first character."""

    def __init__(
        self,
        codec: PieceCodec,
        symbols: np.ndarray,
        boundaries: np.ndarray,
        dropout: float,
        salts: np.ndarray | None,
    ):
        self.codec = codec
        self.symbols = symbols
        self.cuts = boundaries
        self.salts = salts
        self.threshold = np.uint64(dropout * 2**53)
        self.after = np.arange(1, len(symbols) + 1)
        self.before = self.after - 2
        self.after[boundaries[1:] - 1] = self.before[boundaries[:-1]] = _NONE
        self.candidates = codec.merged(symbols, np.roll(symbols, -1))
        self.candidates[boundaries[1:] - 1] = codec.unknown

    def run(self) -> None:
        starts = self.cuts[:-1]
        lengths = np.diff(self.cuts)
        for lower, upper in pairwise(_WORD_LENGTHS):
            in_bucket = (lengths > lower) & (lengths <= upper)
            self._merge_in_step(starts[in_bucket], lengths[in_bucket], upper)
        for word in np.flatnonzero(lengths > _WORD_LENGTHS[-1]):
            self._merge_by_heap(self.cuts[word], self.cuts[word + 1])

    def _survives(self, right: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return (
            mix64(self.salts[right] + piece_ids.astype(np.uint64)) >> 11
            >= self.threshold
        )

    def _merge_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge words in vectorised steps. Column ``i`` is word ``i``'s queue; each step pops every column's best candidate."""
        symbols = self.symbols
        after = self.after
        before = self.before
        candidates = self.candidates
        slots = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            self.codec.ranks[candidates[starts + np.minimum(slots, lengths - 1)]]
            << _SLOT_BITS
            | slots
        )
        while len(words := np.flatnonzero((top := queues.min(axis=0)) < _IDLE)):
            slot = top[words] & (1 << _SLOT_BITS) - 1
            queues[slot, words] = _IDLE
            left = starts[words] + slot
            if self.salts is not None:
                accepted = np.flatnonzero(self._survives(after[left], candidates[left]))
                words, left = words[accepted], left[accepted]
            right = after[left]
            symbols[left], symbols[right], after[left] = (
                candidates[left],
                _NONE,
                after[right],
            )
            queues[right - starts[words], words] = _IDLE
            for first, second in ((before[left], left), (left, after[left])):
                valid_pairs = np.flatnonzero(np.minimum(first, second) != _NONE)
                first = first[valid_pairs]
                second = second[valid_pairs]
                word = words[valid_pairs]
                before[second] = first
                candidates[first] = piece_ids = self.codec.merged(
                    symbols[first], symbols[second]
                )
                slot = first - starts[word]
                queues[slot, word] = self.codec.ranks[piece_ids] << _SLOT_BITS | slot

    def _merge_by_heap(self, start: int, end: int) -> None:
        """Merge one long word using a heap. Stale entries, whose symbols have changed, are skipped when popped."""
        codec = self.codec
        symbols = self.symbols
        after = self.after
        before = self.before
        heap: list[tuple[int, int, int]] = []

        def get_pair_key(left: int) -> int:
            right = after[left]
            return (
                _NONE
                if _NONE in (left, right)
                else int(symbols[left]) * codec.size + int(symbols[right])
            )

        def push_candidate(left: int) -> None:
            if (pair_key := get_pair_key(left)) in codec.merges:
                heapq.heappush(
                    heap,
                    (int(codec.ranks[codec.merges[pair_key]]), int(left), pair_key),
                )

        for left in range(start, end):
            push_candidate(left)
        while heap:
            _, left, pair_key = heapq.heappop(heap)
            right, piece_id = after[left], codec.merges[pair_key]
            if (
                pair_key != get_pair_key(left)
                or self.salts is not None
                and not self._survives(right, np.array([piece_id]))[0]
            ):
                continue
            symbols[left], symbols[right], after[left], after[right] = (
                piece_id,
                _NONE,
                after[right],
                _NONE,
            )
            if after[left] != _NONE:
                before[after[left]] = left
            push_candidate(before[left])
            push_candidate(left)
