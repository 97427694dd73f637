"""Vectorized word splitting, hashing and segment operations on text batches stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Text ``i`` has the words ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` with ``split_words`` and dictionary-encode the result."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(
            encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = as_objects(self.distinct.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which holds one value per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.bounds)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text offsets. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    if non_empty.all():
        return word_lists.values, offsets
    return word_lists.values.filter(non_empty), lengths_to_offsets(non_empty)[offsets]


def as_objects(values: pa.Array) -> list:
    """Convert an Arrow array to a list of Python strings or bytes. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def run_start_mask(array: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(array), bool)
    mask[1:] = array[1:] != array[:-1]
    return mask
