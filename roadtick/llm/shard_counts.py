"""Aggregate hash counts across a host's shards and return to each shard the totals for its own hashes.

There is about one hash per word, so hashes are shuffled as packed arrays instead of individual rows. Each host's
hashes are range-partitioned, with more ranges for larger hosts, and each range is aggregated independently.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from roadtick.llm.arrays import lengths_to_offsets
from roadtick.llm.tasks import record_batch

COUNTS_SCHEMA = "host string, shard long, hash_range long, counts binary"

_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "hash_range": pa.int64(),
        "counts": pa.binary(),
    }
)
# Approximate size of a hash range, as a multiple of the number of hashes in one shard.
_SHARDS_PER_RANGE = 4


def pack_counts(
    host: str,
    shard: int,
    n_shards: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    hash_bits: int,
) -> pa.Table:
    """Pack one shard's hash counts into ``COUNTS_SCHEMA`` rows.

    Hashes are unsigned integers, ``hash_bits`` bits wide, and may include duplicates.
    """
    order = np.argsort(hashes)
    n_ranges = -(-n_shards // _SHARDS_PER_RANGE)
    boundaries = np.array(
        [(range_id << hash_bits) // n_ranges for range_id in range(1, n_ranges)],
        np.uint64,
    )
    ranges = enumerate(np.split(order, hashes[order].searchsorted(boundaries)))
    return _to_arrow_table(
        [
            (host, shard, range_id, _pack(hashes[indices], counts[indices]))
            for range_id, indices in ranges
            if len(indices)
        ]
    )


def group_repeats_by_shard(counts: DataFrame) -> GroupedData:
    """Return the host-level totals above one for each shard's hashes, grouped by ``host`` and ``shard``."""
    return (
        counts.groupBy("host", "hash_range")
        .applyInArrow(_aggregate_counts, COUNTS_SCHEMA)
        .groupBy("host", "shard")
    )


def unpack_counts(rows: pa.Table) -> np.ndarray:
    """Unpack ``COUNTS_SCHEMA`` rows into a ``(2, n)`` array of hashes and their counts."""
    return np.concatenate(
        [np.empty((2, 0), np.uint64), *map(_unpack, rows["counts"].to_pylist())], axis=1
    )


def _aggregate_counts(rows: pa.Table) -> pa.Table:
    shard_arrays = list(map(_unpack, rows["counts"].to_pylist()))
    hashes, counts = np.concatenate(shard_arrays, axis=1)
    distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.uint64)
    indices_by_shard = np.split(
        inverse, lengths_to_offsets([array.shape[1] for array in shard_arrays])[1:-1]
    )
    host = rows["host"][0].as_py()
    hash_range = rows["hash_range"][0].as_py()
    output_rows = []
    for shard, indices in zip(rows["shard"].to_pylist(), indices_by_shard):
        if len(repeat_indices := np.unique(indices[totals[indices] > 1])):
            output_rows.append(
                (
                    host,
                    shard,
                    hash_range,
                    _pack(distinct_hashes[repeat_indices], totals[repeat_indices]),
                )
            )
    return _to_arrow_table(output_rows)


def _to_arrow_table(rows: list[tuple]) -> pa.Table:
    return (
        pa.Table.from_batches([record_batch(list(zip(*rows)), _COUNTS_ARROW_SCHEMA)])
        if rows
        else _COUNTS_ARROW_SCHEMA.empty_table()
    )


def _pack(sorted_hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the hashes, then byte-shuffle and compress them with their counts.

    Deltas and counts are small, so grouping bytes by significance produces long runs of zeros that compress well.
    """
    values = np.array([np.diff(sorted_hashes, prepend=np.uint64(0)), counts], "<u8")
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        compressor.compress(
            values.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes()
        )
        + compressor.flush()
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(2, 8, -1)
    deltas, counts = byte_planes.transpose(0, 2, 1).copy().view("<u8")[:, :, 0]
    return np.array([deltas.cumsum(), counts])
