"""Bloom-style bitmap filtering to separate possible matches from definite non-matches without shuffling input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum bitmap size in 64-bit words, which keeps it safe to broadcast regardless of key cardinality.
BITMAP_WORDS = 1 << 20


def bitmap_join(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[Column | str],
    how: str,
    n_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Semi or anti join ``probe_df`` against a broadcast bitmap of the hashed ``keys`` of ``build_df``.

    The membership test allows false positives but no false negatives. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys)
    word = pmod(key_hash, lit(n_words))
    bit = shiftrightunsigned(key_hash, 58).cast("int")
    bit_positions = build_df.select(word.alias("sieve_word"), bit.alias("bit"))
    bitmap = bit_positions.groupBy("sieve_word").agg(
        expr("bit_or(shiftleft(1L, bit)) AS sieve_bits")
    )
    return probe_df.join(
        broadcast(bitmap),
        (word == col("sieve_word")) & (getbit("sieve_bits", bit) == 1),
        how,
    )
