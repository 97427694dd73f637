"""SentencePiece encoding and decoding of documents, with seeded BPE dropout."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from roadtick.llm.arrays import as_objects
from roadtick.llm.piece_codec import PieceCodec
from roadtick.llm.tasks import map_rows

DROPOUT = 0.1


def encode(
    documents: DataFrame,
    codec: PieceCodec,
    dropout: float = DROPOUT,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``token_ids``, ``n_tokens`` and ``lossless``.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of ``seed``, ``doc_id`` and
    the merge position. A word's segmentation therefore varies by position and seed, but is deterministic
    across task retries and repartitioning. ``lossless`` is true if the ids decode to the original text.

    An empty text yields an empty array and a null text yields null; both count as 0 tokens. A null ``doc_id`` is
    treated like any other key, duplicate rows get the same ids, and other columns are ignored. No shuffle is
    required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie between 0 and 1, not {dropout}.")
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array, row_seeds: pa.Array) -> list:
        originals = as_objects(texts.fill_null(""))
        ids = broadcast_codec.value.encode(originals, dropout, row_seeds.to_numpy())
        lossless = [
            decoded == original
            for decoded, original in zip(broadcast_codec.value.decode(ids), originals)
        ]
        return [
            pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null()),
            ids.value_lengths(),
            lossless,
        ]

    input_cols = [col("text"), xxhash64(lit(seed), "doc_id")]
    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return map_rows(documents, keep, input_cols, encode_batch, schema)


def decode(
    encoded: DataFrame, codec: PieceCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns and ``text``. A null array decodes to null.

    Control tokens produce no text. Out-of-vocabulary ids, null elements and invalid UTF-8 decode to U+FFFD.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(ids: pa.ListArray) -> list:
        return [
            pc.if_else(
                ids.is_valid(),
                pa.array(broadcast_codec.value.decode(ids), pa.string()),
                None,
            )
        ]

    return map_rows(encoded, keep, [col("token_ids")], decode_batch, "text string")
