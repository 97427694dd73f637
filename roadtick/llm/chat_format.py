"""Convert conversations into token sequences with loss masks.

The format is ``<s>``, followed by ``<|turn|>`` role ``<|text|>`` content ``</s>`` for each turn. Special tokens
bypass the tokenizer: roles and contents are encoded separately and reserved ids are inserted between them. As a result,
content cannot inject a special token, no token crosses a mask boundary, and the mask is derived from segment lengths.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from roadtick.llm.arrays import (
    to_list_array,
    as_objects,
    lengths_to_offsets,
    list_offsets,
    segment_ids,
    segment_positions,
    run_start_mask,
)
from roadtick.llm.piece_codec import PieceCodec
from roadtick.llm.tasks import arrow_schema, checkpoint, map_rows, record_batch
from roadtick.operators.joins import lookup_join
from roadtick.operators.ordering import with_preceding_sum

BEGIN = "<s>"
TURN = "<|turn|>"
TEXT = "<|text|>"
END = "</s>"
# This template's special tokens, plus those that other tools treat as special when tokenizing with this vocabulary.
CONTROL_STRINGS = (BEGIN, TURN, TEXT, END, "<unk>", "[INST]", "[/INST]")
PART_CHARS = 1 << 18

_NEEDS_ESCAPE_RE = re.compile("|".join(map(re.escape, ["\\", *CONTROL_STRINGS])))
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, and after each backslash."""
    return _NEEDS_ESCAPE_RE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


class ChatTemplate:
    """Encodes and decodes chat sequences. ``<|turn|>`` and ``<|text|>`` use the two ids after the vocabulary.

    The loss mask covers content from ``trained_roles``, plus the closing ``</s>`` if ``train_on_end`` is set.
    """

    def __init__(
        self,
        codec: PieceCodec,
        trained_roles: Sequence[str] = ("assistant",),
        train_on_end: bool = False,
    ):
        self.codec = codec
        self.trained_roles = frozenset(trained_roles)
        self.train_on_end = train_on_end
        self.reserved = {
            BEGIN: codec.begin,
            TURN: codec.size,
            TEXT: codec.size + 1,
            END: codec.end,
        }

    def assemble(self, turns: pa.ListArray, add_bos: pa.Array) -> list:
        """Return the token ids, loss mask and text for each list of turns, prepending ``<s>`` where ``add_bos`` is true."""
        flat_turns = turns.flatten()
        turn_offsets = list_offsets(turns)
        is_trained = np.array(
            [
                role in self.trained_roles
                for role in as_objects(flat_turns.field("role"))
            ]
        )
        roles, contents = (
            [escape(text) for text in as_objects(flat_turns.field(name))]
            for name in ("role", "text")
        )
        role_ids = self.codec.encode(roles)
        content_ids = self.codec.encode(contents)

        lengths = np.ones((len(flat_turns), 6), np.int64)
        lengths[:, 0], lengths[:, 2], lengths[:, 4] = (
            0,
            role_ids.value_lengths(),
            content_ids.value_lengths(),
        )
        lengths[turn_offsets[:-1], 0] = add_bos.to_numpy(zero_copy_only=False)
        starts = lengths_to_offsets(lengths.ravel())
        begin_pos, turn_pos, role_pos, text_pos, content_pos, end_pos = (
            starts[:-1].reshape(-1, 6).T
        )

        ids = np.empty(starts[-1], np.int32)
        for token, pos in (
            (BEGIN, begin_pos[lengths[:, 0] > 0]),
            (TURN, turn_pos),
            (TEXT, text_pos),
            (END, end_pos),
        ):
            ids[pos] = self.reserved[token]
        for segments, pos in ((role_ids, role_pos), (content_ids, content_pos)):
            offsets = list_offsets(segments)
            ids[pos[segment_ids(offsets)] + segment_positions(offsets)] = (
                segments.flatten()
            )

        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[content_pos[is_trained]] += 1
        mask_deltas[end_pos[is_trained] + self.train_on_end] -= 1
        mask = np.cumsum(mask_deltas[:-1]) > 0

        formatted_turns = [
            f"{BEGIN * has_bos}{TURN}{role}{TEXT}{content}{END}"
            for has_bos, role, content in zip(lengths[:, 0].tolist(), roles, contents)
        ]
        offsets = starts[6 * turn_offsets]
        texts = [
            "".join(formatted_turns[start:end])
            for start, end in zip(turn_offsets, turn_offsets[1:])
        ]
        return [to_list_array(ids, offsets), to_list_array(mask, offsets), texts]

    def read(self, sequences: pa.ListArray, masks: pa.ListArray) -> list:
        """Decode each sequence's turns and the text selected by its loss mask, using only token ids and masks."""
        ids = sequences.flatten().to_numpy()
        offsets = list_offsets(sequences)
        turn_pos, text_pos, end_pos = (
            np.flatnonzero(ids == self.reserved[token]) for token in (TURN, TEXT, END)
        )
        spans = (turn_pos + 1, text_pos), (text_pos + 1, end_pos)
        fields = [pa.array(self._spell(ids, *span), pa.string()) for span in spans]
        turns = to_list_array(
            pa.StructArray.from_arrays(fields, ["role", "text"]),
            turn_pos.searchsorted(offsets),
        )

        mask = np.concatenate(
            [[False], masks.flatten().to_numpy(zero_copy_only=False), [False]]
        )
        run_starts, run_ends = (
            (np.flatnonzero(run_start_mask(mask))[1:] - 1).reshape(-1, 2).T
        )
        run_texts = self._spell(ids, run_starts, run_ends)
        run_offsets = run_starts.searchsorted(offsets)
        return [
            turns,
            [
                "".join(run_texts[start:end])
                for start, end in zip(run_offsets, run_offsets[1:])
            ],
        ]

    def _spell(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[str]:
        offsets = lengths_to_offsets(ends - starts)
        segments = to_list_array(
            ids[starts[segment_ids(offsets)] + segment_positions(offsets)], offsets
        )
        return [unescape(text) for text in self.codec.decode(segments)]


def format_chats(
    turns: DataFrame, template: ChatTemplate, part_chars: int = PART_CHARS
) -> DataFrame:
    """Build training sequences with ``conv_id``, ``part``, ``input_ids``, ``loss_mask`` and the ``formatted`` text.

    Each conversation produces one row (part 0) unless it exceeds ``part_chars``. Longer conversations are split at
    turn boundaries into ordered parts of roughly that length, so no task has to hold the full sequence in memory.

    Turns are ordered by ``turn`` (nulls last), then ``role`` and ``text``. A null role or text is treated as empty,
    duplicate rows are kept, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    normalized = turns.selectExpr(
        "conv_id",
        "struct(turn IS NULL AS last, turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS said",
    ).withColumn(
        "size", length("said.role") + length("said.text") + len(TURN + TEXT + END)
    )
    parts = (
        _with_parts(normalized, part_chars)
        .groupBy("conv_id", "part")
        .agg(collect_list("said").alias("said"))
    )
    broadcast_template = turns.sparkSession.sparkContext.broadcast(template)
    return map_rows(
        parts,
        ["conv_id", "part"],
        [sort_array("said"), col("part") == 0],
        lambda part_turns, add_bos: broadcast_template.value.assemble(
            part_turns, add_bos
        ),
        "input_ids array<int>, loss_mask array<boolean>, formatted string",
    )


def decode_chats(
    sequences: DataFrame,
    template: ChatTemplate,
    keep_cols: Sequence[str] = ("conv_id", "part"),
) -> DataFrame:
    """Decode the output of ``format_chats`` into ``turns`` and unescaped ``loss_text``, passing through ``keep_cols``."""
    broadcast_template = sequences.sparkSession.sparkContext.broadcast(template)
    return map_rows(
        sequences,
        keep_cols,
        [col("input_ids"), col("loss_mask")],
        lambda ids, masks: broadcast_template.value.read(ids, masks),
        "turns array<struct<role: string, text: string>>, loss_text string",
    )


def audit_chats(sequences: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per conversation with counts and SHA-256 digests of the content decoded from its ids and mask.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256`` hashes the text selected
    by the loss mask. Hashing is sequential, so a conversation's parts are streamed in order through a single task.
    """
    with_sizes = sequences.withColumns(
        {"n_chars": length("formatted"), "n_tokens": size("input_ids")}
    )
    parts = decode_chats(
        with_sizes, template, ["conv_id", "part", "n_chars", "n_tokens"]
    )
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    batch_schema = arrow_schema(schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (conv_id, *_digest_conversation(group))
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, 4096)):
            yield record_batch(list(zip(*chunk)), batch_schema)

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, schema)
    )


def _digest_conversation(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_tokens = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        n_chars += part["n_chars"]
        n_tokens += part["n_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_tokens,
    )


def _with_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add the ``part`` column. The running total of turn sizes is only computed for long conversations."""
    turns = turns.withColumn("conversation", struct("conv_id"))
    sizes = turns.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized_keys = checkpoint(sizes.filter(col("size") > part_chars).drop("size"))
    if oversized_keys.isEmpty():
        return turns.withColumn("part", lit(0).cast("long"))
    unsplit_turns = lookup_join(
        turns, oversized_keys, ["conversation"], "left_anti"
    ).selectExpr("conv_id", "said", "0L AS part")
    with_row_ids = lookup_join(
        turns, oversized_keys, ["conversation"], "left_semi"
    ).withColumn("copy", monotonically_increasing_id())
    with_offsets = checkpoint(
        with_preceding_sum(
            checkpoint(with_row_ids), ["conversation", "said", "copy"], "size", "offset"
        )
    )
    start_offsets = with_offsets.groupBy("conversation").agg(
        F.min("offset").alias("origin")
    )
    split_turns = lookup_join(with_offsets, start_offsets, ["conversation"]).selectExpr(
        "conv_id", "said", f"(offset - origin) div {part_chars}"
    )
    return unsplit_turns.union(split_turns)
