"""Loaders for public tokenizer files. Only the driver needs the files; operators broadcast their contents."""

import base64
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

PIECE_MODEL = "piece_bpe_32k.model"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return Path(directory) / name


def load_sentencepiece_model(path: str | Path) -> SentencePieceProcessor:
    """Load a SentencePiece model."""
    return SentencePieceProcessor(model_proto=Path(path).read_bytes())


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map the text of each non-special piece to its ID, replacing space markers with spaces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(model.vocab_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Load a byte-level vocabulary with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}
