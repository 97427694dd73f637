"""Document quality filtering based on metrics from public tokenizers.

Tokenizer vocabularies are trained on ordinary text. All-caps text, symbol-heavy text and encoding errors produce
short tokens or byte fallback, and repetitive text uses few distinct tokens. Typical values vary by language, so
each document is compared with the median for its language, falling back to the median for its script.
"""

import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    median,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadtick.llm.arrays import (
    Words,
    as_objects,
    lengths_to_offsets,
    list_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
)
from roadtick.llm.piece_codec import PieceCodec
from roadtick.llm.sieve import anti_join
from roadtick.llm.tasks import checkpoint, map_rows
from roadtick.llm.vocabularies import read_ranks
from roadtick.operators.joins import lookup_join
from roadtick.sources.workspace import release

SYMBOLS = r"[#*$%&|<>]"
WHITE_SPACE = " \t\n\v\f\r"
ENTROPY_WINDOW = 128

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level BPE is quadratic in word length, so longer words are tokenized in chunks of this length.
_MAX_PART_LENGTH = 256

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = (
    "chars_per_piece",
    "chars_per_byte_token",
    "fallback_share",
    "token_entropy",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and tolerance bands around each group's medians."""

    min_words: int = 50
    max_repeat_percent: int = 50
    #: Allowed range of characters per token for both tokenizers, as multiples of the median.
    fertility_band: tuple[float, float] = (0.85, 1.5)
    #: Maximum amount by which the byte fallback rate may exceed the median.
    fallback_margin: float = 0.1
    #: Minimum token entropy, as a multiple of the median and as an absolute value.
    entropy_factor: float = 0.95
    entropy_floor: float = 0.5
    #: Number of distinct texts that must pass the base rules before a language or script gets its own bands.
    min_group_texts: int = 10


class FertilityMeter:
    """Computes text metrics with a SentencePiece model and a byte-level BPE vocabulary, ignoring whitespace."""

    def __init__(self, piece_model_path: str | Path, byte_ranks_path: str | Path):
        self._codec = PieceCodec(piece_model_path)
        ranks = read_ranks(byte_ranks_path)
        self._word_end = max(ranks.values()) + 1
        self._byte_level = tiktoken.Encoding(
            "byte_level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"\n": self._word_end},
        )

    def measure(self, texts: pa.Array) -> list:
        """Compute the base counts, dominant script and tokenizer metrics for each text."""
        words = Words.of(texts)
        distinct_words = as_objects(words.distinct)
        lengths = pc.utf8_length(words.distinct).to_numpy()
        word_chars = words.totals(lengths)
        pieces = self._codec.encode(distinct_words)
        n_pieces = words.totals(pieces.value_lengths().to_numpy())
        is_byte = np.isin(pieces.values.to_numpy(), self._codec.byte_ids, kind="table")
        return [
            np.diff(words.bounds),
            word_chars,
            words.totals(pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy()),
            [_count_duplicate_lines(text) for text in as_objects(texts.fill_null(""))],
            _count_repeated_words(words),
            _detect_dominant_scripts(words, lengths),
            word_chars / np.maximum(n_pieces, 1),
            word_chars
            / np.maximum(words.totals(self._byte_tokens(distinct_words, lengths)), 1),
            words.totals(segment_sums(is_byte, list_offsets(pieces)))
            / np.maximum(n_pieces, 1),
            _window_entropy(
                pieces.take(words.codes).flatten().to_numpy(),
                n_pieces,
                self._codec.size,
            ),
        ]

    def _byte_tokens(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        words = list(words)
        for i in np.flatnonzero(lengths > _MAX_PART_LENGTH):
            words[i] = " ".join(
                words[i][start : start + _MAX_PART_LENGTH]
                for start in range(0, lengths[i], _MAX_PART_LENGTH)
            )
        token_ids = self._byte_level.encode_to_numpy(
            " " + "\n ".join([*words, ""]), allowed_special="all"
        )
        return np.diff(np.flatnonzero(token_ids == self._word_end), prepend=-1) - 1


def evaluate_quality(
    documents: DataFrame, meter: FertilityMeter, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the base counts, ``base_failed``, ``kept``, ``reason`` and the metrics for each input row.

    Words are delimited by ASCII whitespace. The base counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    trigram). Documents with too few words or too many repeated words fail the base rules. The rest are kept
    unless a metric is outside the tolerance band of their ``band_group``. ``token_entropy`` is the mean
    normalized entropy over windows of about 128 tokens, so it doesn't grow with document length.

    Medians are computed over the deduplicated documents that pass the base rules. If ``lang`` is null, missing
    or rare, the script's medians are used; if the script is also rare, only the entropy floor applies. A null text
    has no words. Duplicate rows and null ids are evaluated like any other row, and other columns are ignored.
    """
    evaluated = _apply_quality_rules(_compute_metrics(documents, meter, rules), rules)
    return evaluated.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "band_group",
        *_METRIC_COLUMNS,
    )


def drop_low_quality(
    documents: DataFrame, meter: FertilityMeter, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    metrics = _compute_metrics(documents, meter, rules)
    rejected_keys = checkpoint(
        _apply_quality_rules(metrics, rules)
        .where("NOT kept")
        .select("identity")
        .distinct()
    )
    keyed_rows = documents.select(struct("*").alias("row"), _document_key(documents))
    release(metrics)
    return anti_join(keyed_rows, rejected_keys).select("row.*")


def _language_column(documents: DataFrame) -> Column:
    return col("lang") if "lang" in documents.columns else lit(None).cast("string")


def _document_key(documents: DataFrame) -> Column:
    """Build a join key shared by rows that must get the same result, even when ids are null or duplicated."""
    return struct(
        "doc_id", xxhash64("text", _language_column(documents)).alias("content")
    ).alias("identity")


def _compute_metrics(
    documents: DataFrame, meter: FertilityMeter, rules: QualityRules
) -> DataFrame:
    broadcast_meter = documents.sparkSession.sparkContext.broadcast(meter)
    fields = [
        *[f"{name} long" for name in _COUNT_COLUMNS],
        "script string",
        *[f"{name} double" for name in _METRIC_COLUMNS],
    ]
    metrics = map_rows(
        documents.select(
            "doc_id",
            "text",
            _language_column(documents).alias("lang"),
            _document_key(documents),
        ),
        ["doc_id", "lang", "identity"],
        [col("text")],
        lambda texts: broadcast_meter.value.measure(texts),
        ", ".join(fields),
    )
    base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return checkpoint(metrics.withColumn("base_failed", expr(base_failed_expr)))


def _apply_quality_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    # Rounding bounds the size of the histogram that each task builds for an exact median before the shuffle.
    rounded_cols = [F.round(name, 3).alias(name) for name in _METRIC_COLUMNS]
    distinct_texts = (
        metrics.where("NOT base_failed")
        .select("lang", "script", "identity.content", *rounded_cols)
        .distinct()
    )
    medians = checkpoint(
        distinct_texts.groupingSets([["lang"], ["script"]], "lang", "script")
        .agg(
            count("*").alias("n_texts"),
            *[median(name).alias(name) for name in _METRIC_COLUMNS],
        )
        .where(col("n_texts") >= rules.min_group_texts)
        .select(
            "lang",
            "script",
            struct(coalesce("lang", "script").alias("group"), *_METRIC_COLUMNS).alias(
                "usual"
            ),
        )
    )
    enriched = metrics
    for group_col in ("lang", "script"):
        baseline = medians.where(col(group_col).isNotNull()).select(
            group_col, col("usual").alias(f"by_{group_col}")
        )
        enriched = lookup_join(
            enriched, baseline, [group_col], "left", skewed_like=metrics
        )

    baseline = coalesce("by_lang", "by_script")
    min_ratio, max_ratio = rules.fertility_band
    fertility_ratios = [
        try_divide(col(name), baseline[name])
        for name in ("chars_per_piece", "chars_per_byte_token")
    ]
    min_entropy = greatest(
        baseline["token_entropy"] * rules.entropy_factor, lit(rules.entropy_floor)
    )
    reason = (
        when(col("n_words") < rules.min_words, "few_words")
        .when(col("base_failed"), "repeated_words")
        .when(
            col("fallback_share") > baseline["fallback_share"] + rules.fallback_margin,
            "byte_fallback",
        )
        .when(least(*fertility_ratios) < min_ratio, "short_tokens")
        .when(greatest(*fertility_ratios) > max_ratio, "long_tokens")
        .when(col("token_entropy") < min_entropy, "low_entropy")
    )
    return enriched.withColumns(
        {"reason": reason, "kept": reason.isNull(), "band_group": baseline["group"]}
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    codes = words.codes
    text_ids = segment_ids(words.bounds)
    radix = len(words.distinct)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids = pd.factorize(
        (text_ids[starts] * radix + codes[starts]) * radix + codes[starts + 1]
    )[0]
    repeat_starts = starts[
        pd.Series(bigram_ids * radix + codes[starts + 2])
        .duplicated(keep=False)
        .to_numpy()
    ]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return segment_sums(is_repeated, words.bounds)


def _detect_dominant_scripts(words: Words, lengths: np.ndarray) -> np.ndarray:
    """Return the script with the most characters in each text, classifying each word by its first character."""
    first_chars = pc.utf8_slice_codeunits(words.distinct, 0, 1).dictionary_encode()
    char_scripts = [
        unicodedata.name(char, "OTHER").split()[0] if char.isalpha() else "NONE"
        for char in as_objects(first_chars.dictionary)
    ]
    script_ids, scripts = pd.factorize(np.array(["NONE", *char_scripts], object))
    word_script_ids = script_ids[1:][first_chars.indices.to_numpy()][words.codes]
    shape = len(words.bounds) - 1, len(scripts)
    char_counts = np.bincount(
        segment_ids(words.bounds) * shape[1] + word_script_ids,
        lengths[words.codes] * (word_script_ids > 0),
        np.prod(shape),
    )
    return scripts[char_counts.reshape(shape).argmax(axis=1)]


def _window_entropy(
    token_ids: np.ndarray, lengths: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Split each text's token ids into evenly sized windows and return the mean of their normalized entropies."""
    n_windows = -(-lengths // ENTROPY_WINDOW)
    text_ids = segment_ids(lengths_to_offsets(n_windows))
    window_indices = segment_positions(lengths_to_offsets(n_windows))
    sizes = (lengths[text_ids] + window_indices) // n_windows[text_ids]
    keys, counts = np.unique(
        segment_ids(lengths_to_offsets(sizes)) * vocabulary_size + token_ids,
        return_counts=True,
    )
    redundancy = (
        np.bincount(keys // vocabulary_size, counts * np.log2(counts), len(sizes))
        / sizes
    )
    normalized_entropy = (np.log2(sizes) - redundancy) / np.log2(np.maximum(sizes, 2))
    return np.bincount(text_ids, normalized_entropy, len(lengths)) / np.maximum(
        n_windows, 1
    )
