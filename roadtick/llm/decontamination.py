"""Detect and remove documents that contain exact or near-duplicate copies of benchmark items."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadtick.llm.sieve import anti_join
from roadtick.llm.tasks import checkpoint, map_batches
from roadtick.llm.walk_index import WalkIndex

# Matches the index's tokenization. In scripts written without spaces, each character counts as a word.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]+|[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for benchmark leak detection."""

    #: Maximum word-level edit distance (insertions, deletions, substitutions), as a fraction of the item's word count.
    max_edit_share: float = 0.15
    #: Probability of finding a match at the maximum edit distance. Higher for closer matches, and 1 for exact matches.
    recall: float = 0.95
    #: Minimum word count for a single line of an item to count as a leak, since other steps may have removed the rest.
    min_line_words: int = 10
    seed: int = 0
    #: Approximate size of each benchmark block that is indexed and broadcast. Each takes one pass over the documents.
    block_bytes: int = 4 << 20
    #: Any word n-gram of this length from an item counts as a leak, regardless of line breaks.
    passage_words: int = 20

    def __post_init__(self):
        if not (0 <= self.max_edit_share <= 0.5 and 0 <= self.recall < 1):
            raise ValueError(
                "max_edit_share must lie between 0 and 0.5, and recall must be less than 1."
            )
        if self.passage_words < 1:
            raise ValueError("passage_words must be at least 1.")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per matching document-item pair: ``doc_id``, ``item_id``, ``n_edits`` and ``n_item_words``.

    Words are sequences of letters and digits, compared in lowercase. A sliding window of each item size starts at
    every word of every text. Hashing generates candidate windows (see ``walk_index``), which are verified by exact
    edit distance, so there are no false positives. If only individual lines or passages of an item match (see
    ``LeakSearchConfig``), the counts refer to the longest match. Documents are not shuffled.

    Null texts and texts without words never match, in either input. IDs may be null, duplicate rows count once,
    and other columns are ignored.
    """
    return _match_benchmark_items(documents, benchmark, config).select(
        "document.doc_id", "item_id", "n_edits", "n_item_words"
    )


def flag_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Flag contaminated documents, returning one row per input row.

    The columns are ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and ``n_edits`` of the closest
    match. Ties are broken by the smallest item ID. See ``find_leaks``.
    """
    closest_match = F.min(struct("n_edits", "item_id")).alias("closest")
    match_stats = (
        _match_benchmark_items(documents, benchmark, config)
        .groupBy("document")
        .agg(count("*").alias("n_items"), closest_match)
    )
    return (
        _with_document_key(documents)
        .join(checkpoint(match_stats), "document", "left")
        .selectExpr(
            "document.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id",
            "closest.n_edits",
        )
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no match, preserving all columns."""
    contaminated_keys = checkpoint(
        _match_benchmark_items(documents, benchmark, config)
        .select("document")
        .distinct()
    )
    return anti_join(_with_document_key(documents), contaminated_keys).select("row.*")


def _with_document_key(documents: DataFrame) -> DataFrame:
    """Pair each ``row`` with a ``document`` join key that distinguishes texts even if IDs are null or duplicated."""
    key = struct("doc_id", xxhash64("text").alias("content"))
    return documents.select(key.alias("document"), struct("*").alias("row"))


def _build_search_patterns(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return ``item_id`` and ``text`` for each search pattern: the full item, its long lines and all its passages."""
    word_count_expr = r"regexp_count(line, r'[\p{L}\p{M}\p{N}]+')"
    ngram_size = config.passage_words
    long_lines_expr = rf"filter(split(text, '\n'), line -> {word_count_expr} >= {config.min_line_words})"
    items = benchmark.filter("text IS NOT NULL")
    passages = (
        items.select(
            "item_id", regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
        )
        .filter(size("words") > ngram_size)
        .selectExpr(
            "*", f"explode(sequence(1, size(words) - {ngram_size - 1})) AS start"
        )
        .selectExpr(
            "item_id", f"array_join(slice(words, start, {ngram_size}), ' ') AS text"
        )
    )
    return items.selectExpr(
        "item_id", f"explode(array_union(array(text), {long_lines_expr})) AS text"
    ).union(passages)


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    texts = _with_document_key(documents).select("document", "row.text")
    patterns = _build_search_patterns(benchmark, config)
    n_blocks = max(
        math.ceil(
            (patterns.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / config.block_bytes
        ),
        1,
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_matches = [
        _search_block(texts, patterns.filter(block_id == i).distinct(), config)
        for i in range(n_blocks)
    ]
    longest_match = max_by(
        struct("n_edits", "n_item_words"), struct("n_item_words", -col("n_edits"))
    )
    best_matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy("document", "item_id")
        .agg(longest_match.alias("best"))
    )
    return best_matches.select("document", "item_id", "best.*")


def _search_block(
    texts: DataFrame, patterns: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    pattern_table = patterns.toArrow().sort_by(
        [("text", "ascending"), ("item_id", "ascending")]
    )
    index = WalkIndex(
        pattern_table["text"].combine_chunks(),
        config.max_edit_share,
        config.recall,
        config.seed,
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, pattern_table["item_id"].combine_chunks())
    )

    def search_batch(batch: pa.RecordBatch) -> list:
        block_index, item_ids = broadcast_index.value
        row_idx, pattern_idx, n_edits, n_words = (
            np.array(list(block_index.search(batch["text"])), np.int64).reshape(-1, 4).T
        )
        return [
            batch["document"].take(row_idx),
            item_ids.take(pattern_idx),
            n_edits,
            n_words,
        ]

    count_fields = StructType.fromDDL("n_edits long, n_item_words long")
    schema = StructType(
        [texts.schema["document"], patterns.schema["item_id"], *count_fields]
    )
    matches = checkpoint(map_batches(texts, search_batch, schema))
    broadcast_index.destroy()
    return matches
