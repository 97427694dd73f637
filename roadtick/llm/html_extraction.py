"""Extract the main text of web pages by detecting boilerplate repeated within each host.

Menus, footers and notices repeat across a host's pages, while articles don't. The pages of a host are concatenated
into a token stream, and a suffix array finds long substrings shared by distinct pages. Blocks covered by those
substrings are removed, leaving the run of unique text. Markup heuristics then remove boilerplate that repetition
can't detect, such as reader comments and the menus of a single-page host.

Large hosts are hash-partitioned into shards, whose counts are aggregated in two passes. The first counts every
substring by a short fingerprint. Collisions can only increase a total, so a total of one proves that a substring is
unique. The second counts the remaining candidates by their full hashes. Any substring that appears on two pages is
therefore detected as a repeat, regardless of host size or sharding.

A host may have several languages or templates, so repeats are also counted within page *families*: pages that share
a top-level URL directory, a first block, or a last block.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadtick.llm.arrays import (
    Words,
    as_objects,
    lengths_to_offsets,
    segment_ids,
    mix64,
    window_hashes,
)
from roadtick.llm.html_article import TEMPLATE_PAGES, select_article_blocks
from roadtick.llm.html_blocks import Block, read_blocks
from roadtick.llm.shard_counts import (
    COUNTS_SCHEMA,
    pack_counts,
    group_repeats_by_shard,
    unpack_counts,
)
from roadtick.llm.suffix_array import count_substring_pages
from roadtick.llm.tasks import arrow_schema, checkpoint, map_rows, record_batch
from roadtick.operators.joins import lookup_join

_BLOCK_NUMERIC_FIELDS = Block._fields[1:-2]
_PARSED_SCHEMA = "texts binary, blocks binary"
_EXTRACTED_SCHEMA = "text string, n_chars long, repeated_chars long, marked_chars long"
_SHARD_KEYS = ("host", "shard")
_TOP_FOLDER_RE = re.compile("(?:.*?://[^/?#]*(/[^/?#]*/)?)?")
# Minimum size of a host's fingerprint space per byte of HTML, so that few unique substrings reach the second pass.
_FINGERPRINTS_PER_BYTE = 8


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying text repeated within a host as boilerplate."""

    #: Minimum repeat length in tokens. Tokens are words plus the start and end markers of each block.
    min_tokens: int = 5
    #: Minimum fraction of a block's words that repeats must cover for the block to count as repeated.
    min_cover: float = 0.8
    #: A repeat within the article body is treated as a quotation unless it appears on at least this percentage
    #: of the pages in the host or in one of the page's families.
    template_percent: int = 80
    #: Approximate bytes of HTML per shard. Each shard gets its own suffix array.
    shard_bytes: int = 2 << 20


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return one row per input row: ``page_id``, ``url``, the main ``text``, ``n_chars`` and removed character counts.

    ``text`` is the retained blocks in page order, joined by newlines. ``repeated_chars`` counts removed text that is
    repeated within the host, and ``marked_chars`` counts removed text identified by markup alone. An article that is
    duplicated within a host is retained on every page.

    Null or empty ``html`` produces an empty text. Pages whose ``url`` has no host are grouped as a single host.
    Duplicate rows and null IDs are processed like any other row, and other columns are ignored.
    """
    host = lower(coalesce(regexp_extract("url", "://([^/?#]*)", 1), lit("")))
    pages_with_host = pages.select("page_id", "url", "html", host.alias("host"))
    host_shards = ceil(
        F.sum(coalesce(octet_length("html"), lit(0)) + 100) / rules.shard_bytes
    )
    host_stats = pages_with_host.groupBy("host").agg(
        count("*").alias("n_pages"), host_shards.alias("host_shards")
    )
    sharded_pages = lookup_join(
        pages_with_host,
        checkpoint(host_stats.where("host_shards > 1")),
        ["host"],
        "left",
    )
    sharded_pages = sharded_pages.withColumn(
        "shard",
        pmod(xxhash64(*pages_with_host.columns), coalesce("host_shards", lit(1))),
    )

    def count_fingerprints(shard: pa.Table) -> pa.Table:
        stream = _TokenStream(shard, rules.min_tokens)
        bits = _fingerprint_bits(shard, rules)
        starts, n_pages = count_substring_pages(
            stream.tokens, stream.page_bounds, rules.min_tokens
        )
        may_repeat = (n_pages > 1) | shard["host_shards"][0].is_valid
        substring_counts = _pack_shard_counts(
            shard,
            stream.windows[starts[may_repeat]] >> 64 - bits,
            n_pages[may_repeat],
            bits,
        )
        return pa.concat_tables(
            [
                substring_counts,
                _pack_shard_counts(
                    shard,
                    *np.unique(
                        _compute_template_keys(shard, stream), return_counts=True
                    ),
                ),
            ]
        )

    def count_full_hashes(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        stream = _TokenStream(shard, rules.min_tokens)
        hash_index, totals = _totals(candidates)
        starts, match_indices = stream.find(hash_index, _fingerprint_bits(shard, rules))
        windows = stream.windows[starts]
        page_indices = stream.pages[starts]
        max_support = totals[match_indices]
        hash_counts = [_count_pages_per_hash(windows, page_indices)]
        for family_keys in _compute_template_keys(shard, stream):
            # Skip substrings that are too rare across the whole host to be part of a family's template.
            family_sizes = totals[hash_index.get_indexer(family_keys)][page_indices]
            is_candidate = (np.minimum(max_support, family_sizes) >= TEMPLATE_PAGES) & (
                100 * max_support >= rules.template_percent * family_sizes
            )
            hash_counts.append(
                _count_pages_per_hash(
                    (windows + family_keys[page_indices])[is_candidate],
                    page_indices[is_candidate],
                )
            )
            hash_counts.append(np.unique(family_keys, return_counts=True))
        return _pack_shard_counts(shard, *map(np.concatenate, zip(*hash_counts)))

    output_schema = StructType(
        [
            *sharded_pages.select("page_id", "url").schema,
            *StructType.fromDDL(_EXTRACTED_SCHEMA),
        ]
    )
    output_arrow_schema = arrow_schema(output_schema)

    def extract_text(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        columns = [shard[name].combine_chunks() for name in ("page_id", "url")]
        return pa.Table.from_batches(
            [
                record_batch(
                    [*columns, *_extract_shard(shard, repeats, rules)],
                    output_arrow_schema,
                )
            ]
        )

    # All three passes reuse the same shuffle output, so pages are parsed and shuffled only once.
    passthrough_cols = ["page_id", "url", "n_pages", "host_shards", *_SHARD_KEYS]
    shards = map_rows(
        sharded_pages, passthrough_cols, [col("html")], _parse_pages, _PARSED_SCHEMA
    ).groupBy(*_SHARD_KEYS)
    candidates = group_repeats_by_shard(
        shards.applyInArrow(count_fingerprints, COUNTS_SCHEMA)
    )
    repeats = group_repeats_by_shard(
        shards.cogroup(candidates).applyInArrow(count_full_hashes, COUNTS_SCHEMA)
    )
    return shards.cogroup(repeats).applyInArrow(extract_text, output_schema)


def _parse_pages(html: pa.Array) -> list:
    """Parse each page and serialize its block texts and, in columnar order, its numeric block fields.

    Both are compressed with zlib, which outperforms the shuffle codec on this data.
    """
    pages = list(map(read_blocks, as_objects(html)))
    texts = [
        zlib.compress("".join(f"{block.text}\n" for block in page).encode())
        for page in pages
    ]
    numeric_fields = [
        np.array([block[1:-2] for block in page], "<u4").T for page in pages
    ]
    return [texts, [zlib.compress(fields.tobytes()) for fields in numeric_fields]]


def _unpack_blocks(packed_pages: list[bytes]) -> tuple[pa.StructArray, np.ndarray]:
    """Deserialize the numeric block fields of parsed pages and return them with each page's block offsets."""
    pages = [
        np.frombuffer(zlib.decompress(page), "<u4").reshape(
            len(_BLOCK_NUMERIC_FIELDS), -1
        )
        for page in packed_pages
    ]
    blocks = pa.StructArray.from_arrays(
        list(np.concatenate(pages, axis=1)), _BLOCK_NUMERIC_FIELDS
    )
    return blocks, lengths_to_offsets([page.shape[1] for page in pages])


def _n_shards(shard: pa.Table) -> int:
    return shard["host_shards"][0].as_py() or 1


def _fingerprint_bits(shard: pa.Table, rules: BoilerplateRules) -> int:
    return min(
        (_n_shards(shard) * rules.shard_bytes * _FINGERPRINTS_PER_BYTE).bit_length(), 64
    )


def _pack_shard_counts(
    shard: pa.Table, hashes: np.ndarray, counts: np.ndarray, bits: int = 64
) -> pa.Table:
    return pack_counts(
        shard["host"][0].as_py(),
        shard["shard"][0].as_py(),
        _n_shards(shard),
        hashes,
        counts,
        bits,
    )


def _totals(packed_counts: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Return an index of hashes and their total counts. A missing hash maps to index -1, which has a total of one."""
    hashes, totals = unpack_counts(packed_counts)
    return pd.Index(hashes), np.append(totals.astype(np.int64), 1)


def _count_pages_per_hash(
    hashes: np.ndarray, page_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and the number of distinct pages that contain each one."""
    (codes, unique_hashes), n_pages = (
        pd.factorize(hashes),
        page_indices.max(initial=0) + 1,
    )
    return unique_hashes, np.bincount(
        pd.unique(codes * n_pages + page_indices) // n_pages
    )


class _TokenStream:
    """The concatenated tokens of a shard's pages. Each block's words are delimited by two tokens encoding its layout."""

    def __init__(self, shard: pa.Table, window_size: int):
        self.blocks, self.block_bounds = _unpack_blocks(shard["blocks"].to_pylist())
        self.texts = (
            b"".join(map(zlib.decompress, shard["texts"].to_pylist()))
            .decode()
            .split("\n")[:-1]
        )
        words = Words.of(pa.array(self.texts, pa.string()))
        self.word_bounds = words.bounds
        self.word_places = (
            np.arange(words.bounds[-1]) + 2 * segment_ids(words.bounds) + 1
        )
        block_starts = lengths_to_offsets(np.diff(words.bounds) + 2)
        self.tokens = mix64(self.blocks.field("layout").to_numpy().astype(np.uint64))[
            segment_ids(block_starts)
        ]
        self.tokens[self.word_places] = words.hashes()
        self.page_bounds = block_starts[self.block_bounds]
        self._width = window_size
        self.pages = segment_ids(self.page_bounds)
        self.windows = window_hashes(self.tokens, window_size)

    def find(
        self, hash_index: pd.Index, bits: int = 64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each window in ``hash_index`` by the top ``bits`` bits of its hash.

        Return the start offsets of the matching windows and their positions in the index.
        """
        match_indices = hash_index.get_indexer(self.windows >> 64 - bits)
        starts = np.flatnonzero(match_indices >= 0)
        starts = starts[self.pages[starts] == self.pages[starts + self._width - 1]]
        return starts, match_indices[starts]


def _compute_template_keys(shard: pa.Table, stream: _TokenStream) -> np.ndarray:
    """Return a (3, n_pages) array of family keys: hashes of each page's top-level directory, first block and last block.

    Headings and blocks inside article elements don't identify a template, so the directory is used as a fallback.
    """
    is_template_candidate = (stream.blocks.field("article").to_numpy() == 0) & (
        stream.blocks.field("heading").to_numpy() == 0
    )
    keys = []
    for url, start, end in zip(
        shard["url"].to_pylist(), stream.block_bounds, stream.block_bounds[1:]
    ):
        directory_key = f"under {_TOP_FOLDER_RE.match(url or '')[1] or '/'}"
        keys.append(directory_key)
        for prefix, idx in (("opens", start), ("closes", end - 1)):
            keys.append(
                f"{prefix}: {stream.texts[idx]}"
                if start < end and is_template_candidate[idx]
                else f"{prefix} {directory_key}"
            )
    return (
        np.array([xxhash.xxh3_64_intdigest(key.encode()) for key in keys], np.uint64)
        .reshape(-1, 3)
        .T
    )


def _compute_block_support(
    stream: _TokenStream,
    starts: np.ndarray,
    page_counts: np.ndarray,
    rules: BoilerplateRules,
) -> np.ndarray:
    """Return each block's support: the highest page count reached by at least ``rules.min_cover`` of its words."""
    token_support = np.ones(len(stream.tokens), np.int64)
    for offset in range(rules.min_tokens):
        token_support[starts + offset] = np.maximum(
            token_support[starts + offset], page_counts
        )
    base = token_support.max(initial=0) + 1
    bounds = stream.word_bounds
    sorted_keys = np.sort(
        segment_ids(bounds) * base + token_support[stream.word_places]
    )
    return (
        sorted_keys[bounds[1:] - np.ceil(np.diff(bounds) * rules.min_cover).astype(int)]
        % base
    )


def _extract_shard(
    shard: pa.Table, repeats: pa.Table, rules: BoilerplateRules
) -> list[list]:
    stream = _TokenStream(shard, rules.min_tokens)
    hash_index, totals = _totals(repeats)
    starts, match_indices = stream.find(hash_index)
    page_indices, template_counts = stream.pages[starts], np.ones(len(starts), np.int64)
    for family_keys in _compute_template_keys(shard, stream):
        page_counts = totals[
            hash_index.get_indexer(stream.windows[starts] + family_keys[page_indices])
        ]
        is_template = (
            100 * page_counts
            >= rules.template_percent
            * totals[hash_index.get_indexer(family_keys)][page_indices]
        )
        template_counts = np.maximum(template_counts, page_counts * is_template)
    host_support, family_support = (
        _compute_block_support(stream, starts, page_counts, rules)
        for page_counts in (totals[match_indices], template_counts)
    )
    support_columns = (
        host_support.tolist(),
        np.where(family_support > 1, family_support, 0).tolist(),
    )

    n_pages = (shard["n_pages"][0].as_py() or len(shard)) if len(starts) else 0
    template_support = rules.template_percent * n_pages / 100
    blocks = list(
        map(
            Block,
            stream.texts,
            *map(as_objects, stream.blocks.flatten()),
            *support_columns,
        )
    )
    texts, repeated_chars, marked_chars = [], [], []
    for start, end in zip(stream.block_bounds, stream.block_bounds[1:]):
        page = blocks[start:end]
        article_blocks = select_article_blocks(page, template_support)
        texts.append("\n".join(block.text for block in article_blocks))
        repeated_chars.append(
            _chars(page, repeated=True) - _chars(article_blocks, repeated=True)
        )
        marked_chars.append(
            _chars(page, repeated=False) - _chars(article_blocks, repeated=False)
        )
    return [texts, list(map(len, texts)), repeated_chars, marked_chars]


def _chars(blocks: list[Block], repeated: bool) -> int:
    return sum(len(block.text) for block in blocks if (block.support > 1) == repeated)
