"""Build word shingle sets from documents and compact them for set similarity joins."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr

from roadtick.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
)
from roadtick.llm.sieve import select_by_keys, prefilter_by_keys
from roadtick.llm.tasks import checkpoint, map_rows
from roadtick.operators.joins import lookup_join
from roadtick.sources.workspace import release


def compute_shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    shingle_sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            shingle_sets.append(
                window_hashes(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def flag_singletons(
    documents: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set ``size`` and a singleton flag, ``alone``. No text is shuffled.

    A document is flagged if so many of its shingles occur nowhere else that its similarity to every other document
    must be below ``threshold_percent``. This holds for most of a corpus. Sampling part of the hash range is enough
    to prove the bound; when the sample is inconclusive, the document simply remains a candidate.
    """
    hash_cutoff = np.uint64(
        min(2**64 * (100 - threshold_percent + 12) // 100, 2**64 - 1)
    )

    def sample_shingles(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_hashes(texts, width)
        return [
            list(map(len, shingle_sets)),
            _to_int64_lists(
                [hashes[: hashes.searchsorted(hash_cutoff)] for hashes in shingle_sets]
            ),
        ]

    sampled = checkpoint(
        map_rows(
            documents,
            ["doc_id"],
            [col("text")],
            sample_shingles,
            "size long, witnesses array<long>",
        )
    )
    by_shingle = sampled.select(
        "doc_id", explode("witnesses").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    ).filter("n = 1")
    enriched = sampled.join(
        unique_shingles.groupBy("doc_id").agg(count("*").alias("n_unique")),
        "doc_id",
        "left",
    )
    singleton_expr = f"size = 0 OR 100 * (size - coalesce(n_unique, 0)) < {threshold_percent} * size AS alone"
    flagged = checkpoint(enriched.selectExpr("doc_id", "size", singleton_expr))
    release(sampled)
    return flagged


def build_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with its ``shingles`` and the set's ``size`` and ``fingerprint``."""

    def shingle_batch(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_hashes(texts, width)
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            _to_int64_lists(shingle_sets),
        ]

    schema = "size long, fingerprint binary, shingles array<long>"
    return checkpoint(
        map_rows(documents, ["doc_id"], [col("text")], shingle_batch, schema)
    )


def build_distinct_points(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return one row per distinct set, with ``point_id``, ``fingerprint``, ``copies``, ``point`` and ``pivots``.

    ``point_id`` is the smallest ``doc_id`` with that set. Shingles that occur in exactly the same sets are merged
    into one weighted bundle, which preserves distances and reduces most points to a few values.

    A bundle's pivot is the smallest ``point_id`` that contains it. Pivots support prefix filtering: with bundles
    ordered from rarest to most common, two similar points must share a bundle before either has less than
    ``threshold_percent`` of its size remaining, so their ``pivots`` must overlap.
    """
    distinct_sets = checkpoint(
        shingle_sets.groupBy("fingerprint", "size").agg(
            F.min("doc_id").alias("point_id"), count("*").alias("copies")
        )
    )
    keyed_sets = shingle_sets.selectExpr("doc_id AS point_id", "shingles")
    duplicate_ids = checkpoint(
        keyed_sets.select("point_id").join(distinct_sets, "point_id", "left_anti")
    )
    representatives = select_by_keys(
        keyed_sets, distinct_sets.select("point_id"), duplicate_ids
    )
    postings = representatives.select("point_id", explode("shingles").alias("bundle"))
    bundles = checkpoint(
        postings.groupBy("bundle")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n_holders",
                    "min(point_id) AS pivot",
                    "bit_xor(xxhash64(point_id)) AS who",
                ],
            )
        )
        .filter("n_holders > 1")
        .groupBy("n_holders", "pivot", "who")
        .agg(F.min("bundle").alias("bundle"), count("*").cast("int").alias("weight"))
        .drop("who")
    )
    sampled_postings = keyed_sets.sample(0.01, seed=0).select(
        explode("shingles").alias("bundle")
    )
    frequency_window = Window.partitionBy("point_id").orderBy(
        desc("n_holders"), "bundle"
    )
    # One shingle represents each bundle, so filter out the others before the join to avoid shuffling them.
    candidate_postings, _ = prefilter_by_keys(postings, bundles.select("bundle"))
    point_bundles = lookup_join(
        candidate_postings, bundles, ["bundle"], skewed_like=sampled_postings
    )
    point_bundles = point_bundles.withColumn(
        "left_over", F.sum("weight").over(frequency_window)
    )
    points = checkpoint(
        distinct_sets.join(point_bundles, "point_id", "left")
        .groupBy("point_id", "fingerprint", "size", "copies")
        .agg(
            expr(
                "sort_array(collect_list(struct(bundle, weight)) FILTER (WHERE bundle IS NOT NULL)) AS held"
            ),
            expr(
                f"collect_set(pivot) FILTER (WHERE 100 * left_over >= {threshold_percent} * size) AS pivots"
            ),
        )
        .selectExpr(
            "point_id",
            "fingerprint",
            "copies",
            "struct(size, held.bundle AS bundles, held.weight AS weights) AS point",
            "sort_array(pivots) AS pivots",
        )
    )
    release(distinct_sets, duplicate_ids, bundles)
    return points


def _to_int64_lists(shingle_sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        lengths_to_offsets(list(map(len, shingle_sets))),
    )
