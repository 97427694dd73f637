"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from roadtick.llm import jaccard_join as join
from roadtick.llm import metric_space, queries
from roadtick.llm.components import find_connected_components
from roadtick.llm.shingles import (
    build_distinct_points,
    compute_shingle_hashes,
    build_shingle_sets,
)
from tests.compare import assert_rows, collect_rows
from tests.costs import costs
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_definition,
    make_documents,
    make_random_text,
    apply_word_edits,
    split_words,
)


def get_shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(rows):
    rows_with_id = sorted(
        ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        key=lambda row: row[1],
    )
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows_with_id}
    roots, degrees = {doc_id: doc_id for doc_id in shingle_sets}, Counter()
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            if roots[a] != roots[b]:
                low, high = sorted((roots[a], roots[b]))
                roots = {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]


def make_adversarial_rows():
    """Build borderline pairs, a chain, many near-duplicates, templated texts, and groups that share one pivot."""
    words = [f"w{i}" for i in range(400)]
    base_texts = [make_random_text(60, ("family", i)) for i in range(6)]
    texts = [" ".join(words[300:end]) for end in (344, 336, 329)] + [
        "A b",
        "a\nB",
        "É",
        "é",
        "a b c d",
        "a b c d e",
    ]
    texts += [" ".join(words[start : start + 54]) for start in range(0, 150, 5)]
    texts += [
        apply_word_edits(make_random_text(150, "crowd"), i % 5, i) for i in range(90)
    ]
    texts += [
        f"{make_random_text(100, 'template')} {make_random_text(5 + i, i)}"
        for i in range(40)
    ]
    texts += [
        apply_word_edits(base_text, i % 3, i)
        for base_text in base_texts
        for i in range(15)
    ]
    texts += [
        f"{make_random_text(30, 'form')} id{i}{' late' * (i % 9 == 0)} {make_random_text(30, 'letter')}"
        for i in range(30)
    ]
    texts += [apply_word_edits(LONG_TEXT, 200, 0)]
    random.Random(0).shuffle(texts)
    return [*EDGE_CASE_ROWS, (-100, " ".join(base_texts)), *enumerate(texts, 100)]


def test_sample_matches_sql_definition(spark, sample_dir):
    assert_matches_definition(
        queries.near_duplicate_classes(spark, sample_dir),
        sample_dir,
        "near_duplicate_classes",
    )


def test_splitting_and_tiling_regions_counts_each_edge_exactly_once(spark, monkeypatch):
    split_calls = []
    original_subregions = join._subregions
    monkeypatch.setattr(
        join,
        "_subregions",
        lambda df: split_calls.append(True) or original_subregions(df),
    )
    assert_rows(
        join.jaccard_join(
            make_documents(spark, make_adversarial_rows()), task_points=24
        ),
        brute_force_clusters(make_adversarial_rows()),
    )
    assert split_calls


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, no_broadcast):
    input_df = make_documents(spark, make_adversarial_rows())
    deduped_df = join.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    roots = [
        (doc_id,)
        for doc_id, _, root, _ in brute_force_clusters(make_adversarial_rows())
        if doc_id == root
    ]
    assert_rows(deduped_df.select("doc_id"), [*roots, (None,)])


def test_counts_large_templated_cluster_without_pairwise_comparison(spark, monkeypatch):
    tile_counts, original_tiles = [], join._tiles
    monkeypatch.setattr(
        join,
        "_tiles",
        lambda *args: tile_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    prefix = make_random_text(30, "form")
    suffix = make_random_text(30, "letter")
    input_df = make_documents(
        spark, [(i, f"{prefix} id{i} {suffix}") for i in range(5000)]
    )
    assert_rows(join.jaccard_join(input_df), [(i, 57, 0, 4999) for i in range(5000)])
    assert tile_counts == [0]


def test_shuffles_shingles_once_and_skips_exact_duplicates(spark, no_broadcast):
    texts = [
        f"{make_random_text(2000, group)} ending{variant}"
        for group in range(10)
        for variant in range(2)
    ]
    shingle_sets = build_shingle_sets(
        make_documents(spark, list(enumerate(3 * texts))), 5
    )
    with costs(spark) as metrics:
        points_df = build_distinct_points(shingle_sets, 80)
    assert_rows(
        points_df.select("point_id", "copies"), [(i, 3) for i in range(len(texts))]
    )
    n_shingles = sum(len(get_shingles(text)) for text in texts)
    assert (
        0 < metrics.shuffled_rows < 1.3 * n_shingles
        and metrics.shuffled_bytes < 25 * n_shingles
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows(join.jaccard_join(make_documents(spark, [])), [])


def test_shingles_are_counted_per_text():
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a b a b a b a b",
        "one",
        "1 2 3 4",
        "1 2 3 4 5 6",
    ]
    assert list(map(len, compute_shingle_hashes(pa.array(texts), 5))) == [
        len(get_shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_windows_find_all_edges_across_cell_boundaries(percent):
    rng = random.Random(percent)
    shingle_sets = [
        set(range(start, start + rng.randint(90, 100)))
        for start in rng.choices(range(500), k=400)
    ]
    points = pa.array(
        [
            {
                "size": len(shingles),
                "bundles": list(shingles),
                "weights": [1] * len(shingles),
            }
            for shingles in shingle_sets
        ]
    )
    expected = np.array(
        [
            [
                100 * len(a & b) >= percent * len(a | b) and a is not b
                for b in shingle_sets
            ]
            for a in shingle_sets
        ]
    )
    assert (metric_space.links(points, percent) == expected).all()


def test_finds_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*pairwise(chain), *[(leaf, 999) for leaf in range(500, 520)], (700, 700)]
    components = collect_rows(
        find_connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert_rows(
        components,
        [(node, 0) for node in range(1, 200)]
        + [(node, 500) for node in [*range(501, 520), 999]],
    )
