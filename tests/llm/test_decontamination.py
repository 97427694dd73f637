"""Test benchmark leak detection against a reference edit distance and check its recall on injected passages."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from roadtick.llm import queries, walk_index
from roadtick.llm.decontamination import (
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from roadtick.llm.tables import SCHEMAS, read_corpus_table
from roadtick.llm.walk_index import WalkIndex, min_substring_edit_distance
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    apply_word_edits,
    table,
)

SEARCH = LeakSearchConfig()
SYMBOLS = strategies.lists(strategies.integers(0, 3), max_size=80)


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_symbol in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def search(items, texts):
    index = WalkIndex(
        pa.array(items), SEARCH.max_edit_share, SEARCH.recall, SEARCH.seed
    )
    return {
        (text_idx, item_idx): edits
        for text_idx, item_idx, edits, _ in index.search(pa.array(texts))
    }


@settings(max_examples=300, deadline=None, database=None)
@given(SYMBOLS.filter(len), SYMBOLS)
def test_substring_edit_distance_matches_reference(item, text):
    assert min_substring_edit_distance(item, text) == reference_edit_distance(
        item, text
    )


@pytest.mark.parametrize(
    "sizes", [range(7, 20), range(20, 65), range(65, 200)], ids=str
)
def test_meets_target_recall_at_max_edit_distance(sizes):
    items = [
        make_random_text(size, ("item", i))
        for i, size in enumerate(random.Random(0).choices(sizes, k=300))
    ]
    edited_items = [
        apply_word_edits(item, len(item.split()) * 15 // 100, i)
        for i, item in enumerate(items)
    ]
    texts = [
        f"{make_random_text(i % 30, i)} {passage} {make_random_text(i % 7, -i)}"
        for i, passage in enumerate(edited_items)
    ]
    matches = search(items, texts)
    assert sum((i, i) in matches for i in range(len(items))) >= SEARCH.recall * len(
        items
    )
    assert all(
        edits
        == reference_edit_distance(items[item_idx].split(), texts[text_idx].split())
        for (text_idx, item_idx), edits in matches.items()
    )


def test_finds_all_verbatim_items_and_ignores_fragments():
    items = [
        " ".join(f"i{size}w{i}" for i in range(size)) for size in range(1, 150)
    ] + ["東京は晴れです"]
    assert search(items, [f"so, {item.upper()}!" for item in items]) == {
        (i, i): 0 for i in range(len(items))
    }
    fragments = [
        " ".join(fragment)
        for item in items[9:-1]
        for words in [item.split()]
        for fragment in (words[:5], words[5:])
    ]
    assert not search(items[9:25], fragments)


def test_matches_do_not_depend_on_window_batch_size(monkeypatch):
    items = [make_random_text(20, ("item", i)) for i in range(30)]
    texts = [
        " ".join(apply_word_edits(item, 3, (i, item)) for item in items[i::3])
        for i in range(3)
    ]
    expected = search(items, texts)
    monkeypatch.setattr(walk_index, "_WINDOWS_AT_ONCE", 7)
    assert expected and search(items, texts) == expected


def test_flags_all_verbatim_leaks_in_sample_with_few_extra_matches(spark, sample_dir):
    items = [
        text
        for _, text in collect_rows(read_corpus_table(spark, sample_dir, "benchmark"))
    ]
    doc_rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    verbatim_ids = {
        doc_id for doc_id, text in doc_rows if any(item in text for item in items)
    }
    flagged_ids = {
        row[0]
        for row in collect_rows(queries.benchmark_leaks(spark, sample_dir))
        if row[1]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_handles_edge_cases_in_both_inputs_across_multiple_blocks(spark, odd_documents):
    tail = " ".join(LONG_TEXT.split()[-30:])
    items = [(1, tail), (1, tail), (0, tail), (2, None), (3, "?!")]
    items += [
        (None, make_random_text(80, "no id")),
        (5, make_random_text(80, "one text")),
    ]
    benchmark_df = table(spark, items, SCHEMAS["benchmark"])
    expected_leaks = [(4, 0, 0, 30), (4, 1, 0, 30), (None, None, 0, 80), (7, 5, 0, 80)]
    assert_rows(
        find_leaks(odd_documents, benchmark_df, LeakSearchConfig(block_bytes=600)),
        expected_leaks,
    )

    flags = collect_rows(flag_leaks(odd_documents, benchmark_df))
    assert len(flags) == len(EDGE_CASE_ROWS)
    assert_rows(
        [row for row in flags if row[1]],
        [(4, True, 2, 0, 0), (None, True, 1, None, 0), (7, True, 1, 5, 0)],
    )
    clean_df = drop_leaks(odd_documents, benchmark_df)
    assert clean_df.columns == odd_documents.columns
    expected_clean = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (4, None) and row[1] != make_random_text(80, "one text")
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected_clean)


def test_detects_long_item_lines_but_not_short_ones(spark):
    lines = [
        make_random_text(20, "question"),
        make_random_text(9, "choices"),
        make_random_text(12, "answer"),
    ]
    benchmark_df = table(spark, [(1, "\n".join(lines))], SCHEMAS["benchmark"])
    leaks_df = find_leaks(
        make_documents(spark, enumerate([*lines, " ".join(lines)])), benchmark_df
    )
    assert_rows(leaks_df, [(0, 1, 0, 20), (2, 1, 0, 12), (3, 1, 0, 41)])


def test_detects_long_excerpts_regardless_of_line_breaks(spark):
    words = [f"w{i}" for i in range(50)]
    cjk_text = "".join(chr(0x4E00 + i) for i in range(50))
    short_lines = "\n".join(
        " ".join(words[start : start + 5]) for start in range(0, 50, 5)
    )
    benchmark_df = table(
        spark,
        [(1, " ".join(words)), (2, short_lines), (3, cjk_text)],
        SCHEMAS["benchmark"],
    )
    excerpts = [words[5:45], *[words[start : start + 20] for start in range(31)]]
    doc_rows = [
        (i, " ".join([make_random_text(9, i), *excerpt, make_random_text(9, -i)]))
        for i, excerpt in enumerate(excerpts)
    ]
    edited_excerpt = " ".join([*words[10:20], "other", *words[21:30]])
    short_excerpt = " ".join(words[10:26])
    input_df = make_documents(
        spark,
        [*doc_rows, (100, edited_excerpt), (101, short_excerpt), (102, cjk_text[7:32])],
    )
    expected_leaks = [
        (i, item_id, 0, 20) for i in range(len(excerpts)) for item_id in (1, 2)
    ]
    assert_rows(
        find_leaks(input_df, benchmark_df),
        [*expected_leaks, (100, 1, 1, 20), (100, 2, 1, 20), (102, 3, 0, 20)],
    )
    assert_rows(drop_leaks(input_df, benchmark_df).select("doc_id"), [(101,)])


def test_handles_empty_inputs(spark, odd_documents):
    assert drop_leaks(
        odd_documents, table(spark, [], SCHEMAS["benchmark"])
    ).count() == len(EDGE_CASE_ROWS)
    assert_rows(
        flag_leaks(
            make_documents(spark, []),
            table(spark, [(1, "a b c")], SCHEMAS["benchmark"]),
        ),
        [],
    )
