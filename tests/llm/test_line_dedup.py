"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter

from roadtick.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.compare import assert_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    split_words,
)


@cache
def within(a, b, edits):
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b:
        return len(a + b) <= edits
    return edits > 0 and any(
        within(*suffixes, edits - 1)
        for suffixes in [(a[1:], b[1:]), (a[1:], b), (a, b[1:])]
    )


def brute_force_dedup(rows, max_edits, min_chars):
    seen_lines, expected = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            candidates = (
                other for other in seen_lines if min(len(line), len(other)) >= min_chars
            )
            if line in seen_lines:
                n_exact += 1
            elif split_words(line) and any(
                within(line, other, max_edits) for other in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen_lines |= {line} if split_words(line) else set()
        expected.append(
            (doc_id, "\n".join(retained_lines), len(text.split("\n")), n_exact, n_near)
        )
    return expected


def make_rows_with_typos(n_lines, lengths):
    """Build documents over a small alphabet, with many runs and lines that share a variant but aren't near-duplicates."""
    rng, lines = random.Random(0), []
    base_lines = [
        "".join(rng.choices("aab🚚", k=length)) for length in lengths for _ in range(4)
    ]
    for _ in range(n_lines):
        line = rng.choice([*base_lines, "", "  "])
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
            position = rng.choice([rng.randrange(len(line) + 1), 0, 31, 32, len(line)])
            line = (
                line[:position]
                + rng.choice(["", "a", "b", "c"])
                + line[position + rng.randrange(2) :]
            )
        lines.append(line)
    return [
        (doc_id, "\n".join(lines[doc_id::50])) for doc_id in rng.sample(range(50), 50)
    ]


@pytest.mark.parametrize(
    ("max_edits", "n_lines", "lengths"),
    [(0, 200, [5]), (1, 900, [3, 6, 9, 31, 32, 33, 64, 70]), (2, 400, [4, 8, 12, 33])],
)
def test_deduplication_matches_brute_force(spark, max_edits, n_lines, lengths):
    rows = make_rows_with_typos(n_lines, lengths)
    assert_rows(
        deduplicate_lines(make_documents(spark, rows), max_edits, 5),
        brute_force_dedup(rows, max_edits, 5),
    )


def test_handles_edge_cases_without_python_udfs_or_broadcast(
    spark, no_broadcast, monkeypatch
):
    written_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or write_parquet(self, path),
    )
    extra_rows = [
        (10, f"new\n\n{LONG_TEXT[:99_999]}?{LONG_TEXT[99_999:]}"),
        (11, "x" * 20_001),
        (12, make_random_text(80, "no id")),
    ]
    input_df = make_documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    deduped_df = drop_repeated_lines(input_df)

    assert deduped_df.columns == input_df.columns
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in [*EDGE_CASE_ROWS, (10, "new\n")]
    ]
    assert_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)
    physical_plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString()
        for df in [*written_dfs, deduped_df]
    )
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", physical_plans)


def test_handles_empty_input(spark):
    assert_rows(deduplicate_lines(make_documents(spark, [])), [])
