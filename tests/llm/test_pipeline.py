"""Test the corpus pipeline on synthetic documents, each designed to trigger one stage."""

import corpus_pipeline
from roadtick.llm.sentence_pieces import decode
from roadtick.llm.tables import SCHEMAS
from roadtick.llm.tasks import checkpoint
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    apply_word_edits,
    table,
    split_words,
)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path, codec):
    benchmark_item = make_random_text(30, "item")
    notice = make_random_text(12, "notice")
    clean_rows = [(100 + i, make_random_text(150, i)) for i in range(12)]
    injected_rows = [
        (200, make_random_text(150, "loud").upper().replace(" ", "!! ")),
        (201, clean_rows[0][1]),
        (202, apply_word_edits(clean_rows[1][1], 2, 0)),
        (
            203,
            f"{make_random_text(60, 'before')} {benchmark_item} {make_random_text(60, 'after')}",
        ),
        (204, f"{notice}\n{make_random_text(150, 'first')}"),
        (205, f"{notice}.\n{make_random_text(150, 'second')}"),
    ]
    table(spark, [(0, benchmark_item)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, *clean_rows, *injected_rows])
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = checkpoint(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(dropped_df))
        )
    assert dropped_ids_by_stage == [[-8, 1, 2, 3, 5, 200], [201], [6, 7, 202], [203]]

    retained_edge_cases = dict(
        sorted(
            (row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50),
            key=lambda row: row[1],
        )
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert_rows(
        decode(encoded_df, codec),
        [
            *retained_edge_cases.items(),
            *clean_rows,
            injected_rows[4],
            (205, make_random_text(150, "second")),
        ],
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, [], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
