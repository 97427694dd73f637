"""Test quality rules against their definitions and held-out labels."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from roadtick.llm import queries
from roadtick.llm.quality import FertilityMeter, evaluate_quality, drop_low_quality
from roadtick.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    PIECE_MODEL,
    get_tokenizer_path,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_definition,
    make_documents,
    make_random_text,
    split_words,
)

ARMENIAN = str.maketrans("abdefghiklmnoprstuv", "աբդեֆգհիկլմնոպրստըվ")


@pytest.fixture(scope="module")
def meter():
    return FertilityMeter(
        get_tokenizer_path(PIECE_MODEL), get_tokenizer_path(MULTILINGUAL_RANKS)
    )


def test_sample_matches_sql_definition_and_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_definition(quality_df, sample_dir, "quality_base_counts")
    labelled_pdf = quality_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert not labelled_pdf.kept[labelled_pdf.base_failed].any()
    pass_rates = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2


def test_metrics_match_hand_computed_values(meter, piece_model):
    texts = [
        "a b c a b c d\n \n \n#x|\n#x|",
        "a b",
        "c a b c",
        "a a a a",
        "ֆֆ 🚚 the the",
        None,
    ]
    metrics = [list(column) for column in meter.measure(pa.array(texts))]
    assert metrics[:3] == [[9, 2, 4, 4, 4, 0], [13, 2, 4, 4, 9, 0], [4, 0, 0, 0, 0, 0]]
    assert metrics[3:6] == [
        [1, 0, 0, 0, 0, 0],
        [6, 0, 0, 4, 0, 0],
        ["LATIN"] * 5 + ["NONE"],
    ]

    ids = piece_model.encode(texts[4])
    entropy = -sum(
        n / len(ids) * math.log(n / len(ids), len(ids)) for n in Counter(ids).values()
    )
    expected = [9 / len(ids), sum(map(piece_model.is_byte, ids)) / len(ids), entropy]
    assert [metrics[column][4] for column in (6, 8, 9)] == pytest.approx(expected)


def test_thresholds_are_computed_per_language_or_script(spark, meter):
    rows = [(i, make_random_text(120, i), "xx") for i in range(15)]
    rows += [(i, make_random_text(120, i).translate(ARMENIAN)) for i in range(15, 30)]
    # The remaining texts are deliberately corrupted, and duplicates of one of them outnumber all clean texts.
    corrupted_texts = {
        "byte_fallback": [make_random_text(120, 0).replace(" ", " 🚚")] * 40,
        "short_tokens": [make_random_text(120, 1).upper().replace("A", "Q")],
        "long_tokens": [make_random_text(120, 2).replace(" ", " responsibilities ")],
        "low_entropy": [make_random_text(120, 3).replace(" ", " the ")],
    }
    reasons = [reason for reason, texts in corrupted_texts.items() for _ in texts]
    rows += [
        (i, text, "xx") for i, text in enumerate(sum(corrupted_texts.values(), []), 30)
    ]
    expected = (
        [(None, "xx")] * 15
        + [(None, "ARMENIAN")] * 15
        + [(reason, "xx") for reason in reasons]
    )
    result_df = evaluate_quality(make_documents(spark, rows), meter).select(
        "doc_id", "reason", "band_group"
    )
    assert_rows(result_df, [(i, *verdict) for i, verdict in enumerate(expected)])


def test_handles_edge_cases_and_empty_input(spark, meter, no_broadcast):
    input_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (7, "too short"), (None, "too short")]
    )
    filtered_df = drop_low_quality(input_df, meter)
    assert filtered_df.columns == input_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50],
    )
    assert_rows(evaluate_quality(make_documents(spark, []).drop("lang"), meter), [])
