"""Test encoding against the SentencePiece library and check lossless round trips under BPE dropout."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from roadtick.llm import piece_codec, queries
from roadtick.llm.sentence_pieces import decode, encode
from roadtick.llm.tables import read_corpus_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_random_text

TEXTS = strategies.lists(
    strategies.text() | strategies.text("the in\n\r;=-▁é", max_size=200), max_size=8
)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(codec, piece_model, texts):
    texts = [text.replace("▁", " ") for text in texts] + [
        " " * 70 + "x",
        make_random_text(40, 0).replace(" ", ""),
    ]
    assert codec.encode(texts).to_pylist() == piece_model.encode(texts)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, strategies.sampled_from([0, 0.1, 0.6, 1]))
def test_round_trip_is_lossless_at_any_dropout(codec, texts, dropout):
    assert codec.decode(codec.encode(texts, dropout, np.arange(len(texts)))) == texts


def test_vectorized_and_heap_merging_drop_the_same_merges(codec, monkeypatch):
    texts = [make_random_text(300, seed) for seed in range(5)]
    keys = np.arange(5)
    vectorized_ids = codec.encode(texts, 0.3, keys)
    monkeypatch.setattr(piece_codec, "_WORD_LENGTHS", (1,))
    assert codec.encode(texts, 0.3, keys) == vectorized_ids


@pytest.mark.parametrize("block_chars", [1, 7, 100])
def test_token_ids_do_not_depend_on_block_boundaries(codec, monkeypatch, block_chars):
    texts = [
        make_random_text(60, 0),
        None,
        "ends in spaces   ",
        "   starts with them",
        "",
        "東京🚚\n" * 9,
        f"a{' ' * 30}b",
    ]
    expected = codec.encode(texts, 0.3, np.arange(len(texts)))
    monkeypatch.setattr(piece_codec, "_BLOCK_CHARS", block_chars)
    assert codec.encode(texts, 0.3, np.arange(len(texts))) == expected


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_token_count_with_dropout_is_close_to_sentencepiece(
    codec, piece_model, dropout
):
    text = make_random_text(20_000, "dropout")
    [ids] = codec.encode([text], dropout, np.array([7])).to_pylist()
    assert len(ids) == pytest.approx(
        len(piece_model.encode(text, enable_sampling=True, alpha=dropout)), rel=0.02
    )
    assert piece_model.decode(ids) == text


def test_segmentations_vary_with_seed_and_document_but_not_with_partitioning(
    spark, codec
):
    duplicates_df = make_documents(
        spark, [(doc_id, make_random_text(200, "same")) for doc_id in range(6)]
    )
    baseline_rows = collect_rows(encode(duplicates_df, codec))
    assert_rows(encode(duplicates_df.repartition(3), codec), baseline_rows)
    assert (
        len(
            {
                tuple(row[1])
                for row in baseline_rows
                + collect_rows(encode(duplicates_df, codec, seed=1))
            }
        )
        == 12
    )


def test_sample_round_trip_is_lossless(spark, sample_dir, codec):
    docs_df = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    assert_rows(
        decode(queries.piece_encodings(spark, sample_dir).filter("lossless"), codec),
        collect_rows(docs_df),
    )


def test_handles_edge_cases_and_empty_input(spark, odd_documents, codec):
    encoded_df = encode(odd_documents, codec)
    assert_rows(
        encoded_df.filter("doc_id IN (1, 2)"), [(1, None, 0, True), (2, [], 0, True)]
    )
    assert_rows(decode(encoded_df, codec), EDGE_CASE_ROWS)
    assert_rows(decode(encode(make_documents(spark, []), codec), codec), [])
    # These token ids are deliberately corrupted.
    corrupted_df = spark.sql(
        f"SELECT 0 AS doc_id, array(1, 1000000, null, {codec.byte_ids[255]}, 2) AS token_ids"
    )
    assert_rows(decode(corrupted_df, codec), [(0, "���")])
