"""Test the longest-match automaton's token counts against greedy WordPiece tokenization."""

from hypothesis import given, settings, strategies
from tokenizers.models import WordPiece

from roadtick.llm import queries
from roadtick.llm.tables import read_corpus_table
from roadtick.llm.token_counts import LongestMatchCounter, count_tokens
from roadtick.llm.vocabularies import get_text_piece_ids
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, split_words

PIECES = strategies.sets(strategies.text("abc", min_size=1, max_size=5), max_size=25)


def count_greedy_pieces(word, initial_pieces, continuation_pieces):
    count, start = 0, 0
    while start < len(word):
        vocab = continuation_pieces if count else initial_pieces
        ends = [
            end
            for end in range(start + 1, min(start + 16, len(word)) + 1)
            if word[start:end] in vocab
        ]
        if not ends:
            return 0
        count, start = count + 1, ends[-1]
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    PIECES,
    PIECES,
    strategies.lists(strategies.text("abc", min_size=1, max_size=14), min_size=10),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    counter = LongestMatchCounter(initial_pieces, continuation_pieces)
    assert list(map(counter.count, words)) == [
        count_greedy_pieces(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_sample_counts_match_wordpiece_tokenizer(spark, sample_dir, piece_model):
    vocab = {
        piece if piece[0] == " " else f"##{piece}": piece_id
        for piece, piece_id in get_text_piece_ids(piece_model).items()
    }
    tokenizer = WordPiece(vocab | {"[UNK]": 0}, max_input_chars_per_word=10_000)
    expected = [
        (doc_id, sum(len(tokenizer.tokenize(f" {word}")) for word in split_words(text)))
        for doc_id, text in collect_rows(
            read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    ]
    assert_rows(
        queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens"), expected
    )


def test_handles_edge_cases_and_empty_input(spark, odd_documents):
    initial_pieces = {"x", "ba", "the", "t"}
    continuation_pieces = {"x", "xxx", "ba", "i", "ing", "er"}
    counter = LongestMatchCounter.from_word_pieces(
        [*initial_pieces, *[f"##{piece}" for piece in continuation_pieces]]
    )
    counts_by_doc = [
        (
            doc_id,
            [
                count_greedy_pieces(word, initial_pieces, continuation_pieces)
                for word in split_words(text)
            ],
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in counts_by_doc
    ]
    assert_rows(
        count_tokens(odd_documents, counter, keep=["doc_id", "n_tokens"]), expected
    )
    assert_rows(count_tokens(make_documents(spark, []), counter), [])
