"""Linear-time WordPiece token counting that does not materialize the tokens.

WordPiece tokenizes a word by greedy longest-prefix matching, which rescans characters if implemented naively.
Here the vocabulary is a trie in which each node stores what to do on a mismatch: the number of tokens to emit
(its *failure pops*) and the node at which matching resumes (its *failure link*). Each character is therefore
read only once. This is the LinMaxMatch automaton from Song et al., "Fast WordPiece Tokenization" (2021),
adapted to store token counts instead of tokens.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtick.llm.arrays import Words, as_objects
from roadtick.llm.tasks import map_rows
from roadtick.llm.vocabularies import load_sentencepiece_model, get_text_piece_ids

_INSIDE_WORD, _WORD_START, _NO_LINK = 0, 1, -1


class LongestMatchCounter:
    """LinMaxMatch token counter for a vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces if piece
        }
        self._failures = [
            _INSIDE_WORD if node in terminal_nodes else _NO_LINK
            for node in range(len(self._edges))
        ]
        self._pops = [int(node in terminal_nodes) for node in range(len(self._edges))]

        queue = deque([_INSIDE_WORD, _WORD_START])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                queue.append(node)
                if node not in terminal_nodes:
                    self._link(parent, char, node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Sequence[str], prefix: str = "##"
    ) -> "LongestMatchCounter":
        """Build a counter from a WordPiece vocabulary whose continuation pieces start with ``prefix``."""
        initial_pieces = [
            piece for piece in pieces if piece and not piece.startswith(prefix)
        ]
        return cls(
            initial_pieces,
            [
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ],
        )

    @classmethod
    def from_piece_model(cls, path: str | Path) -> "LongestMatchCounter":
        """Build a counter from a SentencePiece model, whose word-initial pieces start with a space."""
        pieces = get_text_piece_ids(load_sentencepiece_model(path))
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith(" ")]
        return cls(
            initial_pieces, [piece for piece in pieces if not piece.startswith(" ")]
        )

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failures = self._failures
        pops = self._pops
        node, n_tokens = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                n_tokens += pops[node]
                node = failures[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][char]
        while node != _INSIDE_WORD:
            n_tokens += pops[node]
            node = failures[node]
            if node == _NO_LINK:
                return 0
        return n_tokens

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self._edges[node]:
                self._edges[node][char] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][char]
        return node

    def _link(self, parent: int, char: str, node: int) -> None:
        """Set the node's failure link by following the parent's links, summing pops, until ``char`` matches."""
        pops = self._pops[parent]
        fallback = self._failures[parent]
        while fallback != _NO_LINK and char not in self._edges[fallback]:
            pops = pops + self._pops[fallback]
            fallback = self._failures[fallback]
        if fallback != _NO_LINK:
            self._pops[node], self._failures[node] = pops, self._edges[fallback][char]


def count_tokens(
    documents: DataFrame,
    counter: LongestMatchCounter,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``n_tokens`` and ``n_unknown_words`` for each input row.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as
    a single unknown token. Null or empty ``text`` yields zero counts, duplicate rows are preserved, and
    other columns are ignored. No shuffle is required.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        token_counts = np.fromiter(
            map(broadcast_counter.value.count, as_objects(words.distinct)), np.int64
        )
        return [
            np.diff(words.bounds),
            words.totals(np.maximum(token_counts, 1)),
            words.totals(token_counts == 0),
        ]

    return map_rows(
        documents,
        keep,
        [col("text")],
        count_batch,
        "n_words long, n_tokens long, n_unknown_words long",
    )
