"""Word-piece token counts in one pass over each word.

Greedy longest-match splitting takes the longest vocabulary piece again and again, which
reads letters more than once.  This automaton does not: the vocabulary is a trie, and
when no edge fits, a node's failure link leads to where the text read so far continues
after the pieces it is sure to yield, whose number is worked out beforehand.  Counting
pieces is then a sum along the way, and no piece is ever built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words remembered by a Python worker, the longest of them, and bytes of text counted together.
REMEMBERED = 200_000
REMEMBERED_CHARS = 200
BYTES_AT_ONCE = 2 << 20


class PieceCounter(dict):
    """Counts the greedy longest-match pieces of words; maps words to their counts.

    ``first`` are the pieces a word can start with, ``later`` those that continue it.  An empty
    piece in ``first`` is a token that only marks the start of a word: it counts, and ``later``
    pieces make up the whole word, where no other first piece fits.  A word that the pieces
    cannot make up is one unknown token: 0 stands for it here.
    """

    def __init__(self, first: set[str], later: set[str]) -> None:
        super().__init__()
        self.edges: list[dict[str, int]] = [{}, {}]  # node 0 starts a word, node 1 continues it
        piece = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for text in filter(None, pieces):
                at = root
                for c in text:
                    if c not in self.edges[at]:
                        self.edges[at][c] = len(self.edges)
                        self.edges.append({})
                        piece.append(False)
                    at = self.edges[at][c]
                piece[at] = True
        #: Where to go on if no edge fits (-1: nowhere), and how many pieces are complete by then.
        self.failure, self.popped = [-1] * len(piece), [0] * len(piece)
        if "" in first:
            self.failure[0], self.popped[0] = 1, 1
        todo = deque([0, 1])
        while todo:
            parent = todo.popleft()
            for c, at in self.edges[parent].items():
                todo.append(at)
                if piece[at]:
                    self.failure[at], self.popped[at] = 1, 1
                    continue
                back, popped = self.failure[parent], self.popped[parent]
                while back >= 0 and c not in self.edges[back]:
                    popped += self.popped[back]
                    back = self.failure[back]
                if back >= 0:
                    self.failure[at], self.popped[at] = self.edges[back][c], popped

    def __missing__(self, word: str) -> int:
        found = self._count(word)
        if len(word) <= REMEMBERED_CHARS:  # long words hardly recur, and many would fill the memory
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def _count(self, word: str) -> int:
        at = pieces = 0
        for c in word:
            while c not in self.edges[at]:
                pieces += self.popped[at]
                at = self.failure[at]
                if at < 0:
                    return 0
            at = self.edges[at][c]
        while at != 1:  # what is left must come out in whole pieces
            pieces += self.popped[at]
            at = self.failure[at]
            if at < 0:
                return 0
        return pieces


def token_counts(docs: DataFrame, first: set[str], later: set[str]) -> DataFrame:
    """``(doc_id, n_words, n_tokens, n_unknown)`` for each row of ``docs``.

    Words are runs of anything but ASCII white space.  ``n_tokens`` counts an unknown word
    as one token.  Null and empty texts have no words.
    """
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "n_words", "n_tokens", "n_unknown")])
    vocabulary = docs.sparkSession.sparkContext.broadcast((first, later))
    made: list[PieceCounter] = []

    def part(counter: PieceCounter, texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = pc.ascii_split_whitespace(texts)
        coded, ends = words.flatten().dictionary_encode(), words.offsets.to_numpy().astype(np.int64)
        names = coded.dictionary.to_pylist()
        pieces = np.array([counter[w] if w else -1 for w in names], np.int64)[coded.indices.to_numpy()]
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends - ends[0]])
        real, unknown = total(pieces >= 0), total(pieces == 0)
        return real, total(np.maximum(pieces, 0)) + unknown, unknown

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not made:
            made.append(PieceCounter(*vocabulary.value))
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            size = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    found = part(made[0], texts[a:b])
                    yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *map(pa.array, found)], schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"))
