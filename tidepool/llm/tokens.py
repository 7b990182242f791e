"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

Corpora repeat their words, so the library is asked once for each word that a Python
worker has not met lately, whatever marks follow it, and texts are put together from the
words' ids in Arrow.  That
holds for tokenizers that ignore case and white space and split before merging;
``TextEncoder`` tries its tokenizer on a probe text and hands whole texts to the library if
it works in another way.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words remembered by a Python worker before it forgets the older half.
REMEMBERED = 400_000
#: Characters of the longest words remembered, which bounds their memory.
LONGEST = 64
#: Bytes of text encoded together, which bounds a task's arrays (a longer text is one part).
BYTES_AT_ONCE = 2 << 20
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Letters whose only normalization is lower case; what follows them in ``MARKS`` is split off.
LETTERS = re.compile("[a-zß-öø-ÿÀ-ÖØ-Þ]+")


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids, without special tokens added.  ``known`` gets the
    ids of the words met."""

    def __init__(self, tokenizer: Tokenizer, known: dict[str, bytes]) -> None:
        self.tokenizer, self.tokenize, self.known = tokenizer, tokenizer.model.tokenize, known
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(map(re.escape, special))
        split = self.tokenizer.pre_tokenizer
        letters = [chr(c) for c in range(256) if LETTERS.fullmatch(chr(c))]
        pieces = {c: split.pre_tokenize_str(c.lower()) if split else [] for c in letters}
        self.letters = {ord(c): p[0][0] for c, p in pieces.items() if p}
        probe = "One, two\t Three.\nFOUR's 5é one... Élan!?"
        self.by_word = (len(self.letters) == len(letters)
                        and self._whole(probe) == self._by_word(pa.array([probe]))[0].tobytes())

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _stem(self, word: str) -> bytes:
        tokens = self.tokenize(word if word.isascii() else word.translate(self.letters))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _each(self, words: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        """The ids of each word; ``encode`` gives those of the words not known."""
        coded, known, each = words.dictionary_encode(), self.known, []
        for word in coded.dictionary.to_numpy(zero_copy_only=False).tolist():  # much quicker than to_pylist
            ids = known.get(word)
            if ids is None:
                ids = encode(word) if word else b""
                if len(word) <= LONGEST:
                    known[word] = ids
            each.append(ids)
        return pa.array(each, pa.large_binary()).take(coded.indices)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED:
            for word in list(islice(self.known, len(self.known) - REMEMBERED // 2)):
                del self.known[word]
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded, ends = words.flatten().dictionary_encode(), words.offsets.to_numpy().astype(np.int64)
        whole = coded.dictionary
        stems, marks = pc.utf8_rtrim(whole, MARKS), pc.utf8_ltrim(whole, "".join(map(chr, self.letters)))
        # Letters and then marks, or only one of them: nothing is trimmed twice and nothing is left between.
        parted = pc.equal(pc.add(pc.binary_length(stems), pc.binary_length(marks)), pc.binary_length(whole))
        ids = pc.binary_join_element_wise(self._each(pc.if_else(parted, stems, ""), self._stem),
                                          self._each(pc.if_else(parted, marks, whole), self._whole),
                                          pa.scalar(b"", pa.large_binary())).take(coded.indices)
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())]) >> 2
        return np.frombuffer(ids.buffers()[2] or b"", "<u4", offsets[-1]), offsets[ends - ends[0]]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Parts ``(first, ids, offsets)`` of the texts in order: text ``first + i`` has
        ``ids[offsets[i]:offsets[i + 1]]``.  A null text is empty."""
        texts = pc.fill_null(texts, "")
        alone = np.full(len(texts), not self.by_word)
        if self.special and self.by_word:
            alone = pc.match_substring_regex(texts, self.special, ignore_case=True).to_numpy(zero_copy_only=False)
        size = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        new = np.flatnonzero((size[1:] != size[:-1]) | alone[1:] | alone[:-1]) + 1
        for a, b in zip([0, *new.tolist()], [*new.tolist(), len(texts)]):
            if a < b and alone[a]:
                ids = np.frombuffer(self._whole(texts[a].as_py()), "<u4")
                yield a, ids, np.array([0, len(ids)])
            elif a < b:
                yield a, *self._by_word(texts[a:b])


def encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """A function that gives tasks their encoder for a tokenizer file.

    The tokenizer is read once and broadcast, together with the table of known words: a
    Python worker keeps its copy of both, and so the words it has met, from one task to the next.
    """
    shared = spark.sparkContext.broadcast((Tokenizer.from_file(path), {}))
    return lambda: TextEncoder(*shared.value)
