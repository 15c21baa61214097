"""Token ids of a lower-casing BPE vocabulary with word ends, for whole corpora.

Most words of a corpus repeat, and the vocabulary never joins text across white
space. So each distinct word is encoded once and its ids are kept as packed
bytes; a text's ids are then a join of kept pieces.

A new word of plain Latin letters, digits and punctuation is encoded by merge
ranks over bytes, with one byte marking the word's end. Every other word, and
every text with control characters that only Python takes for white space, goes
through the ``tokenizers`` library; both ways give the library's ids.
"""

from __future__ import annotations

import json
import re
import struct

import tiktoken
from tokenizers import Tokenizer

END = b"\xff"  # marks the end of a word; never occurs in UTF-8
PLAIN = re.compile("[\x21-\x7e\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
#: The vocabulary's split pattern, for lower-cased words of the characters above.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\xff]+")
NOT_SPACE = re.compile("[\x1c-\x1f]")


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers.

    Remembers the words of late: when ``limit`` new ones have come, they replace
    the generation before, and words in use move over from it.
    """

    def __init__(self, vocabulary: str, limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self._older: dict[str, bytes] = {}
        self._library = Tokenizer.from_str(vocabulary)
        self._library.encode_special_tokens = True  # their names in a text are ordinary text
        model = json.loads(vocabulary)["model"]
        alphabet = _byte_alphabet()

        def raw(token: str) -> bytes:
            word, ends, _ = token.partition("</w>")
            return bytes(alphabet[c] for c in word) + END * bool(ends)

        # Single bytes first, then bytes that end a word, then the merges in their order.
        tokens = {bytes([b]): None for b in range(256)}
        tokens |= {raw(t): i for t, i in model["vocab"].items() if len(t.replace("</w>", "")) == 1}
        tokens |= {raw("".join(m)): model["vocab"]["".join(m)]
                   for m in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])}
        self._packed = [i if i is None else i.to_bytes(4, "little") for i in tokens.values()]
        self._merge = tiktoken.Encoding("words", pat_str=r"\S+", special_tokens={}, mergeable_ranks={
            token: rank for rank, token in enumerate(tokens)})._core_bpe.encode_single_piece

    def __missing__(self, word: str) -> bytes:
        packed = self._older.get(word) or self._new(word)
        if len(self) >= self.limit:
            self._older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def _new(self, word: str) -> bytes:
        if not PLAIN.fullmatch(word):
            return self._by_library(word)
        if word.isalpha():
            parts = (word.lower(),)
        elif word[-1] in ".,;:!?" and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        else:
            parts = PARTS.findall(word.lower())
        return b"".join([self._packed[rank] for part in parts for rank in self._merge(part.encode() + END)])

    def _by_library(self, text: str) -> bytes:
        ids = self._library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The text's ids, four bytes each."""
        if NOT_SPACE.search(text):
            return self._by_library(text)
        return b"".join(map(self.__getitem__, text.split()))
