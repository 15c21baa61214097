"""Byte-level BPE encoding and decoding by tree reduction.

A text is cut in halves until the parts are short, the parts are encoded, and
neighbours are joined up the tree. A join re-encodes a window around the seam
and keeps every token outside it. The window grows on both sides until its
edges lie where a non-space character is followed by a space: no match of the
split pattern can reach across such a place, whatever stands around it, so the
tokens beyond are final. Joining is therefore associative and equal to encoding
the whole text at once. Decoding concatenates the parts' bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.common import read

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULT = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def load_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class TreeCodec:
    """Encodes and decodes texts of any length; ``leaf`` is the longest part encoded in one piece."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = 4096):
        self.leaf = leaf
        self._bpe = tiktoken.Encoding("tree", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return np.asarray(self._bpe.encode_ordinary(text[start:end]), np.uint32)
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, seam: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = 32
        while True:
            first = next((i for i in range(seam - 1, max(start, seam - reach), -1) if _final(text, i)), None)
            last = next((i for i in range(seam, min(end, seam + reach)) if i > start and _final(text, i)), None)
            if first is None and seam - reach <= start:
                first = start
            if last is None and seam + reach >= end:
                last = end
            if first is not None and last is not None:
                break
            reach *= 2
        window = np.asarray(self._bpe.encode_ordinary(text[first:last]), np.uint32)
        return np.concatenate((self._without(left, text[first:seam], True), window,
                               self._without(right, text[seam:last], False)))

    def _without(self, ids: np.ndarray, text: str, at_end: bool) -> np.ndarray:
        """``ids`` without the tokens that spell ``text`` at one of their ends."""
        size = len(text.encode())
        if not size:
            return ids
        part = ids[::-1] if at_end else ids
        step = 64
        while (sizes := np.cumsum(self._lengths[part[:step]]))[-1] < size:
            step *= 2
        count = int(np.searchsorted(sizes, size)) + 1
        return ids[:-count] if at_end else ids[count:]

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self._bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _final(text: str, i: int) -> bool:
    return text[i] == " " and not text[i - 1].isspace()


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, one row per document row.

    ``vocabulary`` is the path of a ``.tiktoken`` rank file on the machine that
    starts the job; its content (under 1 MB) travels to the executors. A null
    text counts as empty: no tokens and the digests of no bytes. Repeated rows
    and null ids are kept as they are; other columns are ignored.
    """
    with open(vocabulary, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        codec = TreeCodec(load_ranks(content.value))
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1).to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(encode, RESULT)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE token digests of every document, with the round trip's digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))
