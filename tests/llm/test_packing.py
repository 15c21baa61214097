import os
import random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import ODD, documents
from tradelens.llm import packing
from tradelens.llm.word_bpe import WordTokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_word_tokenizer_equals_the_library(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read(), limit=50)
    parts = ["a", "B", "the", "'S", "'", " ", "\n", "é", "É", "漢字", "1", "23", "!", "...", ",", "　", "\x1c", "́", "ing", "'ll", "\r\n", "😀",
             "ß", "İ", "Σ", "ª", "×", "<|endoftext|>", "\xa0", "​", "</w>"]
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == tokenizer._library.encode(text, add_special_tokens=False).ids


def test_sequences_respect_every_limit():
    rng = np.random.default_rng(7)
    tokens = rng.integers(1, 101, 3000)
    loss = np.minimum(tokens, rng.integers(0, 60, 3000))
    limits = packing.Limits(tokens=100, segments=6, loss_tokens=60)
    sequence, offset = packing.fill_sequences(tokens, loss, limits)
    for number in range(sequence.max() + 1):
        inside = np.flatnonzero(sequence == number)
        inside = inside[np.argsort(offset[inside])]
        assert offset[inside].tolist() == [0, *np.cumsum(tokens[inside])[:-1].tolist()]
        assert tokens[inside].sum() <= 100 and len(inside) <= 6 and loss[inside].sum() <= 60
    assert sequence.max() + 1 <= 1.1 * max(tokens.sum() / 100, loss.sum() / 60, len(tokens) / 6)
    with pytest.raises(ValueError):
        packing.fill_sequences(np.array([101]), np.array([1]), limits)


def test_every_id_of_every_document_lies_in_one_piece(spark, vocabulary):
    table = documents(spark, ODD + [(i, f"word{i} and more " * i) for i in range(10, 200)] + [(200, "many words " * 5000)])
    rows = packing.pack_documents(table, vocabulary, rows_per_block=60).collect()
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    expected = []
    for row in table.collect():
        ids = tokenizer.encode(row.text or "") + packing.CLOSING_ID
        expected += [(row.doc_id, at // 4, len(ids[at:at + 8192]) // 4, crc32(ids[at:at + 8192]), len(ids) // 4) for at in range(0, len(ids), 8192)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in rows)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048
    assert sum(r.length == 2048 for r in rows) >= 4
    assert packing.pack_documents(documents(spark, []), vocabulary).count() == 0
