import hashlib
import os
import random

import numpy as np
import pytest

from tests.llm.corpus import ODD, documents
from tradelens.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)


@pytest.fixture(scope="module")
def ranks(vocabulary):
    with open(vocabulary, "rb") as file:
        return byte_bpe.load_ranks(file.read())


@pytest.mark.parametrize("leaf", [1, 5, 64])
def test_tree_equals_encoding_at_once(ranks, leaf):
    codec = byte_bpe.TreeCodec(ranks, leaf)
    parts = ["a", "b", "the", "'s", "'", "  ", " ", "\n", "\t", "é", "漢字", "1", "23", "!", "...", "　", "\x1c", "́", "ing", "'ll", "\r\n", "😀"]
    rng = random.Random(leaf)
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        ids = codec.encode(text)
        assert ids.tolist() == codec._bpe.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_digests_of_odd_rows(spark, vocabulary, ranks):
    codec = byte_bpe.TreeCodec(ranks)
    expected = []
    for doc_id, text in ODD:
        ids = codec._bpe.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    result = [tuple(r) for r in byte_bpe.token_digests(documents(spark, ODD), vocabulary).collect()]
    assert sorted(map(str, result)) == sorted(map(str, expected))
    assert byte_bpe.token_digests(documents(spark, []), vocabulary).count() == 0
