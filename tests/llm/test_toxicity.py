import random
from zlib import crc32

from tests.llm.corpus import ODD, documents
from tradelens.llm import toxicity


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(6)
    bad = ["zounds", "egad", "drat", "fie", "pox"]  # stand in for toxic words
    rows, labels = [], []
    for i in range(100, 1300):
        words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 4))) for _ in range(60)]
        toxic = int(rng.random() < 0.3)
        if toxic:
            for _ in range(6):
                words[rng.randrange(60)] = rng.choice(bad)
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    truth = dict(labels)
    marked = spark.createDataFrame([(i, toxic, 1) for i, toxic in labels] + [(1, 1, 0), (None, 1, 0), (9999, None, 0)], "doc_id bigint, toxic int, quality int")
    result = toxicity.toxicity_scores(documents(spark, rows + ODD), marked).collect()
    assert len(result) == len(rows) + len(ODD)
    for row in result:
        assert row.held_out == (row.doc_id is not None and crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
    tested = [r for r in result if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert len({r.score for r in result if r.doc_id == 5}) == 1


def test_without_labels_nothing_is_toxic(spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.predicted for r in toxicity.toxicity_scores(documents(spark, ODD), labels).collect()} == {0}
    assert toxicity.toxicity_scores(documents(spark, []), labels).count() == 0


def test_l1_leaves_few_weights():
    texts = ["good day to you"] * 50 + ["good drat day to you"] * 50
    slots, weights, _ = toxicity.fit(texts, [0] * 50 + [1] * 50, toxicity.Settings(slot_bits=16))
    assert 0 < len(slots) < 12 and max(weights) > 0
