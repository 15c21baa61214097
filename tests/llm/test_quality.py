import random
import re
from collections import Counter

from tests.llm.corpus import ODD, documents
from tradelens.llm import quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated |= set(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(["a", "b", "é", "#", "$", " ", " ", "\n", "\x0b", "\x1c", "😀"]) for _ in range(rng.randint(0, 120))))
            for i in range(10, 300)] + ODD
    texts = dict(rows)
    result = quality.quality_verdicts(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = slow_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.kept and row.base_failed)


def test_thresholds_follow_language_and_source(spark):
    rng = random.Random(1)

    def text(mark):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) + mark for _ in range(60))

    prose, tables = [(i, text("")) for i in range(150)], [(1000 + i, text(" |")) for i in range(150)]
    corpus = documents(spark, prose + [(500, text(" |"))], source="prose").unionByName(documents(spark, tables, source="tables"))
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(corpus).collect()}
    assert not kept.pop(500)  # a table among prose
    assert all(kept.values())  # tables where tables are usual


def test_every_measure_can_reject_a_text(spark):
    rng = random.Random(2)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n)]

    again = words(5)
    odd = {1000: [chr(0x4E00 + i) for i in range(60)],  # words of one letter
           1001: [w + "|" * (i % 2) for i, w in enumerate(words(60))],
           1002: sum((words(15) + ["\nmore\n"] for _ in range(4)), []),  # short repeated lines
           1003: again + words(50) + again}
    rows = [(i, " ".join(words(60))) for i in range(150)] + [(i, " ".join(text)) for i, text in odd.items()]
    rows = [(i, text.replace(" \n", "\n").replace("\n ", "\n")) for i, text in rows]
    result = quality.quality_verdicts(documents(spark, rows)).collect()
    assert not any(r.base_failed for r in result)
    assert {r.doc_id for r in result if not r.kept} == set(odd)


def test_missing_groups_and_empty_table(spark):
    table = documents(spark, [(1, "a b c d e f g h i j k l")], lang=None, source=None)
    assert [r.kept for r in quality.quality_verdicts(table).collect()] == [True]
    assert quality.quality_verdicts(documents(spark, [])).count() == 0


def test_thresholds_move_smoothly_with_the_number_of_texts(spark):
    prose = documents(spark, [(i, "plain words without any marks at all in this text " * 3) for i in range(3000)], source="prose")
    limits = []
    for size in (1, 99, 100, 101, 1000):
        marked = documents(spark, [(5000 + i, "| a # b $ c " * 12 + f"word{i}") for i in range(size)], source="marks")
        measured = quality.text_measures(prose.unionByName(marked)).selectExpr("*", *[f"{e} {m}" for m, (e, _) in quality.MEASURES.items()])
        limits.append(quality.thresholds(measured).where("source = 'marks'").first().high_symbols_per_word)
    assert limits == sorted(limits)
    # One text more or less hardly matters, also around any round number.
    assert limits[3] - limits[1] < 0.01 * (limits[4] - limits[0])
